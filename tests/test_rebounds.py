"""Rebound counting against a brute-force walk over made-up attempts."""

from __future__ import annotations

import random
from collections import defaultdict

from faceoff.plans.shooting import rebound_shots

SCHEMA = ("shotID long, season int, game_id int, homeTeamCode string, awayTeamCode string, "
          "team string, time int, event string")


def brute_force(rows, window=3):
    attempts = [r for r in rows if r[7] in ("SHOT", "GOAL", "MISS") and r[5] in ("HOME", "AWAY") and r[6] is not None]
    by_side = defaultdict(list)
    for r in attempts:
        by_side[(r[1], r[2], r[5])].append(r)
    out = defaultdict(lambda: [0, 0, 0])
    for side_rows in by_side.values():
        side_rows.sort(key=lambda r: (r[6], r[0]))
        prev = None
        for r in side_rows:
            code = r[3] if r[5] == "HOME" else r[4]
            acc = out[(r[1], code)]
            acc[0] += 1
            if prev is not None and r[6] - prev <= window:
                acc[1] += 1
                acc[2] += r[7] == "GOAL"
            prev = r[6]
    return {k: tuple(v) for k, v in out.items()}


def test_rebounds_match_brute_force(spark):
    # Made-up attempts: bursts within one second, gaps of 3 and 4 seconds, a side whose
    # team code changes within a game, missing times and invalid labels.
    rng = random.Random(7)
    rows, sid = [], 0
    for game in range(40):
        for _ in range(rng.randint(5, 60)):
            sid += 1
            home = rng.choice(["AAA", "OLD"]) if game % 5 == 0 else "AAA"
            t = rng.choice([None, rng.randint(0, 60), 10, 13, 14, 18])
            rows.append((sid, 2020 + game % 2, game, home, "BBB", rng.choice(["HOME", "AWAY", "HOME", "away"]), t,
                         rng.choice(["SHOT", "GOAL", "MISS", "GOAL", "BLOCK"])))
    rng.shuffle(rows)
    got = {(r.season, r.teamCode): (r.attempts, r.rebounds, r.rebound_goals)
           for r in rebound_shots(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
