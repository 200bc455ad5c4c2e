"""Shooter and goalie effects meet the conditions of a maximum, and are null without one."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from faceoff.plans.player_effects import faced_shots, shooter_goalie_effects
from faceoff.sources.tables import run_folder, write_and_reload

SCHEMA = "event string, shooterPlayerId long, goalieIdForShot long, shotDistance double"


def intercept_and_slope(rows, effect):
    """The best intercept and slope for given effects, by Newton's method."""
    a = b = 0.0
    for _ in range(50):
        ga = gb = haa = hab = hbb = 0.0
        for goal, shooter, goalie, d in rows:
            p = 1 / (1 + math.exp(-(a + b * d + effect["shooter", shooter] + effect["goalie", goalie])))
            ga, gb, w = ga + goal - p, gb + (goal - p) * d, p * (1 - p)
            haa, hab, hbb = haa + w, hab + w * d, hbb + w * d * d
        det = haa * hbb - hab * hab
        a, b = a + (hbb * ga - hab * gb) / det, b + (haa * gb - hab * ga) / det
    return a, b


def test_effects_are_the_maximum(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        shooter, goalie, d = rng.randint(1, 12), rng.randint(7, 11), float(rng.randint(5, 60))
        rows.append(("GOAL" if rng.random() < 1 / (1 + math.exp(1 + d / 20 - shooter / 6)) else "SHOT", shooter, goalie, d))
    odd = [("MISS", 1, 7, 3.0), ("GOAL", None, 7, 3.0), ("GOAL", 1, None, 3.0), ("GOAL", 1, 7, None)]
    faced = write_and_reload(faced_shots(spark.createDataFrame(rows + odd, SCHEMA)), run_folder(spark, "test_effects"))
    got = shooter_goalie_effects(faced).collect()
    effect = {(r.role, r.playerId): math.log(r.odds_factor) for r in got}
    for role in ("shooter", "goalie"):
        assert sum(v for (kind, _), v in effect.items() if kind == role) == pytest.approx(0, abs=1e-6)
    plain = [(event == "GOAL", *rest) for event, *rest in rows]
    a, b = intercept_and_slope(plain, effect)
    expected = defaultdict(float)
    for _, shooter, goalie, d in plain:
        p = 1 / (1 + math.exp(-(a + b * d + effect["shooter", shooter] + effect["goalie", goalie])))
        expected["shooter", shooter] += p
        expected["goalie", goalie] += p
    for r in got:
        assert r.goals - expected[r.role, r.playerId] == pytest.approx(10 * effect[r.role, r.playerId], abs=1e-5)
    assert sum(r.shots for r in got) == 2 * len(rows)


@pytest.mark.parametrize("rows", [[("SHOT", 1, 2, 5.0)], [("SHOT", 1, 2, 5.0), ("GOAL", 1, 3, 4.0), ("GOAL", 2, 3, 5.0)], []])
def test_no_maximum_no_effects(spark, rows):
    got = shooter_goalie_effects(faced_shots(spark.createDataFrame(rows, SCHEMA))).collect()
    assert all(r.odds_factor is None for r in got) and sum(r.shots for r in got) == 2 * len(rows)
