"""Feed checks and in-game flow on small made-up feeds worked out by hand."""

from __future__ import annotations

import datetime as dt

from faceoff.plans.feed import check_feed_rows, duplicate_shot_report, team_code_validation
from faceoff.plans.game_flow import comeback_wins, first_goal_outcomes

FLOW = "season int, game_id int, homeTeamCode string, awayTeamCode string, isPlayOffGame int, time int, team string, event string"


def flow(spark, games):
    """Games of made-up goals: (playoff flag, [(second, side)])."""
    return spark.createDataFrame([(2020, n, "AAA", "BBB", flag, t, side, "GOAL") for n, (flag, goals) in enumerate(games) for t, side in goals], FLOW)


def test_comebacks(spark):
    games = [
        (0, [(10, "AWAY"), (20, "AWAY"), (30, "HOME"), (40, "HOME"), (50, "HOME")]),  # two behind, then won
        (1, [(10, "HOME"), (10, "AWAY"), (10, "AWAY"), (5, "HOME")]),  # level after the shared second, so never behind
        (0, [(None, "HOME"), (1, "AWAY"), (2, "AWAY")]),  # an unknown time counts as the start
        (0, [(10, "HOME"), (20, "AWAY")]),  # nobody won
        (0, [(10, "HOME")]),
    ]
    got = {(r.game_id, r.winner, r.max_deficit) for r in comeback_wins(flow(spark, games)).collect()}
    assert got == {(0, "AAA", 2), (2, "BBB", 1)}


def test_first_goals(spark):
    games = [(0, [(10, "HOME"), (20, "HOME")]), (0, [(10, "HOME"), (20, "AWAY"), (30, "AWAY")]), (0, [(10, "HOME"), (10, "AWAY"), (11, "AWAY")]),
             (0, [(5, "AWAY"), (10, "HOME")]), (1, [(5, "AWAY")])]
    assert {tuple(r) for r in first_goal_outcomes(flow(spark, games)).collect()} == {(2020, "AAA", 2, 1), (2020, "BBB", 1, 0)}


def test_repeated_shots(spark):
    at = lambda hour: dt.datetime(2021, 1, 1, hour)
    rows = [(1, at(1), "SHOT"), (1, at(1), "SHOT"), (1, at(3), "GOAL"), (2, at(1), "MISS"), (3, at(2), "GOAL"), (3, at(2), "GOAL")]
    got = duplicate_shot_report(spark.createDataFrame(rows, "shotID long, ingest_ts timestamp, event string")).collect()
    assert {tuple(r) for r in got} == {(1, 3, 2, at(1), at(3), True), (3, 2, 1, at(2), at(2), False)}


TEAMS = [("AAA", 2000, None), ("BBB", 2000, 2016), ("CCC", 2017, None)]


def teams(spark):
    return spark.createDataFrame(TEAMS, "teamCode string, firstSeason int, lastSeason int")


def test_codes_out_of_use(spark):
    rows = [(2016, 1, "AAA", "BBB"), (2017, 1, "AAA", "BBB"), (2017, 1, "AAA", "BBB"), (2017, 2, "CCC", "BBB"), (2016, 3, "CCC", "aaa")]
    got = team_code_validation(spark.createDataFrame(rows, "season int, game_id int, homeTeamCode string, awayTeamCode string"), teams(spark))
    assert {tuple(r) for r in got.collect()} == {(2017, "away", "BBB", 3, 2, True), (2016, "home", "CCC", 1, 1, True), (2016, "away", "aaa", 1, 1, False)}


def test_the_first_failing_rule_is_the_reason(spark):
    good = dict(season=2017, game_id=1, homeTeamCode="AAA", awayTeamCode="CCC", isPlayOffGame=0, time=5, team="HOME", event="SHOT")
    # Each change breaks one more rule; applied from the last to the first, the reason moves up.
    breaks = [("missing key", {"game_id": None}), ("bad flag", {"isPlayOffGame": None}), ("unknown team", {"awayTeamCode": "BBB"}),
              ("same teams", {"awayTeamCode": "AAA"}), ("bad team", {"team": "home"}), ("bad event", {"event": "GOAL "}), ("bad time", {"time": -1})]
    rows, row, want = [good], dict(good), [None]
    for reason, change in reversed(breaks):
        row = {**row, **change}
        rows.append(row)
        want.append(reason)
    schema = FLOW + ", shotID long"
    frame = spark.createDataFrame([(*[r[c] for c in good][:5], r["time"], r["team"], r["event"], n) for n, r in enumerate(rows)], schema)
    got = {r.shotID: r.reason for r in check_feed_rows(frame, teams(spark)).collect()}
    assert [got[n] for n in range(len(rows))] == want
