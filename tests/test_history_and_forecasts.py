"""Result histories, restored goals and forecasts: small made-up seasons worked out by hand, and laws on the given tables."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest

from faceoff.functions.points import away_points, home_points
from faceoff.jobs import analytics, league
from faceoff.plans.forecasts import final_standings_forecast, games_in_halves, season_title_odds
from faceoff.plans.game_history import game_score_history, missing_goal_recovery
from faceoff.plans.players import shooter_profiles, similar_shooters
from faceoff.rules import AS_CODED

GAME = (2020, 1, "AAA", "BBB")
DAY = lambda n: dt.date(2021, 3, n)


def at(day, hour):
    return dt.datetime(2021, 3, day, hour, tzinfo=dt.timezone.utc)


def test_a_result_changes_with_late_and_corrected_shots(spark):
    rows = [  # made up: flag, side, time, event, load time
        (None, "HOME", 10, "SHOT", at(1, 23)), (None, "AWAY", None, "GOAL", at(3, 0)), (None, "HOME", 50, "MISS", at(4, 1)),
        (None, "HOME", 20, "GOAL", at(5, 2)), (None, "HOME", 20, "GOAL", at(5, 3)), (0, "HOME", 7, "GOAL", at(2, 1)), (0, "HOME", 5, "goal", at(9, 1))]
    frame = spark.createDataFrame([(*GAME, *r) for r in rows], "season int, game_id int, homeTeamCode string, awayTeamCode string, "
                                  "isPlayOffGame int, team string, time int, event string, ingest_ts timestamp")
    got = sorted((tuple(r)[4:] for r in game_score_history(frame).collect()), key=lambda r: (r[0] is None, r[1]))
    assert got == [(0, 1, 1, 0, 7, DAY(2), None), (None, 1, 0, 0, None, DAY(1), DAY(3)),
                   (None, 2, 0, 1, 0, DAY(3), DAY(5)), (None, 3, 2, 1, 20, DAY(5), None)]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        again = sorted((tuple(r)[4:] for r in game_score_history(frame).collect()), key=lambda r: (r[0] is None, r[1]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == got


def test_the_latest_versions_are_the_results(spark, small_dir):
    latest = analytics.game_score_history(spark, small_dir).where("valid_to is null").drop("version", "valid_from", "valid_to")
    results = league.game_results(spark, small_dir)
    assert latest.exceptAll(results).isEmpty() and results.exceptAll(latest).isEmpty()


@pytest.mark.parametrize("playoff, won, rows, expected", [
    (0, 1, [("HOME", "GOAL", 0, 0), ("AWAY", "SHOT", 2, 1)], (2, 1, 2)),  # the score shown later is higher than the goals counted
    (0, 1, [("AWAY", "GOAL", 1, 2)], (1, 3, 3)),  # a goal adds one to the score before it
    (1, 1, [("HOME", "GOAL", 0, 0), ("AWAY", "GOAL", 1, 0)], (2, 1, 1)),  # a playoff game cannot end level
    (1, 0, [("HOME", "GOAL", None, None), ("HOME", "GOAL", 1, None)], (2, 3, 3)),
    (1, None, [("HOME", "SHOT", None, None)], (0, 0, 0)),
    (None, 1, [("AWAY", "GOAL", 0, 0)], (0, 1, 0)),
    (1, 1, [(None, "GOAL", 3, 0), ("HOME", None, 3, 0)], (3, 0, 3)),
])
def test_lost_goals_are_restored(spark, playoff, won, rows, expected):
    frame = spark.createDataFrame([(*GAME, playoff, won, *r) for r in rows], "season int, game_id int, homeTeamCode string, awayTeamCode string, "
                                  "isPlayOffGame int, homeTeamWon int, team string, event string, homeTeamGoals int, awayTeamGoals int")
    assert [tuple(r)[5:] for r in missing_goal_recovery(frame).collect()] == [expected]


def season(spark, results):
    """Games of made-up results: home team, away team, home goals, away goals, in playing order."""
    rows = [(2020, n, h, a, 0, hg, ag, 60 if hg + ag else None) for n, (h, a, hg, ag) in enumerate(results)]
    return spark.createDataFrame(rows, "season int, game_id int, homeTeamCode string, awayTeamCode string, isPlayOffGame int, "
                                 "homeGoals long, awayGoals long, lastGoalTime int")


FIRST_HALF = [("A", "B", 3, 0), ("B", "C", 1, 1), ("C", "A", 0, 2)]


def test_forecasts_rest_on_played_games_only(spark):
    forecasts, odds = [], []
    for later in ([("A", "C", 0, 1), ("B", "A", 5, 0), ("C", "B", 0, 1), ("A", "B", 0, 4)], [("A", "C", 1, 0), ("B", "A", 0, 0), ("C", "B", 3, 1), ("A", "B", 1, 0)]):
        halves = games_in_halves(season(spark, FIRST_HALF + later))
        rows = final_standings_forecast(halves).orderBy("teamCode").collect()
        assert [(r.teamCode, r.points_so_far, r.games_left) for r in rows] == [("A", 6, 3), ("B", 1, 3), ("C", 1, 2)]
        forecasts.append([r.expected_points for r in rows])
        odds.append(season_title_odds(halves).orderBy("teamCode").collect())
    assert forecasts[0] == forecasts[1] and odds[0] == odds[1]
    assert forecasts[0][0] > forecasts[0][1]


def test_title_odds_against_all_possible_seasons(spark):
    to_come = [("A", "C"), ("B", "A"), ("C", "B"), ("B", "C")]
    halves = games_in_halves(season(spark, FIRST_HALF + [("B", "A", 2, 1)] + [(h, a, 0, 0) for h, a in to_come]))
    played = [("A", "B", 3, 0), ("B", "C", 1, 1), ("C", "A", 0, 3), ("B", "A", 3, 0)]
    share, seasons = dict.fromkeys("ABC", 0.0), 0
    pools = [[g for g in played if g[0] == h or g[1] == a] for h, a in to_come]
    size = 1
    for pool in pools:
        size *= len(pool)
    for drawn in product(*pools):
        points = dict.fromkeys("ABC", 0)
        for h, a, hp, ap in played + [(h, a, *g[2:]) for (h, a), g in zip(to_come, drawn)]:
            points[h] += hp
            points[a] += ap
        first = [t for t in points if points[t] == max(points.values())]
        for t in first:
            share[t] += 1 / len(first) / size
    got = {r.teamCode: r.title_chance for r in season_title_odds(halves).collect()}
    assert got == pytest.approx(share, abs=0.015)


def test_forecast_laws_on_the_given_league(spark, large_dir):
    halves = games_in_halves(league.game_results(spark, large_dir))
    rows = final_standings_forecast(halves).collect()
    assert all(r.points_so_far <= r.expected_points <= r.points_so_far + 3 * r.games_left for r in rows)
    played = halves.where("played").groupBy("season").agg({"home_points": "sum", "away_points": "sum", "*": "count"}).collect()
    average = {r["season"]: (r["sum(home_points)"] + r["sum(away_points)"]) / r["count(1)"] / 2 for r in played}
    error = sum(abs(r.expected_points - r.actual_points) for r in rows)
    assert error <= 1.03 * sum(abs(r.points_so_far + r.games_left * average[r.season] - r.actual_points) for r in rows)
    odds = season_title_odds(halves, rounds=50, parts=2).groupBy("season").sum("title_chance").collect()
    assert len(odds) == len(average) and all(r[1] == pytest.approx(1) for r in odds)


def test_points_by_hand_match_the_rules(spark):
    games = season(spark, [("A", "B", 3, 0), ("B", "C", 1, 1), ("B", "C", 0, 0)])
    got = games.select(home_points(AS_CODED).alias("h"), away_points(AS_CODED).alias("a")).collect()
    assert [tuple(r) for r in got] == [(3, 0), (1, 1), (1, 0)]


def test_similar_shooters_do_not_depend_on_blocks_or_volume(spark):
    spots = {1: [(85, 0)] * 3 + [(60, 10)], 2: [(-85, 0)] * 2, 3: [(60, 10)], 4: [(5, 5)], 5: [(85, 0)] * 6 + [(60, 10)] * 2, 6: []}
    rows = [(p, float(x), float(y), "SHOT") for p, all_of in spots.items() for x, y in all_of] + [(6, None, 1.0, "GOAL"), (6, 1.0, 1.0, "BLOCK")]
    profiles = shooter_profiles(spark.createDataFrame(rows, "shooterPlayerId long, xCord double, yCord double, event string"))
    want = [(1, 1, 5, 1.0), (1, 2, 2, 0.948683), (1, 3, 3, 0.316228), (2, 1, 1, 0.948683), (2, 2, 5, 0.948683),
            (3, 1, 1, 0.316228), (3, 2, 5, 0.316228), (5, 1, 1, 1.0), (5, 2, 2, 0.948683), (5, 3, 3, 0.316228)]
    for size in (2000, 2):
        assert sorted(map(tuple, similar_shooters(profiles, 5, block_players=size).collect())) == want
