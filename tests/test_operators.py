"""Reusable operators on small made-up rows, null keys and ties included."""

from __future__ import annotations

from pyspark.sql import functions as F

from faceoff.operators import  latest_per_key, team_sides

GAMES = "season int, game_id int, homeTeamCode string, awayTeamCode string, homeGoals long, awayGoals long"


def test_team_sides_swaps_goals_and_keeps_columns(spark):
    games = spark.createDataFrame([(2020, 1, "AAA", "BBB", 3, 1), (None, 2, "CCC", "AAA", 0, 0)], GAMES)
    rows = team_sides(games, keep=["season", "game_id"], with_venue=True, with_opponent=True,
                      home_extra={"pts": F.lit(2)}, away_extra={"pts": F.lit(0)}).collect()
    got = sorted((r.season or 0, r.game_id, r.teamCode, r.goalsFor, r.goalsAgainst, r.venue, r.opponentCode, r.pts)
                 for r in rows)
    assert got == [(0, 2, "AAA", 0, 0, "away", "CCC", 0), (0, 2, "CCC", 0, 0, "home", "AAA", 2),
                   (2020, 1, "AAA", 3, 1, "home", "BBB", 2), (2020, 1, "BBB", 1, 3, "away", "AAA", 0)]


def test_latest_per_key_with_composite_and_null_keys(spark):
    rows = [(1, "x", 1, "old"), (1, "x", 3, "new"), (1, "x", 3, "new"), (None, "x", 2, "only"), (1, None, 1, "n1"),
            (1, None, 5, "n2")]
    df = spark.createDataFrame(rows, "a int, b string, ver int, val string")
    got = {(r.a, r.b): (r.ver, r.val) for r in latest_per_key(df, ["a", "b"], "ver").collect()}
    assert got == {(1, "x"): (3, "new"), (None, "x"): (2, "only"), (1, None): (5, "n2")}
    assert latest_per_key(df, ["a", "b"], "ver").columns == df.columns


def test_only_repeated_keys_meet_their_other_rows(spark):
    from faceoff.operators import split_repeated
    from faceoff.plans.feed import shot_feed_dedup
    from tests.test_plans import plan_text

    rows = [(1, 5, "a"), (2, 5, "b"), (2, 6, "c"), (2, 6, "c"), (3, 1, None), (None, 1, "d"), (None, 2, "e")]
    feed = spark.createDataFrame(rows, "shotID long, ingest_ts long, event string")
    once, again = split_repeated(feed, "shotID")
    assert sorted(map(tuple, once.collect())) == [(1, 5, "a"), (3, 1, None)]
    assert again.count() == 5
    assert "hashpartitioning" not in plan_text(once)
    none, every = split_repeated(feed, "shotID", max_keys=0)
    assert (none.count(), every.count()) == (0, 7)
    assert {tuple(r) for r in shot_feed_dedup(feed).collect()} == {(1, 5, "a"), (2, 6, "c"), (3, 1, None), (None, 2, "e")}
