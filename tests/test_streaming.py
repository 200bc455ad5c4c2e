"""Incremental merges and streams end equal to the batch queries, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from faceoff.plans.games import GAME_RESULTS_SQL
from faceoff.sources.shots import read_full_feed, shots_in
from faceoff.sources.tables import run_folder
from faceoff.streaming.commits import CommitLog
from faceoff.streaming.incremental import _batch, merge_games_incrementally, merge_standings_incrementally, store_arrivals
from faceoff.streaming.live import CATCH_UP_BATCHES, STATE_PARTITIONS, run_games_stream, run_standings_stream
from tests.conftest import assert_same_rows, duck


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_games_merge_resumes_after_stop(spark, odd_dir):
    feed = shots_in(spark, odd_dir, extra=["ingest_ts"])
    state = _fresh("games-merge-")
    partial = merge_games_incrementally(spark, feed, state, days_per_commit=500, max_commits=3)
    assert partial is not None and CommitLog(spark, state).latest().number == 2
    final = merge_games_incrementally(spark, feed, state, days_per_commit=500)
    assert_same_rows(final, duck(odd_dir), GAME_RESULTS_SQL)
    again = merge_games_incrementally(spark, feed, state, days_per_commit=500)
    assert CommitLog(spark, state).latest().number > 2
    assert_same_rows(again, duck(odd_dir), GAME_RESULTS_SQL)


def test_games_merge_daily_batches(spark, small_dir):
    feed = shots_in(spark, small_dir, extra=["ingest_ts"]).where(F.col("season") == 2021)
    state = _fresh("games-daily-")
    final = merge_games_incrementally(spark, feed, state, days_per_commit=60)
    con = duck(small_dir)
    assert_same_rows(final, con, GAME_RESULTS_SQL.replace("FROM shot_events", "FROM shot_events WHERE season = 2021"))


def _land(spark, feed, folder, lo, hi, files):
    part = feed.where((F.col("ingest_ts") >= lo) & (F.col("ingest_ts") < hi))
    part.repartitionByRange(files, "ingest_ts").write.mode("append").parquet(folder)


def test_late_goal_deletes_a_lost_last_win(spark):
    import datetime as dt

    from faceoff.rules import AS_CODED
    from faceoff.sources.shots import SHOT_FEED_SCHEMA

    # Made-up feed rows: AAA beats BBB in the first file; a late BBB goal in the second file levels the game.
    def row(shot_id, team, event, t, ts):
        values = {"shotID": shot_id, "homeTeamCode": "AAA", "awayTeamCode": "BBB", "season": 2021, "isPlayOffGame": 0,
                  "game_id": 7, "time": t, "team": team, "event": event, "ingest_ts": ts}
        return tuple(values.get(f.name) for f in SHOT_FEED_SCHEMA.fields)

    t0 = dt.datetime(2021, 11, 1, tzinfo=dt.timezone.utc)
    landing, state = _fresh("landing-"), _fresh("stream-")
    first = [row(1, "HOME", "GOAL", 100, t0), row(2, "AWAY", "SHOT", 200, t0)]
    spark.createDataFrame(first, SHOT_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    before = run_standings_stream(spark, landing, state, rules=AS_CODED)
    assert [(r.teamCode, r.wins) for r in before.collect()] == [("AAA", 1)]
    late = [row(3, "AWAY", "GOAL", 300, t0 + dt.timedelta(days=3))]
    spark.createDataFrame(late, SHOT_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    after = run_standings_stream(spark, landing, state, rules=AS_CODED)
    assert after.count() == 0


def test_merge_deletes_a_lost_last_win(spark):
    import datetime as dt

    # Made-up feed rows: AAA's only win on day one is levelled by a BBB goal loaded two days later.
    t0 = dt.datetime(2021, 11, 1, 12, tzinfo=dt.timezone.utc)
    rows = [
        (2021, 7, "AAA", "BBB", 0, 100, "HOME", "GOAL", t0),
        (2021, 7, "AAA", "BBB", 0, 300, "AWAY", "GOAL", t0 + dt.timedelta(days=2)),
    ]
    schema = ("season int, game_id int, homeTeamCode string, awayTeamCode string, isPlayOffGame int, time int, "
              "team string, event string, ingest_ts timestamp")
    feed = spark.createDataFrame(rows, schema)
    state = _fresh("merge-delete-")
    first = merge_standings_incrementally(spark, feed, state, days_per_commit=1, max_commits=1)
    assert [(r.teamCode, r.wins) for r in first.collect()] == [("AAA", 1)]
    final = merge_standings_incrementally(spark, feed, state, days_per_commit=1)
    assert final.count() == 0


def test_games_merge_one_day_batches_with_a_stop(spark, odd_dir):
    lo, hi = "2016-01-10 00:00:00", "2016-01-17 00:00:00"
    feed = shots_in(spark, odd_dir, extra=["ingest_ts"]).where(
        (F.col("ingest_ts") >= F.lit(lo).cast("timestamp")) & (F.col("ingest_ts") < F.lit(hi).cast("timestamp")))
    state = _fresh("games-one-day-")
    merge_games_incrementally(spark, feed, state, max_commits=2)
    assert CommitLog(spark, state).latest().number == 1
    window = f"FROM shot_events WHERE ingest_ts >= TIMESTAMPTZ '{lo}+00' AND ingest_ts < TIMESTAMPTZ '{hi}+00'"
    assert_same_rows(merge_games_incrementally(spark, feed, state), duck(odd_dir), GAME_RESULTS_SQL.replace("FROM shot_events", window))


def test_a_batch_reads_only_its_own_months(spark, small_dir):
    feed = shots_in(spark, small_dir, extra=["ingest_ts"])
    arrivals = store_arrivals(feed, run_folder(spark, "test_arrivals"))
    assert arrivals.count() == feed.count()
    start, end = dt.date(2015, 11, 20), dt.date(2016, 1, 20)
    batch = _batch(arrivals, start, end)
    assert batch.drop("load_month").exceptAll(_batch(feed, start, end)).isEmpty() and batch.count() == _batch(feed, start, end).count() > 0
    assert {path.split("load_month=")[1][:6] for path in batch.select("_metadata.file_path").distinct().toPandas()["file_path"]} <= {"201511", "201512", "201601"}
    assert "PartitionFilters: [isnotnull(load_month" in batch._jdf.queryExecution().toString()


def _many_files(spark, odd_dir) -> str:
    landing = _fresh("landing-")
    _land(spark, read_full_feed(spark, os.path.join(odd_dir, "shot_events.parquet")), landing, "1900-01-01", "2100-01-01", 3 * CATCH_UP_BATCHES)
    return landing


def test_games_backlog_takes_few_batches_and_state_partitions(spark, odd_dir):
    landing, state = _many_files(spark, odd_dir), _fresh("stream-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2 * STATE_PARTITIONS)
    try:
        assert_same_rows(run_games_stream(spark, landing, state), duck(odd_dir), GAME_RESULTS_SQL)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(2 * STATE_PARTITIONS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert 1 < len([f for f in os.listdir(f"{state}/checkpoint/commits") if f.isdigit()]) <= CATCH_UP_BATCHES
    assert len([f for f in os.listdir(f"{state}/checkpoint/state/0") if f.isdigit()]) == STATE_PARTITIONS
