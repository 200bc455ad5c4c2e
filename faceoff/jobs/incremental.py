"""Incremental and streaming maintenance over a folder of tables.

The incremental jobs replay the feed's daily batches into fresh state under the
session's shared folder and return the final table.  Replaying the full
history catches up one year of daily batches per commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faceoff.sources.shots import shots_in
from faceoff.sources.tables import run_folder
from faceoff.streaming.incremental import merge_games_incrementally, merge_standings_incrementally, store_arrivals

HISTORY_DAYS_PER_COMMIT = 366


def games_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = store_arrivals(shots_in(spark, data_dir, extra=["ingest_ts"]), run_folder(spark, "arrivals"))
    return merge_games_incrementally(spark, feed, run_folder(spark, "games_incremental"), HISTORY_DAYS_PER_COMMIT)


def standings_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = store_arrivals(shots_in(spark, data_dir, extra=["ingest_ts"]), run_folder(spark, "arrivals"))
    return merge_standings_incrementally(
        spark, feed, run_folder(spark, "standings_incremental"), HISTORY_DAYS_PER_COMMIT
    )
