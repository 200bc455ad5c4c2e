"""Feed-quality queries over a folder of tables, and the feed cleanup jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faceoff.plans import feed as FQ
from faceoff.plans import games as G
from faceoff.plans import playoffs as P
from faceoff.plans import standings as S
from faceoff.sources.shots import ingest_shot_feed, read_full_feed, shots_in
from faceoff.sources.tables import run_folder, table_path, write_and_reload, write_table
from faceoff.sources.teams import teams_in


def _full_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_full_feed(spark, table_path(data_dir, "shot_events"))


def shot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's documented columns, read through the schema-checked Parquet reader."""
    return shots_in(spark, data_dir)


def shot_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's schema and store its documented columns partitioned by season."""
    return ingest_shot_feed(spark, table_path(data_dir, "shot_events"), run_folder(spark, "shots"))


def shot_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed reduced to the latest version of every shot, one folder per season."""
    feed = _full_feed(spark, data_dir)
    stored = write_and_reload(FQ.shot_feed_dedup(feed), run_folder(spark, "shots_dedup"), partition_by=["season"])
    return stored.select(*feed.columns)


def split_feed_rows(feed: DataFrame, teams: DataFrame, target_path: str) -> tuple[str, str]:
    """Check every feed row and store valid and rejected rows as two tables in one pass.

    ``status=clean`` under ``target_path`` is the clean table, ``status=rejected``
    the quarantine table with the reason of each rejection.
    """
    checked = FQ.check_feed_rows(feed, teams)
    status = F.when(F.col("reason").isNull(), "clean").otherwise("rejected")
    write_table(checked.withColumn("status", status), target_path, partition_by=["status"])
    return f"{target_path}/status=clean", f"{target_path}/status=rejected"


def shot_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    target = run_folder(spark, "shots_checked")
    split_feed_rows(_full_feed(spark, data_dir), teams_in(spark, data_dir), target)
    return spark.read.parquet(target).select("shotID", "ingest_ts", "reason")


def duplicate_shot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.duplicate_shot_report(shots_in(spark, data_dir, extra=["ingest_ts"]))


def event_label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.event_label_anomalies(shots_in(spark, data_dir))


def game_feed_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.game_feed_consistency(shots_in(spark, data_dir))


def games_with_missing_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.games_with_missing_goals(G.game_results(shots_in(spark, data_dir)))


def late_shot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.late_shot_report(shots_in(spark, data_dir, extra=["ingest_ts"]))


def team_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.team_code_validation(shots_in(spark, data_dir), teams_in(spark, data_dir))


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the feed and of the games, playoff and standings tables.

    The feed is read once, into stored games that know their number of shots.
    """
    games = write_and_reload(G.game_results(shots_in(spark, data_dir), more={"shots": F.count(F.lit(1))}),
                             run_folder(spark, "counted_games"))
    rows = F.count(F.lit(1))
    counts = {"shots": games.agg(F.coalesce(F.sum("shots"), F.lit(0)).alias("row_count")),
              "games": games.agg(rows.alias("row_count")),
              "playoffs": P.playoff_records(games).agg(rows.alias("row_count")),
              "standings": S.regular_season_standings(games).agg(rows.alias("row_count"))}
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("relation"), "row_count") for name, df in counts.items()])


def shot_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.shot_feed_profile(_full_feed(spark, data_dir))
