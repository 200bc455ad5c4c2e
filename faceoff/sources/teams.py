"""The team list: one row per team code with its grouping and years of use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faceoff.sources.tables import table_path

TEAM_COLUMNS = ["teamCode", "teamName", "conference", "division", "firstSeason", "lastSeason"]


def read_teams(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TEAM_COLUMNS)


def teams_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_teams(spark, table_path(data_dir, "teams"))
