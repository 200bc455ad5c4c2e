"""The shot feed: one row per shot attempt as loaded from the league's feed.

The 15 documented columns are required with their documented types; anything
else the feed carries (coordinates, shooter, goalie, load time) is tolerated and
only read when an analysis asks for it, so the Parquet scan reads no more
columns than the plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faceoff.sources.tables import table_path, write_table

# The documented feed columns and their types, in documented order.
DOCUMENTED_SHOT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("shotID", T.LongType()),
    ("homeTeamCode", T.StringType()),
    ("awayTeamCode", T.StringType()),
    ("season", T.IntegerType()),
    ("isPlayOffGame", T.IntegerType()),
    ("game_id", T.IntegerType()),
    ("time", T.IntegerType()),
    ("period", T.IntegerType()),
    ("team", T.StringType()),
    ("location", T.StringType()),
    ("event", T.StringType()),
    ("homeTeamGoals", T.IntegerType()),
    ("awayTeamGoals", T.IntegerType()),
    ("homeTeamWon", T.IntegerType()),
    ("shotType", T.StringType()),
]

# Extra columns the feed carries for shot-level analyses.
EXTRA_SHOT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("xCord", T.DoubleType()),
    ("yCord", T.DoubleType()),
    ("shotDistance", T.DoubleType()),
    ("shotAngle", T.DoubleType()),
    ("shooterPlayerId", T.LongType()),
    ("shooterName", T.StringType()),
    ("goalieIdForShot", T.LongType()),
    ("ingest_ts", T.TimestampType()),
]

# Columns that identify one game.
GAME_KEY = ["season", "game_id", "homeTeamCode", "awayTeamCode", "isPlayOffGame"]

SHOT_FEED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in DOCUMENTED_SHOT_COLUMNS + EXTRA_SHOT_COLUMNS]
)


class FeedSchemaError(ValueError):
    """A required feed column is missing or has another type."""


def check_columns(df: DataFrame, required: list[tuple[str, T.DataType]]) -> None:
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise FeedSchemaError("; ".join(problems))


def read_shot_feed(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame:
    """Read the feed at ``path`` after checking the documented columns.

    Returns the documented columns plus the requested ``extra`` columns; extra
    columns are checked against their known types when known.
    """
    df = spark.read.parquet(path)
    check_columns(df, DOCUMENTED_SHOT_COLUMNS)
    extra = list(extra or [])
    known = dict(EXTRA_SHOT_COLUMNS)
    check_columns(df, [(c, known[c]) for c in extra if c in known])
    missing = [c for c in extra if c not in df.columns]
    if missing:
        raise FeedSchemaError(f"missing column {', '.join(missing)}")
    return df.select(*[n for n, _ in DOCUMENTED_SHOT_COLUMNS], *extra)


def read_full_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read every known feed column, documented and extra."""
    return read_shot_feed(spark, path, extra=[n for n, _ in EXTRA_SHOT_COLUMNS])


def shots_in(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return read_shot_feed(spark, table_path(data_dir, "shot_events"), extra)


def ingest_shot_feed(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Check the feed's schema, keep the documented columns and store them by season.

    Fails before writing anything when a documented column is missing or
    mistyped.  Partitioning by season lets later season filters prune whole
    folders.  Returns the stored table.
    """
    feed = read_shot_feed(spark, source_path)
    write_table(feed, target_path, partition_by=["season"])
    stored = spark.read.parquet(target_path)
    return stored.select(*[stored[n].cast(t).alias(n) for n, t in DOCUMENTED_SHOT_COLUMNS])


# Reference SQL (DuckDB): the stored feed holds every row with its documented columns.
SHOT_FEED_INGEST_SQL = "SELECT " + ", ".join(n for n, _ in DOCUMENTED_SHOT_COLUMNS) + " FROM shot_events"
