"""Batch-incremental maintenance of the games and standings tables.

The feed arrives in daily batches: the rows whose load time falls on one UTC
calendar day.  Each run merges the pending days, in day order, into the stored
tables and commits after each group of ``days_per_commit`` whole days (1 in
daily operation; a larger value catches up a backlog in fewer, larger commits).
The commit log records the last merged day, so a stopped job resumes from the
next day: a day is never merged twice and never skipped.

A game's score is a sum and its last-goal time a maximum, so merging a batch
adds the batch's per-game aggregate to the stored row.  The games table is
stored as one folder per season, so a batch rewrites only the seasons it
touched, not the whole history.  Standings are not
additive in the same way (a late shot can turn a win into a draw), so for every
team-season a batch touches, its row is recomputed from the merged games and
replaced; a team that no longer has a win under the legacy job's rules
disappears from the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faceoff.functions.events import regular_flag, utc_day
from faceoff.operators.sides import team_sides
from faceoff.plans.games import GAME_COLUMNS, game_results
from faceoff.plans.standings import STANDINGS_COLUMNS, game_points, standings_from_points
from faceoff.rules import AS_CODED, Rules
from faceoff.sources.shots import GAME_KEY
from faceoff.sources.tables import write_table
from faceoff.streaming.commits import Commit, CommitLog


def merge_game_batch(stored: DataFrame | None, batch_games: DataFrame) -> DataFrame:
    """Upsert a batch's per-game aggregate into the stored games by game key."""
    both = batch_games if stored is None else stored.select(*GAME_COLUMNS).unionByName(batch_games.select(*GAME_COLUMNS))
    merged = both.groupBy(*GAME_KEY).agg(
        F.sum("homeGoals").alias("homeGoals"),
        F.sum("awayGoals").alias("awayGoals"),
        F.max("lastGoalTime").alias("lastGoalTime"),
    )
    return merged.select(*GAME_COLUMNS)


def touched_team_seasons(batch_games: DataFrame) -> DataFrame:
    """Season and team of both sides of every regular-season game in a batch."""
    return team_sides(batch_games.where(regular_flag()), keep=["season"]).select("season", "teamCode").distinct()


def refresh_standings(stored: DataFrame | None, games: DataFrame, touched: DataFrame, rules: Rules) -> DataFrame:
    """Replace the standings rows of ``touched`` team-seasons with rows recomputed from ``games``."""
    regular = games.where(regular_flag())
    home = regular.join(touched.withColumnRenamed("teamCode", "homeTeamCode"), ["season", "homeTeamCode"], "left_semi")
    away = regular.join(touched.withColumnRenamed("teamCode", "awayTeamCode"), ["season", "awayTeamCode"], "left_semi")
    affected = home.unionByName(away).distinct()
    fresh = standings_from_points(game_points(affected, rules), rules).join(touched, ["season", "teamCode"], "left_semi")
    if stored is None:
        return fresh
    kept = stored.join(touched, ["season", "teamCode"], "left_anti")
    return kept.select(*STANDINGS_COLUMNS).unionByName(fresh.select(*STANDINGS_COLUMNS))


def _day_bounds(feed: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    row = feed.select(F.min(utc_day(F.col("ingest_ts"))).alias("lo"), F.max(utc_day(F.col("ingest_ts"))).alias("hi")).first()
    return row["lo"], row["hi"]


def _pending(feed: DataFrame, log: CommitLog, days_per_commit: int):
    """Yield ``(commit number, previous commit, first day, last day)`` for every pending group of days.

    The log is read once; after that the run itself is the only writer, so the
    commit it just made is the previous one for the next group.
    """
    lo, hi = _day_bounds(feed)
    if lo is None:
        return
    prev = log.latest()
    while True:
        start = dt.date.fromisoformat(prev.last_batch) + dt.timedelta(days=1) if prev else lo
        if start > hi:
            return
        end = min(start + dt.timedelta(days=days_per_commit - 1), hi)
        prev = yield (prev.number + 1 if prev else 0), prev, start, end


LOAD_MONTH = "load_month"


def store_arrivals(feed: DataFrame, path: str) -> DataFrame:
    """Store ``feed`` in one folder per month of loading, in load order, so that a batch reads only its own days."""
    month = F.date_format(utc_day(F.col("ingest_ts")), "yyyyMM").cast("int")
    ordered = feed.withColumn(LOAD_MONTH, month).hint("rebalance", LOAD_MONTH).sortWithinPartitions(LOAD_MONTH, "ingest_ts")
    ordered.write.partitionBy(LOAD_MONTH).parquet(path)
    return feed.sparkSession.read.schema(T.StructType([*feed.schema, T.StructField(LOAD_MONTH, T.IntegerType())])).parquet(path)


def _batch(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows loaded on the UTC days ``start`` to ``end``, as a range on the load time that
    the Parquet scan can use to skip row groups, and whole months of ``store_arrivals``."""
    if LOAD_MONTH in feed.columns:
        feed = feed.where(F.col(LOAD_MONTH).between(start.year * 100 + start.month, end.year * 100 + end.month))
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return feed.where((F.col("ingest_ts") >= F.lit(lo)) & (F.col("ingest_ts") < F.lit(hi)))


def _run(feed: DataFrame, log: CommitLog, days_per_commit: int, max_commits: int | None, step) -> Commit | None:
    """Run ``step`` for each pending group of days, at most ``max_commits`` times; return the last commit."""
    pending = _pending(feed, log, days_per_commit)
    latest = log.latest()
    done = 0
    try:
        item = next(pending)
        while max_commits is None or done < max_commits:
            latest = step(*item)
            done += 1
            item = pending.send(latest)
    except StopIteration:
        pass
    return latest


SEASON_FOLDER = "season_part"

GAME_SCHEMA = T.StructType([
    T.StructField("season", T.IntegerType()), T.StructField("game_id", T.IntegerType()),
    T.StructField("homeTeamCode", T.StringType()), T.StructField("awayTeamCode", T.StringType()),
    T.StructField("isPlayOffGame", T.IntegerType()), T.StructField("homeGoals", T.LongType()),
    T.StructField("awayGoals", T.LongType()), T.StructField("lastGoalTime", T.IntegerType()),
])


def _season_label() -> Column:
    return F.coalesce(F.col("season").cast("string"), F.lit("none"))


def _season_folders(commit: Commit | None, table: str) -> dict[str, str]:
    """``{season label: folder}`` of ``table`` as of ``commit``."""
    if commit is None:
        return {}
    prefix = f"{table}:"
    return {k[len(prefix):]: v for k, v in commit.paths.items() if k.startswith(prefix)}


def read_seasons(spark: SparkSession, folders: dict[str, str], labels: list[str] | None = None) -> DataFrame | None:
    """The rows stored in the given season folders (all of them when ``labels`` is None)."""
    chosen = [p for k, p in sorted(folders.items()) if labels is None or k in labels]
    return spark.read.parquet(*chosen) if chosen else None


def _write_seasons(df: DataFrame, path: str, labels: list[str]) -> dict[str, str]:
    """Write ``df`` split into one folder per season; ``labels`` are the seasons it holds."""
    write_table(df.withColumn(SEASON_FOLDER, _season_label()), path, partition_by=[SEASON_FOLDER])
    return {label: f"{path}/{SEASON_FOLDER}={label}" for label in labels}


def _merge_game_step(spark: SparkSession, log: CommitLog, number: int, prev: Commit | None,
                     batch: DataFrame, rules: Rules) -> tuple[DataFrame, list[str], dict[str, str], str]:
    """Store the batch's per-game changes and rewrite only the seasons they touch."""
    changes_path = log.new_path("changes", number)
    write_table(game_results(batch, rules).withColumn(SEASON_FOLDER, _season_label()), changes_path,
                partition_by=[SEASON_FOLDER])
    stored = spark.read.schema(GAME_SCHEMA).parquet(changes_path)
    labels = sorted(row[0] for row in stored.select(_season_label()).distinct().collect())
    changes = stored.select(*GAME_COLUMNS)
    folders = _season_folders(prev, "games")
    if labels:
        merged = merge_game_batch(read_seasons(spark, folders, labels), changes)
        folders.update(_write_seasons(merged, log.new_path("games", number), labels))
    return changes, labels, folders, changes_path


def merge_games_incrementally(spark: SparkSession, feed: DataFrame, state_root: str, days_per_commit: int = 1,
                              max_commits: int | None = None, rules: Rules = AS_CODED) -> DataFrame:
    """Merge every pending daily batch of ``feed`` into the games table under ``state_root``.

    The games table is kept as one folder per season; a commit rewrites only
    the seasons its batch touched and lists every season's current folder.
    ``max_commits`` stops the run early, as an interrupted job would; calling
    again with the same ``state_root`` resumes after the last commit.  Returns
    the games table as of the last commit.
    """
    log = CommitLog(spark, state_root)

    def step(number: int, prev: Commit | None, start: dt.date, end: dt.date) -> Commit:
        _, _, folders, changes_path = _merge_game_step(spark, log, number, prev, _batch(feed, start, end), rules)
        paths = {"changes": changes_path, **{f"games:{k}": v for k, v in folders.items()}}
        return log.commit(number, paths, end.isoformat())

    latest = _run(feed, log, days_per_commit, max_commits, step)
    return read_seasons(spark, _season_folders(latest, "games"))


def merge_standings_incrementally(spark: SparkSession, feed: DataFrame, state_root: str, days_per_commit: int = 1,
                                  max_commits: int | None = None, rules: Rules = AS_CODED) -> DataFrame:
    """Keep the games and standings tables under ``state_root`` current, batch by batch.

    Only the touched seasons of the games table are rewritten, and only the
    touched team-seasons of the standings are recomputed, from those seasons'
    games.  Both tables are committed together, so they always describe the
    same days.  Returns the standings as of the last commit.
    """
    log = CommitLog(spark, state_root)

    def step(number: int, prev: Commit | None, start: dt.date, end: dt.date) -> Commit:
        changes, labels, folders, changes_path = _merge_game_step(
            spark, log, number, prev, _batch(feed, start, end), rules
        )
        if prev is not None and not labels:
            standings_path = prev.paths["standings"]
        else:
            stored = spark.read.parquet(prev.paths["standings"]) if prev else None
            games = read_seasons(spark, folders, labels) if labels else changes
            standings = refresh_standings(stored, games, touched_team_seasons(changes), rules)
            standings_path = log.new_path("standings", number)
            write_table(standings, standings_path)
        paths = {"changes": changes_path, "standings": standings_path, **{f"games:{k}": v for k, v in folders.items()}}
        return log.commit(number, paths, end.isoformat())

    latest = _run(feed, log, days_per_commit, max_commits, step)
    return spark.read.parquet(latest.paths["standings"]) if latest else None
