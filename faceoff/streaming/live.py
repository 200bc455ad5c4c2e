"""Structured Streaming versions of the games and standings tables.

The feed is read as a stream of Parquet files from a landing folder.  Games are
a stateful streaming aggregation keyed by game; no watermark is set, because a
shot can arrive days after its game and none may be dropped as late.  Spark's
checkpoint holds the aggregation state and the progress through the landing
folder, so a restarted query resumes exactly where it stopped.  State lives in
RocksDB, outside the executors' heap, because games never expire; a micro-batch
stores only the changes to it.  Every micro-batch has a fixed cost, so a backlog is
caught up in a limited number of them, each of many files (``files_to_catch_up``).

Each micro-batch's updated rows go to a change log (``ChangeLog``): one folder
per batch id, split by season and written with ``overwrite`` so that a batch
replayed after a failure replaces its own output instead of adding to it, and
compacted into a snapshot every few batches.  Files without rows are harmless.  The current table is the newest
row per key across the snapshot and the later batches.  Standings are
refreshed in the same batch for every team-season whose games changed, from
the current games; a team-season that no longer has a row under the rules gets
a deletion marker in the log.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faceoff.operators.dedup import latest_per_key
from faceoff.plans.games import GAME_COLUMNS, game_results
from faceoff.plans.standings import STANDINGS_COLUMNS
from faceoff.rules import AS_CODED, DOCUMENTED, Rules
from faceoff.sources.shots import GAME_KEY, SHOT_FEED_SCHEMA
from faceoff.sources.tables import write_table
from faceoff.streaming.commits import Commit, CommitLog
from faceoff.streaming.incremental import refresh_standings, touched_team_seasons


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SHOT_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


COMPACT_EVERY = 20
CATCH_UP_BATCHES = 12
STATE_PARTITIONS = 32
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
GAME_LOG = ("season int, game_id int, homeTeamCode string, awayTeamCode string, isPlayOffGame int, "
            "homeGoals long, awayGoals long, lastGoalTime int")
STANDINGS_LOG = ("season int, teamCode string, games long, wins long, losses long, goalsScored long, "
                 "goalsConceded long, points long, deleted boolean")


def files_to_catch_up(spark: SparkSession, landing_dir: str) -> int:
    """Files per micro-batch so that all files in the landing folder take about ``CATCH_UP_BATCHES`` of them."""
    return max(1, math.ceil(len(spark.read.schema(SHOT_FEED_SCHEMA).parquet(landing_dir).inputFiles()) / CATCH_UP_BATCHES))


class ChangeLog:
    """Micro-batch outputs kept as a log, compacted every ``compact_every`` batches.

    A batch is stored split by season, with ``overwrite`` so that a replayed batch
    replaces itself.  Every ``compact_every`` batches the current rows are stored as a
    snapshot and recorded in a commit log, and later batches go to a new folder.
    Reading the current rows combines the newest snapshot with that folder, so
    neither reads nor folder listings grow with the length of the stream.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: str, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self.compact_every = compact_every
        self.snapshots = CommitLog(spark, f"{self.root}_snapshots")

    def _folder(self, snapshot: Commit | None) -> str:
        """Where the batches after ``snapshot`` are; older ones are never listed again."""
        return f"{self.root}/after={snapshot.number}" if snapshot else f"{self.root}/start"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store the changes of a micro-batch and return them as stored."""
        path = f"{self._folder(self.snapshots.latest())}/batch_id={batch_id}"
        df.repartition("season").write.mode("overwrite").partitionBy("season").parquet(path)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_id)
        return self.spark.read.schema(self.schema).parquet(path)

    def current(self, seasons: list | None = None) -> DataFrame:
        """The newest row of every key, optionally only for ``seasons`` (prunes season folders)."""
        snapshot = self.snapshots.latest()
        schema = f"{self.schema}, batch_id long"
        try:
            log = self.spark.read.schema(schema).parquet(self._folder(snapshot))
        except AnalysisException as missing:
            if snapshot is None or missing.getCondition() != "PATH_NOT_FOUND":
                raise
            log = self.spark.createDataFrame([], schema)  # nothing has arrived since the snapshot
        if snapshot is not None:
            base = self.spark.read.schema(self.schema).parquet(snapshot.paths["snapshot"])
            log = log.unionByName(base.withColumn("batch_id", F.lit(snapshot.number).cast(log.schema["batch_id"].dataType)))
        if seasons is not None:
            known = [v for v in seasons if v is not None]
            keep = F.col("season").isin(known) if known else F.lit(False)
            log = log.where(keep | F.col("season").isNull() if None in seasons else keep)
        return latest_per_key(log, self.key, "batch_id").drop("batch_id")

    def _compact(self, batch_id: int) -> None:
        done = self.snapshots.latest()
        if done is not None and done.number >= batch_id:
            return
        path = self.snapshots.new_path("snapshot", batch_id)
        write_table(self.current(), path, partition_by=["season"])
        self.snapshots.commit(batch_id, {"snapshot": path}, str(batch_id))


def _start(games: DataFrame, sink, state_root: str, available_now: bool) -> StreamingQuery:
    """Start the query; every micro-batch opens and commits all partitions of the state, so a new state gets few."""
    conf = games.sparkSession.conf
    for key, value in STATE_SETTINGS.items():
        conf.set(key, value)
    writer = games.writeStream.outputMode("update").option("checkpointLocation", f"{state_root}/checkpoint").foreachBatch(sink)
    writer = writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"}))
    partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)


def start_games_stream(spark: SparkSession, landing_dir: str, state_root: str, rules: Rules = AS_CODED,
                       files_per_batch: int = 1, available_now: bool = True,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the games stream; its change log is ``state_root/games``."""
    games = game_results(read_feed_stream(spark, landing_dir, files_per_batch), rules)
    log = ChangeLog(spark, f"{state_root}/games", GAME_KEY, GAME_LOG, compact_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    return _start(games, sink, state_root, available_now)


def start_standings_stream(spark: SparkSession, landing_dir: str, state_root: str, rules: Rules = DOCUMENTED,
                           files_per_batch: int = 1, available_now: bool = True,
                           compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the live standings; change logs are ``state_root/games`` and ``state_root/standings``."""
    games = game_results(read_feed_stream(spark, landing_dir, files_per_batch), rules)
    games_log = ChangeLog(spark, f"{state_root}/games", GAME_KEY, GAME_LOG, compact_every)
    standings_log = ChangeLog(spark, f"{state_root}/standings", ["season", "teamCode"], STANDINGS_LOG, compact_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = games_log.write(batch, batch_id)
        touched = touched_team_seasons(changed)
        seasons = [r["season"] for r in changed.select("season").distinct().collect()]
        fresh = refresh_standings(None, games_log.current(seasons), touched, rules)
        rows = touched.join(fresh, ["season", "teamCode"], "left").withColumn("deleted", F.col("games").isNull())
        standings_log.write(rows, batch_id)

    return _start(games, sink, state_root, available_now)


def run_games_stream(spark: SparkSession, landing_dir: str, state_root: str, rules: Rules = AS_CODED,
                     files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process everything in the landing folder, then return the current games."""
    start_games_stream(spark, landing_dir, state_root, rules, files_per_batch or files_to_catch_up(spark, landing_dir),
                       compact_every=compact_every).awaitTermination()
    return ChangeLog(spark, f"{state_root}/games", GAME_KEY, GAME_LOG).current().select(*GAME_COLUMNS)


def run_standings_stream(spark: SparkSession, landing_dir: str, state_root: str, rules: Rules = DOCUMENTED,
                         files_per_batch: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process everything in the landing folder, then return the current standings."""
    start_standings_stream(spark, landing_dir, state_root, rules, files_per_batch or files_to_catch_up(spark, landing_dir),
                           compact_every=compact_every).awaitTermination()
    rows = ChangeLog(spark, f"{state_root}/standings", ["season", "teamCode"], STANDINGS_LOG).current()
    return rows.where(~F.col("deleted")).select(*STANDINGS_COLUMNS)
