"""A commit log for tables maintained batch by batch.

Each commit writes its new table version(s) to fresh folders and then a small
marker naming them, the commit number and the last batch it covers.  The
marker is the commit: readers and restarted jobs only follow markers, so a job
stopped after writing a version but before its marker simply redoes that batch,
and nothing is lost or counted twice.  Marker folders are written with
``errorifexists``, so two runs can never both commit the same number.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Commit:
    number: int
    paths: dict[str, str]
    last_batch: str | None


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> Commit | None:
        """The newest commit, or None before the first one."""
        try:
            markers = self.spark.read.schema("number long, meta string").json(f"{self.root}/_commits/*")
            rows = markers.orderBy(markers["number"].desc()).limit(1).collect()
        except AnalysisException:
            return None
        if not rows:
            return None
        meta = json.loads(rows[0]["meta"])
        return Commit(rows[0]["number"], meta["paths"], meta["last_batch"])

    def new_path(self, name: str, number: int) -> str:
        """A fresh folder for table ``name`` in commit ``number``."""
        return f"{self.root}/{name}/{number:08d}-{uuid.uuid4().hex}"

    def commit(self, number: int, paths: dict[str, str], last_batch: str) -> Commit:
        meta = json.dumps({"paths": paths, "last_batch": last_batch})
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(number).cast("long").alias("number"), F.lit(meta).alias("meta"))
        marker.write.mode("errorifexists").json(f"{self.root}/_commits/{number:08d}")
        return Commit(number, paths, last_batch)
