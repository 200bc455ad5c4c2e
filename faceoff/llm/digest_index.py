"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest that holds one row per
distinct text: its digest and the id of the document that stays.  A new load is
reduced to one row per digest (partial aggregates first, so thousands of copies
cost one row per task), anti-joined with the index, and only unknown digests are
appended.  Buckets let the join read the index without shuffling it.

Texts are equal when they are identical after every run of white space became
one space; null counts as empty.  Within a load the smallest id stays; a text
the index already knows keeps its earlier document.  Rows without an id can be
dropped but never stay in place of one with an id.  Repeated rows count as
copies.  Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faceoff.llm.normalise import one_space
from faceoff.sources.tables import run_folder, write_and_reload


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(one_space(F.coalesce(text, F.lit(""))), 256))


ROWS_PER_BUCKET = 2_000_000


class DigestIndex:
    """The digests of all texts seen so far, stored at ``path``, where any later session finds them.

    ``expected_texts`` sizes the buckets of a new index; the number of shuffle partitions is their least number.
    """

    def __init__(self, spark: SparkSession, path: str, expected_texts: int = 0):
        self.spark, self.path = spark, path.rstrip("/")
        self.name = f"text_digests_{hashlib.sha256(self.path.encode()).hexdigest()[:32]}"
        try:
            self.buckets = spark.read.parquet(f"{self.path}/settings").first()["buckets"]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), expected_texts // ROWS_PER_BUCKET)
            spark.createDataFrame([(self.buckets,)], "buckets int").write.parquet(f"{self.path}/settings")
        location = f"{self.path}/digests".replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Append the digests of ``docs`` that the index does not hold yet."""
        fresh = (docs.select(text_digest(F.col(text_col)).alias("digest"), F.col(id_col).cast("long").alias("keep_id"))
                 .groupBy("digest").agg(F.min("keep_id").alias("keep_id"))
                 .join(self.read().hint("merge"), "digest", "left_anti"))
        (fresh.repartition(self.buckets, "digest").write.bucketBy(self.buckets, "digest").sortBy("digest")
         .mode("append").format("parquet").saveAsTable(self.name))

    def judge(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per row of ``docs``, all of whose texts must have been added.

        ``doc_id``, ``keep_id``, ``group_size`` (copies in ``docs``), ``kept`` and ``text_sha256``.
        """
        digests = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))
        groups = digests.groupBy("digest").agg(F.count("*").alias("group_size")).join(self.read(), "digest")
        groups = write_and_reload(groups, run_folder(self.spark, "copy_groups"))  # so a large group of copies can be split in the next join
        return digests.join(groups, "digest").select(
            "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))

    def forget_table(self) -> None:
        """Remove the session's catalog entry; the index itself stays at its path."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
