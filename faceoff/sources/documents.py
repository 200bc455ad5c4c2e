"""The text collection: one row per document with its language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faceoff.sources.tables import table_path


def documents_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "lang", "text")
