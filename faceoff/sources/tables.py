"""Folder layout of input tables, and writing of result tables.

Input tables live as ``<data_dir>/<name>.parquet``.  Jobs that store a result
write it under an output folder: an explicit path when the caller gives one,
else a fresh run folder below ``faceoff.output.dir``, or below the shared
folder the cluster names in ``spark.checkpoint.dir``, or, on a single machine,
below the session's warehouse folder.  Run folders are never reused, so no job ever has to delete
anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


OUTPUT_SETTINGS = ("faceoff.output.dir", "spark.checkpoint.dir")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for result tables and lineage cuts of this session.

    The first of ``faceoff.output.dir`` and ``spark.checkpoint.dir`` that the
    session sets.  The warehouse folder may lie on one machine only, so it serves
    only sessions that run on a single machine.
    """
    local = spark.conf.get("spark.master", "").startswith("local")
    for key in OUTPUT_SETTINGS + (("spark.sql.warehouse.dir",) if local else ()):
        base = spark.conf.get(key, None)
        if base:
            return base.rstrip("/")
    raise ValueError("no shared output folder: set faceoff.output.dir or spark.checkpoint.dir on the session")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/faceoff/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``; the path must not hold a table yet.

    Rows of a partition are gathered first, so the number of files follows the
    data size; adaptive execution splits large partitions.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` at ``path`` and return the stored table, which cuts the lineage."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)
