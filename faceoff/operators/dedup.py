"""Keep the latest version of each key, and tell rows with a repeated key from the others.

The latest row per key is found with one aggregate, ``max_by(row, version)``,
rather than a window: the aggregate has a partial step, so each task reduces its
own copies of a key before the shuffle, and a key holding a third of all rows
never lands whole in one task as it would in a sorted window partition.  Prune
the columns first: only the columns carried in the row travel through the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.sources.tables import run_folder, write_and_reload

REPEATED_KEYS_LIMIT = 3_000_000


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """One row per ``key`` (a column or a list of columns): the row with the largest ``version``.

    Rows that tie on key and version must be identical for the result to be
    determined.  Null key values form groups like any other value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row")
    out = df.groupBy(*keys).agg(latest)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def split_repeated(df: DataFrame, key: str, max_keys: int = REPEATED_KEYS_LIMIT) -> tuple[DataFrame, DataFrame]:
    """The rows that are the only one with their ``key``, and all other rows.

    Only keys are shuffled to find the repeated ones, which are stored and then sent to
    the rows, so whole rows stay where they are.  Beyond ``max_keys`` repeated keys, all
    rows count as repeated.  So do rows without a key.
    """
    repeated = df.groupBy(key).agg(F.count("*").alias("_rows")).where((F.col("_rows") > 1) & F.col(key).isNotNull())
    repeated = write_and_reload(repeated, run_folder(df.sparkSession, "repeated_keys"))
    if repeated.count() > max_keys:
        return df.where(F.lit(False)), df
    marked = df.join(F.broadcast(repeated), key, "left")
    again = F.col("_rows").isNotNull() | F.col(key).isNull()
    return marked.where(~again).select(*df.columns), marked.where(again).select(*df.columns)
