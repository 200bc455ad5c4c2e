"""Running totals and runs over ordered groups that may be too big for one task.

A window partitioned by a group evaluates each group in a single task, so one
team-season holding a third of all games would hold a third of the work.
Here each group's rows are cut into blocks by a coarse ordering column (rows
that tie on it stay in one block), windows run inside blocks, and the blocks'
totals are carried forward by a window over blocks, which are far fewer than
rows.  The results equal a single window over the whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: list[str], block: str, order: list[str], values: list[str]) -> DataFrame:
    """Adds ``cum_<v>`` for each of ``values`` and ``row_index`` (1-based) in ``order`` within ``group``.

    ``block`` must be non-decreasing in ``order`` within a group.
    """
    inside = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.select(
        "*",
        *[F.sum(v).over(inside).alias(f"_in_{v}") for v in values],
        F.count(F.lit(1)).over(inside).alias("_in_n"),
    )
    totals = df.groupBy(*group, block).agg(
        *[F.sum(v).alias(f"_bt_{v}") for v in values], F.count(F.lit(1)).alias("_bt_n")
    )
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in group + [block]],
        *[F.coalesce(F.sum(f"_bt_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values],
        F.coalesce(F.sum("_bt_n").over(earlier), F.lit(0)).alias("_off_n"),
    )
    keys = group + [block]
    cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(offsets[f"_o_{c}"]) for c in keys])
    joined = rows.join(offsets, cond)
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}") for v in values],
        (F.col("_off_n") + F.col("_in_n")).alias("row_index"),
    )


def with_trailing_sum(totals: DataFrame, group: list[str], value: str, n: int, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the last ``n`` rows up to this one.

    ``totals`` comes from ``running_totals``; the sum is this row's running
    total minus the running total ``n`` rows earlier, found by an equi-join on
    the row index, so no window spans a whole group.
    """
    back = totals.select(
        *[F.col(c).alias(f"_b_{c}") for c in group],
        (F.col("row_index") + n).alias("_b_idx"),
        F.col(f"cum_{value}").alias("_b_cum"),
    )
    cond = reduce(lambda a, b: a & b, [totals[c].eqNullSafe(back[f"_b_{c}"]) for c in group])
    cond = cond & (totals["row_index"] == back["_b_idx"])
    out = totals.join(back, cond, "left")
    return out.select(*totals.columns, (F.col(f"cum_{value}") - F.coalesce("_b_cum", F.lit(0))).alias(name))


def longest_run(df: DataFrame, group: list[str], block: str, order: list[str], flag: str) -> DataFrame:
    """Per group: ``rows`` and ``longest_run``, the most consecutive rows in ``order`` with ``flag`` = 1.

    Per block: its row count, leading and trailing runs, the longest run inside
    it, and whether every row is flagged.  Across blocks the run still open at
    the end of each block is carried forward: it restarts at the trailing run of
    the last block that is not flagged throughout and grows by every full block
    after it.  A run crossing into a block is that carried run plus the block's
    leading run.
    """
    inside = Window.partitionBy(*group, block).orderBy(*order)
    numbered = df.select(*group, block, F.col(flag).cast("int").alias("_f"), F.row_number().over(inside).alias("_i"))
    by_index = Window.partitionBy(*group, block).orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    labelled = numbered.withColumn("_run", F.sum(1 - F.col("_f")).over(by_index))
    keys = group + [block]
    runs = labelled.groupBy(*keys, "_run").agg(F.sum("_f").alias("_len"))
    inner = runs.groupBy(*[F.col(c).alias(f"_k_{c}") for c in keys]).agg(F.max("_len").alias("_inner"))
    stats = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(F.col("_f") == 0, F.col("_i"))).alias("_first_miss"),
        F.max(F.when(F.col("_f") == 0, F.col("_i"))).alias("_last_miss"),
    )
    cond = reduce(lambda a, b: a & b, [stats[c].eqNullSafe(inner[f"_k_{c}"]) for c in keys])
    blocks = stats.join(inner, cond).select(*keys, "_n", "_inner", "_first_miss", "_last_miss")
    full = F.col("_first_miss").isNull()
    prefix = F.when(full, F.col("_n")).otherwise(F.col("_first_miss") - 1)
    suffix = F.when(full, F.col("_n")).otherwise(F.col("_n") - F.col("_last_miss"))
    upto = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, 0)
    measured = blocks.select(
        *keys, "_n", "_inner", prefix.alias("_prefix"), suffix.alias("_suffix"), full.alias("_full"),
        F.sum("_n").over(upto).alias("_seen"),
    )
    restart = F.when(~F.col("_full"), F.col("_suffix") - F.col("_seen"))
    carried = measured.select(
        *keys, "_n", "_inner", "_prefix",
        (F.coalesce(F.last(restart, ignorenulls=True).over(upto), F.lit(0)) + F.col("_seen")).alias("_open"),
    )
    by_block = Window.partitionBy(*group).orderBy(block)
    crossing = F.coalesce(F.lag("_open").over(by_block), F.lit(0)) + F.col("_prefix")
    best = carried.select(*group, "_n", F.greatest(F.col("_inner"), crossing).alias("_best"))
    return best.groupBy(*group).agg(F.sum("_n").alias("rows"), F.max("_best").cast("int").alias("longest_run"))
