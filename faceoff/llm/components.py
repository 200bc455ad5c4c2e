"""Connected components of a graph of links, by repeated minimum and shortcut."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.sources.tables import write_and_reload


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every node of ``links`` (columns a and b).

    Each round gives every node the smallest root among its neighbours and then the root
    of that root, so long chains shorten quickly.  Rounds are stored below ``folder``.
    """
    both = write_and_reload(links.union(links.select("b", "a")).where("a <> b").distinct(), f"{folder}/links")
    roots = write_and_reload(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                             .select("node", F.least("node", "near").alias("root")), f"{folder}/roots_0")
    number = 0
    while True:
        number += 1
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        new = write_and_reload(lower.join(above, "next").select("node", "old", F.least("next", "above").alias("root")), f"{folder}/roots_{number}")
        if new.where("old <> root").isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")
