"""Jobs that store tables: clean and quarantine tables split every row exactly once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from faceoff.jobs.feed import split_feed_rows
from faceoff.jobs.sales import split_sales_records
from faceoff.session import shuffle_partitions_for
from faceoff.sources.sales import sales_in
from faceoff.sources.shots import read_full_feed
from faceoff.sources.teams import teams_in


def test_feed_split_is_a_partition_of_the_feed(spark, odd_dir):
    feed = read_full_feed(spark, f"{odd_dir}/shot_events.parquet")
    clean, rejected = split_feed_rows(feed, teams_in(spark, odd_dir), tempfile.mkdtemp(prefix="split-") + "/t")
    c, r = spark.read.parquet(clean), spark.read.parquet(rejected)
    assert c.count() + r.count() == feed.count()
    assert c.where(F.col("reason").isNotNull()).count() == 0
    assert r.where(F.col("reason").isNull()).count() == 0
    assert r.count() > 0


def test_sales_split_is_a_partition_of_the_ledger(spark, odd_dir):
    sales = sales_in(spark, odd_dir)
    clean, rejected = split_sales_records(sales, tempfile.mkdtemp(prefix="split-") + "/t")
    c, r = spark.read.parquet(clean), spark.read.parquet(rejected)
    assert c.count() + r.count() == sales.count()
    reasons = {row.reason for row in r.select("reason").distinct().collect()}
    assert reasons and None not in reasons
    assert c.where(F.col("Year").isNull() | F.col("Publisher").isNull()).count() == 0


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 819200


def _logical_plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_broadcast_only_within_the_bound(spark, small_dir):
    from faceoff.operators.joins import bounded_broadcast

    teams = teams_in(spark, small_dir)
    assert "strategy=broadcast" in _logical_plan(bounded_broadcast(teams, max_rows=1000))
    assert "strategy=broadcast" not in _logical_plan(bounded_broadcast(teams, max_rows=5))


def test_output_folder_follows_the_session_settings(spark):
    from faceoff.sources.tables import run_folder, shared_folder

    base = shared_folder(spark)
    assert run_folder(spark, "x").startswith(base + "/faceoff/x/")
    chosen = tempfile.mkdtemp(prefix="out-")
    spark.conf.set("faceoff.output.dir", chosen)
    try:
        assert shared_folder(spark) == chosen
    finally:
        spark.conf.unset("faceoff.output.dir")
    assert shared_folder(spark) == base


def test_clusters_need_a_shared_folder():
    from types import SimpleNamespace

    import pytest

    from faceoff.sources.tables import shared_folder

    def session(**settings):
        return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))

    local = {"spark.master": "local[2]", "spark.sql.warehouse.dir": "/w"}
    assert shared_folder(session(**local)) == "/w"
    with pytest.raises(ValueError, match="shared output folder"):
        shared_folder(session(**{**local, "spark.master": "yarn"}))


def test_partitioned_tables_have_few_files(spark):
    from pathlib import Path

    from faceoff.sources.tables import write_table

    path = tempfile.mkdtemp(prefix="files-") + "/t"
    write_table(spark.range(0, 4000, 1, 16).withColumn("season", F.col("id") % 12), path, partition_by=["season"])
    assert len(list(Path(path).glob("season=*/*.parquet"))) == 12
    assert spark.read.parquet(path).count() == 4000
