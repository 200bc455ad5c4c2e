"""A Spark session configured for these jobs.

Defaults: adaptive execution (coalesces small shuffle partitions toward the
advisory size, splits skewed partitions of joins, and turns joins into
broadcasts once a side's real size is known), UTC session time so load
timestamps and daily batches mean the same everywhere, and no web UI.

Shuffle partitions: every heavy shuffle here follows a partial aggregate, so the
shuffled data is much smaller than the feed, but the number of partitions should
still grow with the input.  ``shuffle_partitions_for`` sizes it from the input
bytes; adaptive execution then coalesces what turns out smaller.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions so that a shuffle of the whole input fits ``target_bytes`` per partition."""
    return max(minimum, math.ceil(input_bytes / target_bytes))


def build_session(master: str | None = None, app_name: str = "faceoff", conf: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """A session with the defaults above; ``input_bytes`` sizes the shuffle partitions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
