"""Session settings sized to the input, for runs that build their own session.

Jobs never change the settings of a session they are given; these helpers
are for command-line runs and benchmarks.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def recommended_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Shuffle partitions so that a partition holds about 128 MB of input (at
    least two per core), adaptive execution with skew-join splitting, and UTC
    as the session zone."""
    partitions = max(2 * cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app: str, input_bytes: int, cores: int, master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in recommended_conf(input_bytes, cores).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
