"""Snapshot a table in chunks while its change log runs on.

A chunk is read as the table stands, and the log tells which of its rows
changed meanwhile. Those are dropped, as the log holds them anyway; every other
row was the same throughout, so it can join the log as an event of the time
when its chunk was done. Nobody has to stop writing to the table.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.sinks.upserts import stored_rows
from changelens.workspace import fresh_dir

_DONE = "chunk int, path string, begin_ms bigint, end_ms bigint"


def id_ranges(first: int, last: int, chunks: int) -> list[tuple[int, int]]:
    """The ids from first to last in ranges of about equal width, both ends included."""
    edges = [first + (last + 1 - first) * k // chunks for k in range(chunks + 1)]
    return [(a, b - 1) for a, b in zip(edges[:-1], edges[1:], strict=True) if a < b]


def read_chunks(
    spark: SparkSession,
    folder: str,
    ranges: Sequence[tuple[int, int]],
    read: Callable[[int, int], DataFrame],
    clock: Callable[[], int] = lambda: time.time_ns() // 1_000_000,
) -> DataFrame:
    """Store the rows that ``read(first_id, last_id)`` gives for each range, one range after another.

    Returns all rows with ``begin_ms`` and ``end_ms``, the times by ``clock``
    between which their chunk was read. ``folder`` notes finished chunks; a
    repeated call with the same ranges reads only the others.
    """
    done = spark.createDataFrame([], _DONE).schema
    finished = {r.chunk for r in stored_rows(spark, f"{folder}/done", done).select("chunk").collect()}
    for k, (first, last) in enumerate(ranges):
        if k not in finished:
            path, begin = fresh_dir(spark, "chunk"), clock()
            read(first, last).write.parquet(path)
            spark.createDataFrame([(k, path, begin, clock())], done).write.mode("append").parquet(f"{folder}/done")
    out = None
    for chunk in stored_rows(spark, f"{folder}/done", done).orderBy("chunk").collect():
        times = {"begin_ms": F.lit(chunk.begin_ms), "end_ms": F.lit(chunk.end_ms)}
        rows = spark.read.parquet(chunk.path).withColumns(times)
        out = rows if out is None else out.unionByName(rows)
    return out


def snapshot_events(rows: DataFrame, log: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Rows of ``read_chunks`` as snapshot-read ('r') events, without those that ``log`` changed while their chunk was read.

    The log must have arrived up to the end of the last chunk.
    """
    changes = log.select(F.col(key).alias("__key"), F.col("__source_ts_ms").alias("__at"))
    meanwhile = (F.col(key) == F.col("__key")) & (F.col("__at") > F.col("begin_ms")) & (F.col("__at") <= F.col("end_ms"))
    return rows.join(changes, meanwhile, "left_anti").select(
        *[c for c in rows.columns if c not in ("begin_ms", "end_ms")],
        F.lit("r").alias("__op"),
        F.lit(table).alias("__table"),
        F.col("end_ms").alias("__source_ts_ms"),
        F.lit("false").alias("__deleted"),
        F.lit(None).cast("long").alias("__seq"),
    )
