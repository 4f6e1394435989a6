"""Ordered scans per key that stay balanced when one key holds most events.

A window partitioned by key alone sorts all of a key's events in one task.
These scans partition by (key, time bucket) instead and stitch the buckets
together through a window over one summary row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.columns import EVENT_ORDER
from changelens.operators.asof import fitted_bucket_ms

DAY_MS = 86_400_000


def with_neighbours(
    events: DataFrame,
    key: str,
    carry: Sequence[str],
    bucket_ms: int | None = None,
    next_where: Column | None = None,
) -> DataFrame:
    """Add, per event in (commit time, offset) order within its key:

    * ``__prev``: struct of ``carry`` columns of the key's previous event
      (null for the first event);
    * ``__next_ts``: commit time of the key's next event (null for the last);
    * ``__next_match_ts`` (with ``next_where``): commit time of the first later
      event of the key for which ``next_where`` holds.

    Copies of an event (same ``__seq``) are removed on the way. Buckets are a
    day wide unless a key holds more than about a million events in one day,
    in which case they are narrowed to fit.
    """
    ts, seq = EVENT_ORDER
    if bucket_ms is None:
        bucket_ms = fitted_bucket_ms(events, F.col(key), F.col(ts), base_ms=DAY_MS)
    e = events.withColumn("__b", F.floor(F.col(ts) / F.lit(bucket_ms)))
    e = e.repartition(key, "__b").dropDuplicates([key, "__b", seq])
    local = Window.partitionBy(key, "__b").orderBy(ts, seq)
    prev_struct = F.struct(*[F.col(c) for c in carry])
    e = e.withColumn("__lp", F.lag(prev_struct).over(local)).withColumn("__ln", F.lead(ts).over(local))
    aggs = [
        F.max_by(prev_struct, F.struct(F.col(ts), F.col(seq))).alias("__last"),
        F.min(ts).alias("__first_ts"),
    ]
    if next_where is not None:
        e = e.withColumn("__match", next_where)
        later = local.rowsBetween(1, Window.unboundedFollowing)
        e = e.withColumn("__lm", F.min(F.when(F.col("__match"), F.col(ts))).over(later))
        aggs.append(F.min(F.when(F.col("__match"), F.col(ts))).alias("__bm"))
    per_bucket = e.groupBy(key, "__b").agg(*aggs)
    by_bucket = Window.partitionBy(key).orderBy("__b")
    carried = [
        key,
        "__b",
        F.lag("__last").over(by_bucket).alias("__cp"),
        F.lead("__first_ts").over(by_bucket).alias("__cn"),
    ]
    if next_where is not None:
        carried.append(F.min("__bm").over(by_bucket.rowsBetween(1, Window.unboundedFollowing)).alias("__cm"))
    joined = e.join(per_bucket.select(*carried), [key, "__b"])
    out = joined.withColumn("__prev", F.coalesce(F.col("__lp"), F.col("__cp"))).withColumn(
        "__next_ts", F.coalesce(F.col("__ln"), F.col("__cn"))
    )
    drop = ["__b", "__lp", "__ln", "__cp", "__cn"]
    if next_where is not None:
        out = out.withColumn("__next_match_ts", F.coalesce(F.col("__lm"), F.col("__cm")))
        drop += ["__match", "__lm", "__cm"]
    return out.drop(*drop)
