"""Left as-of join of fact rows to a dimension change log.

For every fact row, find the dimension event with the same key whose commit
time is at or before the fact's time, the latest one by (commit time, offset).
The event is returned whole, deletes included, so callers decide how a
delete masks older versions.

Spark has no as-of join, and the textbook formulation (union both sides and
run ``last(..., ignorenulls)`` over a window partitioned by key) puts every
row of a hot key into one task. Here the window is partitioned by
(key, time bucket) instead:

1. Every fact and dimension row gets a bucket ``floor(time / bucket_ms)``.
2. A *carry-in* row per (key, bucket) that holds facts brings the last
   dimension event of all earlier buckets. It comes from a window, partitioned
   by key, over the last dimension event per (key, bucket) plus one probe row
   per distinct (key, bucket) of the facts: at most two rows per bucket of a
   key, whatever the skew of either side.
3. Facts, the dimension events and the carry-in rows are unioned and scanned
   by a window partitioned by (key, bucket), ordered by time with dimension
   events ahead of facts at equal times.

A key holding a third of all facts is thus spread over as many tasks as it
has buckets, every step is a hash shuffle, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000
TARGET_BUCKET_ROWS = 1_000_000


def fitted_bucket_ms(
    rows: DataFrame, key: Column, time_ms: Column, base_ms: int = DEFAULT_BUCKET_MS, target: int = TARGET_BUCKET_ROWS
) -> int:
    """A bucket width under which no (key, bucket) should hold much more than
    ``target`` rows: ``base_ms`` unless the busiest (key, base bucket) is larger,
    then narrowed in proportion (at least 1 ms). One partial aggregation and a
    single number reach the driver.
    """
    busiest = (
        rows.groupBy(key.alias("__k"), F.floor(time_ms / F.lit(base_ms)).alias("__b"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    if not busiest or busiest <= target:
        return base_ms
    return max(1, base_ms * target // busiest)

_CARRY, _DIM, _FACT = 0, 1, 2


def asof_lookup(
    facts: DataFrame,
    dims: DataFrame,
    *,
    fact_key: str | Column,
    fact_time_ms: str | Column,
    dim_key: str = "id",
    dim_columns: Sequence[str],
    out: str = "dim",
    dim_time_ms: str = "__source_ts_ms",
    dim_seq: str = "__seq",
    bucket_ms: int | None = None,
    fact_dedupe: str | None = None,
    probe_source: DataFrame | None = None,
) -> DataFrame:
    """Attach to each fact row a struct ``out`` with the as-of dimension event.

    ``out`` holds ``dim_columns`` of the latest event with the fact's key and
    ``dim_time_ms <= fact_time_ms`` (ties between events broken by the larger
    ``dim_seq``), or is null when there is none.

    ``fact_dedupe`` names a column identifying copies of one fact (such as a
    delivery offset); copies are dropped inside the same window, without a
    shuffle of their own.

    ``bucket_ms`` is the width of the time buckets; by default it is fitted to
    the facts so that no (key, bucket) holds much more than a million rows.
    The result does not depend on it.

    ``probe_source`` optionally gives a cheaper frame with the same key and
    time columns whose (key, bucket) pairs cover those of the facts (for
    example all events, when the facts are the last event per entity); the
    carry-in is then computed from it and the facts' own plan runs once.
    """
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    ft = F.col(fact_time_ms) if isinstance(fact_time_ms, str) else fact_time_ms
    if bucket_ms is None:
        bucket_ms = fitted_bucket_ms(probe_source if probe_source is not None else facts, fk, ft)
    bucket = F.lit(bucket_ms)

    value = F.struct(*[F.col(c) for c in dim_columns])
    value_type = dims.select(value.alias("v")).schema["v"].dataType
    fact_struct = F.struct(*[F.col(c) for c in facts.columns])
    fact_type = facts.select(fact_struct.alias("f")).schema["f"].dataType

    fact_rows = facts.select(
        fk.cast("long").alias("__k"),
        F.floor(ft / bucket).alias("__b"),
        ft.cast("long").alias("__t"),
        F.lit(_FACT).alias("__kind"),
        (F.col(fact_dedupe).cast("long") if fact_dedupe else F.lit(None).cast("long")).alias("__s"),
        F.lit(None).cast(value_type).alias("__v"),
        fact_struct.alias("__f"),
    )
    dim_rows = dims.filter(F.col(dim_key).isNotNull()).select(
        F.col(dim_key).cast("long").alias("__k"),
        F.floor(F.col(dim_time_ms) / bucket).alias("__b"),
        F.col(dim_time_ms).cast("long").alias("__t"),
        F.lit(_DIM).alias("__kind"),
        F.col(dim_seq).cast("long").alias("__s"),
        value.alias("__v"),
        F.lit(None).cast(fact_type).alias("__f"),
    )

    # Carry-in: last dimension event of the buckets before each probed bucket.
    # Dimension events are first reduced to the last one per (key, bucket), a
    # partial aggregation, so this window holds at most one dimension row and
    # one probe per bucket of a key, however many events the key has.
    probe_rows = fact_rows if probe_source is None else probe_source.select(
        fk.cast("long").alias("__k"), F.floor(ft / bucket).alias("__b")
    )
    probes = probe_rows.filter(F.col("__k").isNotNull()).select("__k", "__b").distinct()
    bucket_last = dim_rows.groupBy("__k", "__b").agg(F.max_by("__v", F.struct("__t", "__s")).alias("__v"))
    carry_scan = probes.select("__k", "__b", F.lit(_CARRY).alias("__kind"), F.lit(None).cast(value_type).alias("__v"))
    carry_scan = carry_scan.unionByName(bucket_last.select("__k", "__b", F.lit(_DIM).alias("__kind"), "__v"))
    by_key = (
        Window.partitionBy("__k")
        .orderBy("__b", "__kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry_rows = (
        carry_scan.withColumn("__c", F.last("__v", ignorenulls=True).over(by_key))
        .filter((F.col("__kind") == _CARRY) & F.col("__c").isNotNull())
        .select(
            "__k",
            "__b",
            F.lit(None).cast("long").alias("__t"),
            F.lit(_CARRY).alias("__kind"),
            F.lit(None).cast("long").alias("__s"),
            F.col("__c").alias("__v"),
            F.lit(None).cast(fact_type).alias("__f"),
        )
    )

    rows = fact_rows.unionByName(dim_rows).unionByName(carry_rows)
    ordered = Window.partitionBy("__k", "__b").orderBy("__t", "__kind", "__s")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = rows.withColumn("__look", F.last("__v", ignorenulls=True).over(running))
    if fact_dedupe:
        prev_kind = F.lag("__kind").over(ordered)
        prev_seq = F.lag("__s").over(ordered)
        first_copy = prev_kind.isNull() | (prev_kind != _FACT) | ~prev_seq.eqNullSafe(F.col("__s"))
        scanned = scanned.withColumn("__first", first_copy)
        scanned = scanned.filter((F.col("__kind") == _FACT) & F.col("__first"))
    else:
        scanned = scanned.filter(F.col("__kind") == _FACT)
    return scanned.select("__f.*", F.col("__look").alias(out))
