"""Per-entity histories derived from change logs: tier changes, fulfilment
milestones and stock-out intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.functions.columns import ORDER_STATUSES, ms_to_timestamp, not_delete, ord_struct
from changelens.operators.scans import DAY_MS, with_neighbours


def customer_tier_changes(customer_log: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Every change of a customer's tier between consecutive non-delete events."""
    scanned = with_neighbours(customer_log.filter(not_delete("__op")), "id", ["tier"], bucket_ms)
    changed = scanned.filter(F.col("__prev").isNotNull() & ~F.col("tier").eqNullSafe(F.col("__prev.tier")))
    return changed.select(
        "id",
        F.col("__seq").alias("seq"),
        ms_to_timestamp("__source_ts_ms").alias("changed_at"),
        F.col("__prev.tier").alias("old_tier"),
        F.col("tier").alias("new_tier"),
    )


def order_fulfilment_times(order_log: DataFrame) -> DataFrame:
    """When each order first reached each status (one aggregation per order)."""
    events = order_log.filter(not_delete("__op") & F.col("status").isNotNull())
    firsts = [
        F.min(F.when(F.col("status") == F.lit(s), F.col("__source_ts_ms"))).alias(f"__{s}") for s in ORDER_STATUSES
    ]
    agg = events.groupBy("id").agg(
        F.min_by("created_at", ord_struct()).alias("created_at"),
        *firsts,
    )
    return agg.select(
        F.col("id").alias("order_id"),
        "created_at",
        *[ms_to_timestamp(f"__{s}").alias(f"{s.lower()}_at") for s in ORDER_STATUSES],
    )


def stockout_periods(product_log: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Intervals during which a product's logged stock stood at zero.

    A period starts at a zero-stock event whose previous considered event had
    positive stock (or that has none) and ends at the next positive event.
    """
    events = product_log.filter(not_delete("__op") & F.col("stock").isNotNull())
    scanned = with_neighbours(events, "id", ["stock"], bucket_ms, next_where=F.col("stock") > 0)
    starts = scanned.filter(
        (F.col("stock") == 0) & (F.col("__prev").isNull() | (F.col("__prev.stock") > 0))
    )
    return starts.select(
        F.col("id").alias("product_id"),
        F.col("__seq").alias("start_seq"),
        ms_to_timestamp("__source_ts_ms").alias("start_time"),
        ms_to_timestamp("__next_match_ts").alias("end_time"),
    )
