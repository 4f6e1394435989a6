"""Fulfilment, customer-tier and stock reports over the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.columns import (
    EVENT_ORDER,
    is_booking_event,
    not_delete,
    ord_struct,
    utc_date_of_ms,
    utc_date_of_ts,
)
from changelens.operators.asof import asof_lookup
from changelens.operators.changelog import booked_orders

FUNNEL_STEPS = ["CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"]


def order_status_funnel(order_log: DataFrame) -> DataFrame:
    """Booked orders per UTC day of booking, and how many of them ever reached
    each later status (a non-delete event with that exact status).

    One aggregation per order gives its booking time and status flags (the
    booking is the first qualifying event, found with ``min`` over the event
    position), a second aggregates per day; both combine partially.
    """
    qualifying_at = F.when(is_booking_event(), ord_struct())
    flags = [
        F.max(F.when(not_delete("__op") & (F.col("status") == F.lit(s)), F.lit(1)).otherwise(F.lit(0))).alias(s.lower())
        for s in FUNNEL_STEPS
    ]
    per_order = order_log.groupBy("id").agg(F.min(qualifying_at).alias("__booked"), *flags)
    booked = per_order.filter(F.col("__booked").isNotNull())
    return booked.groupBy(utc_date_of_ms("__booked.ts").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("booked"), *[F.sum(s.lower()).cast("long").alias(s.lower()) for s in FUNNEL_STEPS]
    )


def revenue_by_tier_daily(
    order_log: DataFrame, customer_log: DataFrame, bucket_ms: int | None = None
) -> DataFrame:
    """Booked orders and revenue per UTC day of created_at and the customer's tier
    as of the booking event ('UNKNOWN' without a live customer row)."""
    looked = asof_lookup(
        booked_orders(order_log),
        customer_log,
        fact_key="customer_id",
        fact_time_ms="__source_ts_ms",
        dim_key="id",
        dim_columns=["tier", "__op"],
        out="cust",
        bucket_ms=bucket_ms,
        # every qualifying event covers the (customer, bucket) pairs of the bookings
        probe_source=order_log.filter(is_booking_event()),
    )
    known = F.col("cust").isNotNull() & not_delete("cust.__op")
    tier = F.when(known, F.coalesce(F.col("cust.tier"), F.lit("UNKNOWN"))).otherwise(F.lit("UNKNOWN"))
    return (
        looked.filter(F.col("created_at").isNotNull())
        .groupBy(utc_date_of_ts("created_at").alias("order_date"), tier.alias("tier"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("double").alias("total_revenue"))
    )


def product_stock_daily(product_log: DataFrame) -> DataFrame:
    """Each product's logged stock at the end of every UTC day, from the day of
    its first event to the last day of the log; days on which the product's
    latest event is a delete give no row.

    Events are first reduced to the last one per (product, day), a partial
    aggregation, and a window per product runs over at most one row per day,
    so a product with very many events does not load one task.
    """
    last_day = product_log.agg(utc_date_of_ms(F.max("__source_ts_ms"))).first()[0]
    if last_day is None:
        return product_log.sparkSession.createDataFrame([], "day date, product_id bigint, stock int")
    position = F.struct(*[F.col(c) for c in EVENT_ORDER])
    per_day = product_log.groupBy(F.col("id").alias("product_id"), utc_date_of_ms("__source_ts_ms").alias("day")).agg(
        F.max_by(F.struct(F.col("stock"), F.col("__op")), position).alias("__last")
    )
    starts = per_day.groupBy("product_id").agg(F.min("day").alias("__from"))
    dense = starts.select("product_id", F.explode(F.sequence(F.col("__from"), F.lit(last_day))).alias("day"))
    upto = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = dense.join(per_day, ["product_id", "day"], "left").withColumn(
        "__state", F.last("__last", ignorenulls=True).over(upto)
    )
    return filled.filter(not_delete("__state.__op")).select("day", "product_id", F.col("__state.stock").alias("stock"))
