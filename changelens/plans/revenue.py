"""Revenue per product category in 5-minute event-time windows, and reports built on it.

``booked`` counts each order once, at its booking event, with the category
the product had at that moment. ``literal`` reproduces the streaming SQL as
written: every delivered order row joined to every product version. The
literal join is never materialised: both sides are aggregated to one row per
(window, product) and (product, category) first, and the join multiplies the
partial sums by the number of matching product rows, which gives the same
totals without emitting order x version pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.columns import (
    is_booking_event,
    not_delete,
    ratio,
    tumbling_end,
    tumbling_start,
)
from changelens.operators.asof import asof_lookup
from changelens.operators.changelog import booked_orders

WINDOW_SECONDS = 300
UNKNOWN = "UNKNOWN"


def booked_with_category(
    order_log: DataFrame, product_log: DataFrame, bucket_ms: int | None = None
) -> DataFrame:
    """Bookings with the product category as of the booking event."""
    looked = asof_lookup(
        booked_orders(order_log),
        product_log,
        fact_key="product_id",
        fact_time_ms="__source_ts_ms",
        dim_key="id",
        dim_columns=["category", "__op"],
        out="prod",
        bucket_ms=bucket_ms,
        # every qualifying event covers the (product, bucket) pairs of the bookings
        probe_source=order_log.filter(is_booking_event()),
    )
    known = F.col("prod").isNotNull() & not_delete("prod.__op")
    category = F.when(known, F.coalesce(F.col("prod.category"), F.lit(UNKNOWN))).otherwise(F.lit(UNKNOWN))
    return looked.withColumn("category", category).drop("prod")


def _window_columns(ts: str, seconds: int = WINDOW_SECONDS):
    return [tumbling_start(ts, seconds).alias("window_start"), tumbling_end(ts, seconds).alias("window_end")]


def revenue_by_window_booked(
    order_log: DataFrame, product_log: DataFrame, bucket_ms: int | None = None
) -> DataFrame:
    booked = booked_with_category(order_log, product_log, bucket_ms).filter(F.col("created_at").isNotNull())
    totals = booked.groupBy(*_window_columns("created_at"), "category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("__sum"),
        F.count("total_amount").alias("__nn"),
    )
    return totals.select(
        "window_start",
        "window_end",
        "category",
        "order_count",
        F.col("__sum").cast("double").alias("total_revenue"),
        ratio(F.col("__sum"), F.col("__nn")).alias("avg_order_value"),
    )


def revenue_by_window_literal(order_log: DataFrame, product_log: DataFrame) -> DataFrame:
    passing = order_log.filter(is_booking_event() & F.col("created_at").isNotNull())
    per_product = passing.groupBy(*_window_columns("created_at"), "product_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("total_amount").alias("__sum"),
        F.count("total_amount").alias("__nn"),
    )
    versions = (
        product_log.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("__pid"), F.coalesce(F.col("category"), F.lit(UNKNOWN)).alias("__cat"))
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    joined = per_product.join(versions, per_product["product_id"] == versions["__pid"], "left")
    mult = F.coalesce(F.col("__m"), F.lit(1))
    totals = joined.groupBy(
        "window_start", "window_end", F.coalesce(F.col("__cat"), F.lit(UNKNOWN)).alias("category")
    ).agg(
        F.sum(F.col("__n") * mult).alias("order_count"),
        F.sum(F.col("__sum") * mult).alias("__sum"),
        F.sum(F.col("__nn") * mult).alias("__nn"),
    )
    return totals.select(
        "window_start",
        "window_end",
        "category",
        F.col("order_count").cast("long").alias("order_count"),
        F.col("__sum").cast("double").alias("total_revenue"),
        ratio(F.col("__sum"), F.col("__nn")).alias("avg_order_value"),
    )


def late_corrections(streamed: DataFrame, booked: DataFrame) -> DataFrame:
    """What turns revenue windows as a stream emitted them into those of all bookings.

    One row per window and category that only one side has, or whose figures
    differ: an 'upsert' with the right figures, or a 'delete'.
    """
    figures = ["order_count", "total_revenue", "avg_order_value"]
    keys = ["window_start", "window_end", "category"]
    s, t = (df.select(*keys, F.struct(*figures).alias(side)) for df, side in ((streamed, "s"), (booked, "t")))

    def near(figure: str) -> Column:
        a, b = F.col(f"s.{figure}").cast("double"), F.col(f"t.{figure}").cast("double")
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    same = F.col("s").isNotNull() & F.col("t").isNotNull() & near("order_count") & near("total_revenue") & near("avg_order_value")
    return s.join(t, keys, "full_outer").filter(~same).select(
        *keys[:2],
        "category",
        F.when(F.col("t").isNull(), "delete").otherwise("upsert").alias("action"),
        *[F.col(f"t.{f}").alias(f) for f in figures],
        F.col("s.order_count").alias("streamed_count"),
        F.col("s.total_revenue").alias("streamed_revenue"),
    )


def revenue_by_category(revenue_windows: DataFrame) -> DataFrame:
    """Totals per category across all windows of the windowed revenue view."""
    return revenue_windows.groupBy("category").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("order_count").cast("long").alias("order_count"),
    )


def revenue_by_channel_window(order_log: DataFrame) -> DataFrame:
    booked = booked_orders(order_log).filter(F.col("created_at").isNotNull())
    totals = booked.groupBy(*_window_columns("created_at"), "channel").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("__sum")
    )
    return totals.select(
        "window_start",
        "window_end",
        "channel",
        "order_count",
        F.col("__sum").cast("double").alias("total_revenue"),
    )


def top_products_by_revenue(order_log: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest booked revenue; ties by product id.

    The ranking runs over one row per product after a partial aggregation;
    ``orderBy().limit()`` plans as a TakeOrderedAndProject, a per-partition
    top-k merged on one task, so only k rows per partition move.
    """
    per_product = (
        booked_orders(order_log)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("total_amount").cast("double").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    )
    top = per_product.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "revenue", "order_count")


def cancellation_rate_by_category(
    order_log: DataFrame, product_log: DataFrame, bucket_ms: int | None = None
) -> DataFrame:
    """Share of booked orders later cancelled, per category at booking time."""
    booked = booked_with_category(order_log, product_log, bucket_ms).select("id", "category")
    cancelled = (
        order_log.filter((F.col("status") == F.lit("CANCELLED")) & not_delete("__op"))
        .select("id")
        .distinct()
        .withColumn("__cancelled", F.lit(1))
    )
    joined = booked.join(cancelled, "id", "left")
    totals = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.count("__cancelled").alias("cancelled")
    )
    return totals.select("category", "orders", "cancelled", ratio(F.col("cancelled"), F.col("orders")).alias("cancel_rate"))
