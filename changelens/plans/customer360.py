"""Customer 360: lifetime spend, order count, average, last order time and last
channel per customer.

``booked`` counts every order once, at its booking, aggregates the bookings
per customer before joining the customer's last known row (so the join is
one row per customer on each side, whatever the skew of orders). ``literal``
reproduces the streaming SQL as written: every passing order row joined to
every customer version and grouped by the customer attributes; both sides are
pre-aggregated and the join multiplies the partial totals by the number of
customer rows in each attribute group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.columns import (
    full_name_strict,
    is_booking_event,
    ms_to_timestamp,
    ord_struct,
    ratio,
)
from changelens.operators.asof import fitted_bucket_ms
from changelens.operators.changelog import booked_orders, latest_state

GROUP_ATTRIBUTES = ["email", "first_name", "last_name", "city", "tier"]

C360_COLUMNS = [
    "customer_id",
    "email",
    "full_name",
    "city",
    "tier",
    "total_spend",
    "order_count",
    "avg_order_value",
    "last_order_time",
    "preferred_channel",
    "computed_at",
]


def _clock(computed_at: Column | None) -> Column:
    return computed_at if computed_at is not None else F.current_timestamp()


def last_channel(channel: str = "channel") -> Column:
    """Channel of the latest event (by commit time, offset) whose channel is set."""
    return F.max_by(F.col(channel), F.when(F.col(channel).isNotNull(), ord_struct()))


def order_totals(orders: DataFrame) -> DataFrame:
    """Per-customer partial totals of order rows; mergeable across batches."""
    return orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("spend"),
        F.count(F.lit(1)).alias("orders"),
        F.count("total_amount").alias("amounts"),
        F.max("created_at").alias("last_order_time"),
        last_channel().alias("preferred_channel"),
    )


def attach_customers(totals: DataFrame, customers: DataFrame, computed_at: Column | None = None) -> DataFrame:
    """Join per-customer totals to each customer's last row (deletes included)."""
    c = customers.select(
        F.col("id").alias("customer_id"), "email", "first_name", "last_name", "city", "tier"
    )
    joined = totals.join(c, "customer_id", "inner")
    return joined.select(
        "customer_id",
        "email",
        full_name_strict("first_name", "last_name").alias("full_name"),
        "city",
        "tier",
        F.col("spend").cast("double").alias("total_spend"),
        F.col("orders").alias("order_count"),
        ratio(F.col("spend"), F.col("amounts")).alias("avg_order_value"),
        "last_order_time",
        "preferred_channel",
        _clock(computed_at).alias("computed_at"),
    )


def customer_360_booked(
    order_log: DataFrame, customer_log: DataFrame, computed_at: Column | None = None
) -> DataFrame:
    bookings = booked_orders(order_log).filter(F.col("customer_id").isNotNull())
    return attach_customers(order_totals(bookings), latest_state(customer_log), computed_at)


def customer_360_literal(
    order_log: DataFrame, customer_log: DataFrame, computed_at: Column | None = None
) -> DataFrame:
    passing = order_log.filter(is_booking_event() & F.col("customer_id").isNotNull())
    totals = order_totals(passing)
    groups = (
        customer_log.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("customer_id"), *GROUP_ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    joined = totals.join(groups, "customer_id", "inner")
    m = F.col("__m")
    return joined.select(
        "customer_id",
        "email",
        full_name_strict("first_name", "last_name").alias("full_name"),
        "city",
        "tier",
        (F.col("spend") * m).cast("double").alias("total_spend"),
        (F.col("orders") * m).alias("order_count"),
        ratio(F.col("spend") * m, F.col("amounts") * m).alias("avg_order_value"),
        "last_order_time",
        "preferred_channel",
        _clock(computed_at).alias("computed_at"),
    )


def customer_360_literal_collapsed(
    order_log: DataFrame, customer_log: DataFrame, computed_at: Column | None = None
) -> DataFrame:
    """The literal rows a sink keyed by customer id finally holds: the group
    whose attributes equal the customer's last customer event."""
    passing = order_log.filter(is_booking_event() & F.col("customer_id").isNotNull())
    totals = order_totals(passing)
    last = latest_state(customer_log).select(F.col("id").alias("customer_id"), *GROUP_ATTRIBUTES)
    groups = (
        customer_log.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("customer_id"), *GROUP_ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    cond = [groups["customer_id"] == last["customer_id"]] + [
        groups[a].eqNullSafe(last[a]) for a in GROUP_ATTRIBUTES
    ]
    newest = groups.join(last, cond, "left_semi")
    joined = totals.join(newest, "customer_id", "inner")
    m = F.col("__m")
    return joined.select(
        "customer_id",
        "email",
        full_name_strict("first_name", "last_name").alias("full_name"),
        "city",
        "tier",
        (F.col("spend") * m).cast("double").alias("total_spend"),
        (F.col("orders") * m).alias("order_count"),
        ratio(F.col("spend") * m, F.col("amounts") * m).alias("avg_order_value"),
        "last_order_time",
        "preferred_channel",
        _clock(computed_at).alias("computed_at"),
    )


def top_customers_by_spend(c360: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()]
    top = c360.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "email",
        "full_name",
        "total_spend",
        "order_count",
    )


def customer_running_totals(order_log: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Running totals per customer after each booking, in event order.

    A plain running window partitioned by customer would sort a hot customer's
    whole history in one task. The scan is split by (customer, time bucket):
    a window over per-bucket partial totals (one row per customer and bucket)
    gives each bucket its carry-in, which enters the per-bucket running
    window as a leading row. Sums and counts add, the maximum and the last
    channel combine associatively, so the result is exact. Buckets are a day
    wide unless a customer has more than about a million bookings in a day.
    """
    booked = booked_orders(order_log).filter(F.col("customer_id").isNotNull())
    if bucket_ms is None:
        bookings = order_log.filter(is_booking_event())
        bucket_ms = fitted_bucket_ms(bookings, F.col("customer_id"), F.col("__source_ts_ms"), base_ms=86_400_000)
    b = booked.withColumn("__b", F.floor(F.col("__source_ts_ms") / F.lit(bucket_ms)))
    per_bucket = b.groupBy("customer_id", "__b").agg(
        F.sum("total_amount").alias("__sum"),
        F.count(F.lit(1)).alias("__n"),
        F.count("total_amount").alias("__nn"),
        F.max("created_at").alias("__max"),
        last_channel().alias("__ch"),
    )
    before = Window.partitionBy("customer_id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        "customer_id",
        "__b",
        F.lit(0).alias("__kind"),
        F.lit(None).cast("long").alias("__ts"),
        F.lit(None).cast("long").alias("__seq"),
        F.lit(None).cast("long").alias("order_id"),
        F.sum("__sum").over(before).alias("__sum"),
        F.sum("__n").over(before).alias("__n"),
        F.sum("__nn").over(before).alias("__nn"),
        F.max("__max").over(before).alias("__max"),
        F.last("__ch", ignorenulls=True).over(before).alias("__ch"),
    ).filter(F.col("__n").isNotNull())
    rows = b.select(
        "customer_id",
        "__b",
        F.lit(1).alias("__kind"),
        F.col("__source_ts_ms").alias("__ts"),
        "__seq",
        F.col("id").alias("order_id"),
        F.col("total_amount").cast("decimal(38,2)").alias("__sum"),
        F.lit(1).cast("long").alias("__n"),
        F.when(F.col("total_amount").isNotNull(), 1).otherwise(0).cast("long").alias("__nn"),
        F.col("created_at").alias("__max"),
        F.col("channel").alias("__ch"),
    )
    carry = carry.withColumn("__sum", F.col("__sum").cast("decimal(38,2)"))
    running = (
        Window.partitionBy("customer_id", "__b")
        .orderBy("__kind", "__ts", "__seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spend = F.sum("__sum").over(running)
    amounts = F.sum("__nn").over(running)
    scanned = rows.unionByName(carry).select(
        "customer_id",
        "order_id",
        "__kind",
        "__ts",
        spend.cast("double").alias("running_spend"),
        F.sum("__n").over(running).alias("running_count"),
        ratio(spend, amounts).alias("running_avg"),
        F.max("__max").over(running).alias("last_order_time"),
        F.last("__ch", ignorenulls=True).over(running).alias("preferred_channel"),
    )
    return scanned.filter(F.col("__kind") == 1).select(
        "customer_id",
        "order_id",
        ms_to_timestamp("__ts").alias("event_time"),
        "running_spend",
        "running_count",
        "running_avg",
        "last_order_time",
        "preferred_channel",
    )
