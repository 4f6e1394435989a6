"""Enriched orders: each order with its customer's attributes as of the order event.

The view is keyed by order id and takes each order's last non-delete event;
the event stream variant emits one document per order event. Missing order
values get the document defaults (0, 0.0, 'AED', ''), and the customer fields
are present only when the as-of customer event exists and is not a delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.functions.columns import full_name_lenient, ms_to_timestamp, not_delete
from changelens.operators.asof import asof_lookup
from changelens.operators.changelog import current_table, last_per_key

CUSTOMER_ATTRIBUTES = ["email", "first_name", "last_name", "city", "country", "tier", "__op"]

ENRICHED_COLUMNS = [
    "order_id",
    "order_ref",
    "product_id",
    "quantity",
    "total_amount",
    "currency",
    "status",
    "channel",
    "event_time",
    "customer_email",
    "customer_name",
    "customer_city",
    "customer_country",
    "customer_tier",
]


def _with_customer(
    order_events: DataFrame,
    customer_log: DataFrame,
    bucket_ms: int,
    dedupe: bool,
    probe_source: DataFrame | None = None,
) -> DataFrame:
    return asof_lookup(
        order_events,
        customer_log,
        fact_key="customer_id",
        fact_time_ms="__source_ts_ms",
        dim_key="id",
        dim_columns=CUSTOMER_ATTRIBUTES,
        out="cust",
        bucket_ms=bucket_ms,
        fact_dedupe="__seq" if dedupe else None,
        probe_source=probe_source,
    )


def document_columns(df: DataFrame) -> list:
    known = F.col("cust").isNotNull() & not_delete("cust.__op")

    def attr(name: str):
        return F.when(known, F.coalesce(F.col(f"cust.{name}"), F.lit("")))

    return [
        F.col("id").alias("order_id"),
        F.col("order_ref"),
        F.coalesce(F.col("product_id"), F.lit(0).cast("long")).alias("product_id"),
        F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.col("currency"), F.lit("AED")).alias("currency"),
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        F.coalesce(F.col("channel"), F.lit("")).alias("channel"),
        ms_to_timestamp("__source_ts_ms").alias("event_time"),
        attr("email").alias("customer_email"),
        F.when(known, full_name_lenient("cust.first_name", "cust.last_name")).alias("customer_name"),
        attr("city").alias("customer_city"),
        attr("country").alias("customer_country"),
        attr("tier").alias("customer_tier"),
    ]


def enriched_orders(
    order_log: DataFrame, customer_log: DataFrame, bucket_ms: int | None = None, during: Column | None = None
) -> DataFrame:
    """One document per order, from its last non-delete event.

    ``during``, a condition on the event's commit time, leaves out documents of
    other times before customers are looked up.
    """
    live = order_log.filter(not_delete("__op"))
    last = last_per_key(live, ["id"])
    if during is not None:
        last, live = last.filter(during), live.filter(during)
    # every non-delete event covers the (customer, bucket) pairs of the last ones
    looked = _with_customer(last, customer_log, bucket_ms, dedupe=False, probe_source=live)
    return looked.select(*document_columns(looked))


def enriched_order_events(
    order_log: DataFrame, customer_log: DataFrame, bucket_ms: int | None = None
) -> DataFrame:
    """Every enriched document as emitted: one per non-delete order event."""
    looked = _with_customer(order_log.filter(not_delete("__op")), customer_log, bucket_ms, dedupe=True)
    return looked.select(F.col("__seq").alias("seq"), *document_columns(looked))


def orders_by_tier(enriched: DataFrame, tier: str = "GOLD") -> DataFrame:
    """The dashboard's tier filter: exact, case-sensitive match on customer_tier."""
    return enriched.filter(F.col("customer_tier") == F.lit(tier))


def orders_in_time_range(order_log: DataFrame, customer_log: DataFrame, start, end) -> DataFrame:
    """The dashboard's time filter: event_time in the half-open range [start, end)."""
    event_time = ms_to_timestamp("__source_ts_ms")
    return enriched_orders(order_log, customer_log, during=(event_time >= F.lit(start)) & (event_time < F.lit(end)))


def index_changes(order_log: DataFrame, customer_log: DataFrame, since_ms: int) -> DataFrame:
    """What brings an index of enriched orders, loaded at ``since_ms``, up to date.

    One row per order whose document changed: ``action`` is 'index' with the new
    document, or 'delete' with nulls. A document depends on no event later than
    its order's last one, so only orders with an event since the load can
    differ, and both states are computed for those alone.
    """
    recent = F.col("__source_ts_ms") >= F.lit(since_ms)
    events = order_log.join(order_log.filter(recent).select("id").distinct(), "id", "left_semi")

    def index(orders: DataFrame, customers: DataFrame, name: str) -> DataFrame:
        documents = enriched_orders(current_table(orders, orders.columns), customers)
        return documents.select("order_id", F.struct(*ENRICHED_COLUMNS[1:]).alias(name))

    old = index(events.filter(~recent), customer_log.filter(~recent), "old")
    both = old.join(index(events, customer_log, "new"), "order_id", "full_outer")
    changed = both.filter(~F.col("old").eqNullSafe(F.col("new")))
    action = F.when(F.col("new").isNull(), F.lit("delete")).otherwise(F.lit("index"))
    return changed.select(action.alias("action"), "order_id", "new.*")
