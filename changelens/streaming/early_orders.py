"""Orders that are booked before their customer or product exists, held until it appears.

What is kept of the logs is the first booking of each order and the first
appearance of each customer and product. Each batch looks again only at orders
that it names, and at held ones whose missing row it brings. An order whose
time is up is left alone, unless an event arrives late that was in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelens.functions.columns import is_booking_event, ms_to_timestamp
from changelens.sinks.upserts import UpsertTable
from changelens.streaming.runner import run_batches, tagged_union

HOLD_MS = 24 * 3_600_000

# The tables keep the row that is last in order, so times are stored as negative numbers to keep the first.
_BOOKINGS = "id bigint, customer_id bigint, product_id bigint, minus_ms bigint, minus_seq bigint"
_PARENTS = "missing string, parent_id bigint, minus_ms bigint"
_HELD = "order_id bigint, missing string, parent_id bigint, booked_ms bigint, appeared_ms bigint"


class EarlyOrders:
    """The held orders and what is known of the logs, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, hold_ms: int = HOLD_MS):
        self.hold_ms = hold_ms
        self.bookings = UpsertTable(spark, f"{folder}/bookings", ["id"], _BOOKINGS, ["minus_ms", "minus_seq"])
        self.parents = UpsertTable(spark, f"{folder}/parents", ["missing", "parent_id"], _PARENTS, ["minus_ms"])
        self.held = UpsertTable(spark, f"{folder}/held", ["order_id", "missing"], _HELD)
        self.clock = UpsertTable(spark, f"{folder}/clock", ["log"], "log string, newest_ms bigint", ["newest_ms"])

    def _in_time(self, appeared: Column) -> Column:
        return appeared <= F.col("booked_ms") + self.hold_ms

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take up a batch of events; ``__side`` names their kind: order, customer or product."""
        orders = batch.filter("__side = 'order'")
        booked = orders.filter(is_booking_event()).groupBy("id").agg(F.min_by(F.struct("customer_id", "product_id"), F.struct("__source_ts_ms", "__seq")).alias("of"), F.min(F.struct("__source_ts_ms", "__seq")).alias("at"))
        self.bookings.write(booked.select("id", "of.*", (-F.col("at.__source_ts_ms")).alias("minus_ms"), (-F.col("at.__seq")).alias("minus_seq")), batch_id)
        seen = batch.filter("__side <> 'order'").groupBy(F.col("__side").alias("missing"), F.col("id").alias("parent_id")).agg(F.min("__source_ts_ms").alias("seen_ms"))
        self.parents.write(seen.withColumn("minus_ms", -F.col("seen_ms")), batch_id)
        self.clock.write(orders.groupBy(F.lit("order").alias("log")).agg(F.max("__source_ts_ms").alias("newest_ms")), batch_id)

        held = self.held.read(before=batch_id)
        freed = held.join(seen, ["missing", "parent_id"]).filter(self._in_time(F.col("seen_ms")))
        named = booked.select("id").union(freed.select("order_id")).distinct()
        parent = lambda kind: F.struct(F.lit(kind).alias("missing"), F.col(f"{kind}_id").alias("parent_id"))
        cases = self.bookings.read(before=batch_id + 1, of=named).select(
            F.col("id").alias("order_id"), (-F.col("minus_ms")).alias("booked_ms"), F.inline(F.array(parent("customer"), parent("product")))
        )
        cases = cases.join(self.parents.read(before=batch_id + 1), ["missing", "parent_id"], "left").withColumn("appeared_ms", -F.col("minus_ms"))
        cases = cases.join(held.select("order_id", "missing", F.lit(True).alias("was_held")), ["order_id", "missing"], "left")
        early = F.col("parent_id").isNotNull() & (F.col("appeared_ms").isNull() | (F.col("appeared_ms") > F.col("booked_ms")))
        self.held.write(cases.withColumn("early", early).filter("early OR was_held"), batch_id, gone=~F.col("early"))

    def read(self) -> DataFrame:
        """Each order and row it missed, with what became of it: released, expired or still waiting."""
        now = self.clock.read().agg(F.max("newest_ms").alias("newest_ms"))  # one row
        released = self._in_time(F.col("appeared_ms"))
        expired = F.col("newest_ms") > F.col("booked_ms") + self.hold_ms
        return self.held.read().join(F.broadcast(now)).select(
            "order_id",
            "missing",
            "parent_id",
            ms_to_timestamp("booked_ms").alias("booked_at"),
            F.when(released, "released").when(expired, "expired").otherwise("waiting").alias("outcome"),
            F.when(released, ms_to_timestamp("appeared_ms")).alias("appeared_at"),
        )


def early_orders_query(
    spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Follow the three logs; results don't depend on how their events fall into batches."""
    columns = ["id", "__source_ts_ms", "__seq"]
    streams = {
        "order": orders.select(*columns, "customer_id", "product_id", "status", "__op"),
        "customer": customers.select(*columns),
        "product": products.select(*columns),
    }
    return run_batches(tagged_union(streams), EarlyOrders(spark, folder).apply, f"{folder}/checkpoint", trigger)
