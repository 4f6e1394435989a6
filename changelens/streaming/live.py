"""Keep the served views current while change events arrive, late ones included.

Of each order two events matter: the one that booked it and its last one. They
are kept in a table by order; customer and product events are kept as they
come. A batch of events recomputes what it touches: the documents of its orders
and of orders whose customer turns out to have been different, the windows its
bookings lie in or have left, and the customers on either side. The plans are
those of the batch views, so after all input both agree, whatever the order and
the size of batches. A batch only reads what stood before it, so it can be
repeated after a failure.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens import schemas
from changelens.functions.columns import EVENT_ORDER, is_booking_event, not_delete, tumbling_start
from changelens.plans.customer360 import customer_360_booked
from changelens.plans.enriched import enriched_orders
from changelens.plans.revenue import WINDOW_SECONDS, revenue_by_window_booked
from changelens.sinks.upserts import UpsertTable, stored_rows

ENRICHED, REVENUE, CUSTOMERS = "enriched-orders", "revenue-5m", "customer-360"

VIEW_KEYS = {ENRICHED: ["order_id"], REVENUE: ["window_start", "category"], CUSTOMERS: ["customer_id"]}
VIEW_SCHEMAS = {
    ENRICHED: "order_id bigint, order_ref string, product_id bigint, quantity int, total_amount double, currency string, "
    "status string, channel string, event_time timestamp, customer_email string, customer_name string, "
    "customer_city string, customer_country string, customer_tier string",
    REVENUE: "window_start timestamp, window_end timestamp, category string, order_count bigint, total_revenue double, "
    "avg_order_value double",
    CUSTOMERS: "customer_id bigint, email string, full_name string, city string, tier string, total_spend double, "
    "order_count bigint, avg_order_value double, last_order_time timestamp, preferred_channel string, computed_at timestamp",
}
_ORDER_STATE = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("booked", schemas.ORDER_LOG), T.StructField("last", schemas.ORDER_LOG)]
)


def _since(events: DataFrame, key: str) -> DataFrame:
    """From when on the events of each entity in a batch can change what was looked up."""
    return events.groupBy(F.col("id").alias(key)).agg(F.min("__source_ts_ms").alias("__since"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).distinct()


class LiveViews:
    """The views named in ``names``, kept as upsert tables below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, names: Collection[str] = tuple(VIEW_KEYS), compact_every: int = 100):
        self.spark, self.folder, self.compact_every = spark, folder.rstrip("/"), compact_every
        self.orders = UpsertTable(spark, f"{self.folder}/orders", ["id"], _ORDER_STATE)
        self.views = {n: UpsertTable(spark, f"{self.folder}/{n}", VIEW_KEYS[n], VIEW_SCHEMAS[n]) for n in names}

    def read(self, name: str) -> DataFrame:
        return self.views[name].read()

    def _kept(self, events: DataFrame | None, name: str) -> tuple[DataFrame, DataFrame]:
        """All events of one dimension so far, and those of this batch. Events stored twice are copies, which the plans expect."""
        schema, path = schemas.TABLE_SCHEMAS[name], f"{self.folder}/{name}"
        if events is None:
            events = self.spark.createDataFrame([], schema)
        else:
            events.select(*schema.names).write.mode("append").parquet(path)
        return stored_rows(self.spark, path, schema), events

    def apply(self, batch: int, orders: DataFrame, customers: DataFrame | None = None, products: DataFrame | None = None) -> None:
        """Bring the views up to date with a batch of order, customer and product events."""
        if batch and batch % self.compact_every == 0:
            for table in (self.orders, *self.views.values()):
                table.compact(batch)
        customer_log, new_customers = self._kept(customers, "customer_log")
        product_log, new_products = self._kept(products, "product_log")
        ids = orders.select("id").distinct().persist()
        before = self.orders.read(before=batch, of=ids).persist()
        self.orders.write(self._merged(orders, before), batch)

        state = self.orders.read()
        last, booked = (state.filter(F.col(c).isNotNull()).select(f"{c}.*") for c in ("last", "booked"))
        # Bookings of the batch's orders, as they stood before and as they are now.
        moved = [t.filter(F.col("booked").isNotNull()).select("booked.*") for t in (before, state.join(ids, "id", "left_semi"))]
        if ENRICHED in self.views:
            late = last.join(_since(new_customers, "customer_id"), "customer_id").filter("__source_ts_ms >= __since")
            touched = _union([ids, late.select("id")])
            self._replace(ENRICHED, enriched_orders(last.join(touched, "id", "left_semi"), customer_log), batch)
        if REVENUE in self.views:
            late = booked.join(_since(new_products, "product_id"), "product_id").filter("__source_ts_ms >= __since")
            start = tumbling_start("created_at", WINDOW_SECONDS)
            touched = _union([t.select(start.alias("window_start")) for t in (*moved, late)]).persist()
            inside = booked.withColumn("window_start", start).join(touched, "window_start", "left_semi").drop("window_start")
            self._replace(REVENUE, revenue_by_window_booked(inside, product_log), batch, touched)
            touched.unpersist()
        if CUSTOMERS in self.views:
            touched = _union([*(t.select("customer_id") for t in moved), new_customers.select(F.col("id").alias("customer_id"))]).persist()
            bought = booked.join(touched, "customer_id", "left_semi")
            known = customer_log.join(touched, customer_log["id"] == touched["customer_id"], "left_semi")
            self._replace(CUSTOMERS, customer_360_booked(bought, known), batch, touched)
            touched.unpersist()
        before.unpersist()
        ids.unpersist()

    @staticmethod
    def _merged(orders: DataFrame, before: DataFrame) -> DataFrame:
        """The booking and the last event of each order, from a batch and what was kept of the same orders."""
        kept = before.select(F.inline(F.array("booked", "last"))).filter(F.col("id").isNotNull())
        event = F.struct(*schemas.ORDER_LOG.names)

        def when(condition: Column) -> Column:
            return F.when(condition, F.struct(*EVENT_ORDER))

        return orders.select(*schemas.ORDER_LOG.names).unionByName(kept).groupBy("id").agg(
            F.min_by(event, when(is_booking_event())).alias("booked"), F.max_by(event, when(not_delete())).alias("last")
        )

    def _replace(self, name: str, rows: DataFrame, batch: int, touched: DataFrame | None = None) -> None:
        """Write recomputed rows; rows of what was ``touched`` that are no longer part of the view are deleted."""
        view = self.views[name]
        view.write(rows, batch)
        if touched is not None:
            current = rows.select(*view.key)
            stale = view.read(before=batch, of=touched).join(current, view.key, "left_anti")
            view.write(stale, batch, gone=F.lit(True))
