"""Runnable jobs: each takes a SparkSession and the folder holding the shop
tables, reads what it needs with declared schemas and returns the result.

Jobs whose output is a served view also write it under the session's checkpoint
folder and return what they wrote; rerunning a job on the same input leaves the
view unchanged.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens import schemas, workspace
from changelens.functions.columns import EVENT_ORDER, is_delete
from changelens.operators import accounts, audits, changelog, history, ledger, monitoring
from changelens.plans import customer360, customer360_daily, enriched, fulfilment, revenue
from changelens.sinks import documents
from changelens.sinks.upserts import UpsertTable
from changelens.sources import dumps, tables, topics
from changelens.streaming import live


def _logs(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [tables.read_table(spark, base_dir, n) for n in names]


def _run_id() -> int:
    return time.time_ns() // 1000


def upsert_view(spark: SparkSession, view: DataFrame, job: str, base_dir: str, key: list[str]) -> DataFrame:
    """Upsert a freshly computed view by its key and return the stored one; keys that the view no longer has stay."""
    table = UpsertTable(spark, workspace.job_dir(spark, job, base_dir), key, view.schema)
    table.write_changes(view, _run_id())
    return table.read()


def replace_view(spark: SparkSession, view: DataFrame, job: str, base_dir: str) -> DataFrame:
    """Write a view that was recomputed as a whole into a folder of its own and return it."""
    folder = f"{workspace.job_dir(spark, job, base_dir)}/run={_run_id()}"
    view.write.parquet(folder)
    return spark.read.schema(view.schema).parquet(folder)


# -- current tables and histories ---------------------------------------------


def _current(spark: SparkSession, base_dir: str, log_name: str, columns: list[str], job: str) -> DataFrame:
    (log,) = _logs(spark, base_dir, log_name)
    latest = changelog.latest_state(log).select(*columns, "__op", *EVENT_ORDER)
    table = UpsertTable(spark, workspace.job_dir(spark, job, base_dir), ["id"], latest.drop("__op").schema, EVENT_ORDER)
    table.write_changes(latest, _run_id(), gone=is_delete())
    return table.read().select(*columns)


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders table as its change log leaves it, merged into a keyed table with deletes kept as tombstones."""
    return _current(spark, base_dir, "order_log", schemas.ORDER_COLUMNS, "current_orders")


def current_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customers table as its change log leaves it, merged into a keyed table with deletes kept as tombstones."""
    return _current(spark, base_dir, "customer_log", schemas.CUSTOMER_COLUMNS, "current_customers")


def current_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products table as its change log leaves it, merged into a keyed table with deletes kept as tombstones."""
    return _current(spark, base_dir, "product_log", schemas.PRODUCT_COLUMNS, "current_products")


def booked_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's booking: its first event that is neither a delete nor cancelled."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return changelog.booked_orders_view(orders)


def customer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of customer attributes, one per non-delete event."""
    (log,) = _logs(spark, base_dir, "customer_log")
    return changelog.validity_intervals(log, ["email", "first_name", "last_name", "city", "country", "tier"])


def product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of product attributes, one per non-delete event."""
    (log,) = _logs(spark, base_dir, "product_log")
    return changelog.validity_intervals(log, ["sku", "name", "category", "price", "stock"])


def change_log_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order log with redelivered copies removed, written out and read back."""
    (log,) = _logs(spark, base_dir, "order_log")
    out = f"{workspace.job_dir(spark, 'change_log_dedupe', base_dir)}/run={_run_id()}"
    changelog.distinct_events(log).write.parquet(out)
    return spark.read.schema(schemas.ORDER_LOG).parquet(out)


# -- enriched orders -------------------------------------------------------------


def enriched_orders_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders computed from the logs, without the keyed upsert."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    return enriched.enriched_orders(orders, customers)


def enriched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its customer's attributes as of its last non-delete event, upserted by order id."""
    return upsert_view(spark, enriched_orders_view(spark, base_dir), "enriched_orders", base_dir, ["order_id"])


def enriched_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enriched order document as emitted, one per non-delete order event."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    return enriched.enriched_order_events(orders, customers)


def orders_by_tier(spark: SparkSession, base_dir: str, tier: str = "GOLD") -> DataFrame:
    """Enriched orders whose customer tier is exactly the given tier (GOLD by default)."""
    return enriched.orders_by_tier(enriched_orders_view(spark, base_dir), tier)


def orders_in_time_range(
    spark: SparkSession,
    base_dir: str,
    start: datetime = datetime(2024, 3, 5, tzinfo=timezone.utc),
    end: datetime = datetime(2024, 3, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Enriched orders with event_time in a half-open range (2024-03-05 to 2024-03-06 UTC by default)."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    return enriched.orders_in_time_range(orders, customers, start, end)


def order_index_sync(
    spark: SparkSession, base_dir: str, loaded: datetime = datetime(2024, 3, 8, tzinfo=timezone.utc)
) -> DataFrame:
    """Index and delete actions that bring the order search index, last loaded at
    the given time, up to date; also written as bulk request bodies."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    folder = f"{workspace.job_dir(spark, 'order_index_sync', base_dir)}/run={_run_id()}"
    changes = enriched.index_changes(orders, customers, int(loaded.timestamp() * 1000))
    changes.write.parquet(f"{folder}/changes")
    written = spark.read.schema(changes.schema).parquet(f"{folder}/changes")
    documents.bulk_actions(written).write.text(f"{folder}/bulk")
    return written


def order_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders rendered as keyed JSON documents for bulk indexing, written and read back."""
    docs = documents.order_documents(enriched_orders_view(spark, base_dir))
    folder = f"{workspace.job_dir(spark, 'order_documents', base_dir)}/run={_run_id()}"
    return documents.write_documents(spark, docs, folder)


# -- revenue ---------------------------------------------------------------------


def revenue_by_window_booked_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked revenue per 5-minute window and category, without the keyed upsert."""
    orders, products = _logs(spark, base_dir, "order_log", "product_log")
    return revenue.revenue_by_window_booked(orders, products)


def revenue_by_window_booked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked order count, revenue and average per 5-minute window and category."""
    view = revenue_by_window_booked_view(spark, base_dir)
    return replace_view(spark, view, "revenue_by_window_booked", base_dir)


def revenue_by_window_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowed revenue as the streaming SQL counts it: every delivered row joined to every product version."""
    orders, products = _logs(spark, base_dir, "order_log", "product_log")
    return revenue.revenue_by_window_literal(orders, products)


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked revenue and orders per category across all windows."""
    return revenue.revenue_by_category(revenue_by_window_booked_view(spark, base_dir))


def revenue_by_channel_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked orders and revenue per 5-minute window and sales channel."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return revenue.revenue_by_channel_window(orders)


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the highest booked revenue."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return revenue.top_products_by_revenue(orders)


def cancellation_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of booked orders later cancelled, per category at booking time."""
    orders, products = _logs(spark, base_dir, "order_log", "product_log")
    return revenue.cancellation_rate_by_category(orders, products)


# -- customer 360 ------------------------------------------------------------------


def customer_360_booked_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer 360 computed from the logs, without the keyed upsert."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    return customer360.customer_360_booked(orders, customers)


def customer_360_booked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime spend, count, average, last order time and channel per customer from bookings."""
    view = customer_360_booked_view(spark, base_dir)
    return replace_view(spark, view, "customer_360_booked", base_dir)


def customer_360_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer 360 as the streaming SQL counts it: every passing row joined to every customer version, per attribute group."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    return customer360.customer_360_literal(orders, customers)


def customer_360_literal_collapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The literal customer 360 rows a sink keyed by customer would finally hold."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    return customer360.customer_360_literal_collapsed(orders, customers)


def top_customers_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime spend."""
    return customer360.top_customers_by_spend(customer_360_booked_view(spark, base_dir))


def customer_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running customer totals after each booking, in event order."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return customer360.customer_running_totals(orders)


def customer_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer 360 rendered as keyed JSON documents for bulk indexing, written and read back."""
    docs = documents.customer_documents(customer_360_booked_view(spark, base_dir))
    folder = f"{workspace.job_dir(spark, 'customer_documents', base_dir)}/run={_run_id()}"
    return documents.write_documents(spark, docs, folder)


def search_bulk_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """All served views rendered as documents and packed into bulk requests of at most 2 MB, whose bodies are written too."""
    docs = documents.order_documents(enriched_orders_view(spark, base_dir))
    docs = docs.unionByName(documents.customer_documents(customer_360_booked_view(spark, base_dir)))
    docs = docs.unionByName(documents.revenue_documents(revenue_by_window_booked_view(spark, base_dir)))
    return documents.write_requests(spark, docs, f"{workspace.job_dir(spark, 'search_bulk_requests', base_dir)}/run={_run_id()}")


def view_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the three served views, the operational health check."""
    return monitoring.view_row_counts(
        {
            "enriched-orders": enriched_orders_view(spark, base_dir),
            "revenue-5m": revenue_by_window_booked_view(spark, base_dir),
            "customer-360": customer_360_booked_view(spark, base_dir),
        }
    )



# -- change-log preparation and audits ------------------------------------------------


def _three_logs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    o, c, p = _logs(spark, base_dir, "order_log", "customer_log", "product_log")
    return {"orders": o, "customers": c, "products": p}


def change_rate_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct change events per source log, UTC minute and op, to monitor capture traffic."""
    return monitoring.change_rate_by_minute(_three_logs(spark, base_dir))


def conform_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events with the table's column defaults applied and the total recomputed."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return audits.conform_orders(orders)


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken NOT NULL, enumeration and length rules per change event."""
    return audits.constraint_violations(_three_logs(spark, base_dir))


def _current_views(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    o, c, p = _logs(spark, base_dir, "order_log", "customer_log", "product_log")
    return (
        changelog.current_table(o, schemas.ORDER_COLUMNS),
        changelog.current_table(c, schemas.CUSTOMER_COLUMNS),
        changelog.current_table(p, schemas.PRODUCT_COLUMNS),
    )


def orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders whose customer or product is not current."""
    return audits.orphan_orders(*_current_views(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-key values (email, SKU, order reference) held by more than one current id."""
    o, c, p = _current_views(spark, base_dir)
    return audits.duplicate_keys({"customers": (c, "email"), "products": (p, "sku"), "orders": (o, "order_ref")})


def late_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events a 5-second watermark would drop from 5-minute windows, replayed in arrival order."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return monitoring.late_order_events(orders)


def approx_distinct_buyers_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per UTC day with a HyperLogLog estimate of distinct buyers."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return monitoring.approx_distinct_buyers_by_day(orders)


def customer_tier_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a customer's tier with old and new tier."""
    (log,) = _logs(spark, base_dir, "customer_log")
    return history.customer_tier_changes(log)


def order_fulfilment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each order first reached each status."""
    (log,) = _logs(spark, base_dir, "order_log")
    return history.order_fulfilment_times(log)


def stockout_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intervals during which a product's logged stock stood at zero."""
    (log,) = _logs(spark, base_dir, "product_log")
    return history.stockout_periods(log)


# -- set-based table updates -----------------------------------------------------------


def price_order_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """New-order requests priced at the product's price as of the request."""
    requests, products = _logs(spark, base_dir, "order_requests", "product_log")
    return ledger.price_order_requests(requests, products)


def sample_orders_per_status(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """One current order per status, chosen repeatably from a seed."""
    (orders,) = _logs(spark, base_dir, "order_log")
    current = changelog.current_table(orders, schemas.ORDER_COLUMNS)
    return ledger.sample_per_group(current, "status", "id", seed)


def advance_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fulfilment scans applied to current orders, one status step per scan."""
    orders, ticks = _logs(spark, base_dir, "order_log", "status_ticks")
    return ledger.advance_order_status(changelog.current_table(orders, schemas.ORDER_COLUMNS), ticks)


def apply_stock_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock ledger applied to each product with a floor at zero after every move."""
    products, moves = _logs(spark, base_dir, "product_log", "stock_moves")
    return ledger.apply_stock_moves(products, moves)


# -- dumps ---------------------------------------------------------------------------------


def initial_snapshot_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest customers dump as snapshot-read change events."""
    (d,) = _logs(spark, base_dir, "customer_dumps")
    return dumps.initial_snapshot_events(d)


def snapshot_diff_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create, update and delete events between consecutive customers dumps."""
    (d,) = _logs(spark, base_dir, "customer_dumps")
    return dumps.snapshot_diff(d)


def reconcile_log_with_dumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where customers rebuilt from the change log disagree with the full dumps, as proof of complete capture."""
    d, log = _logs(spark, base_dir, "customer_dumps", "customer_log")
    return dumps.reconcile_log_with_dumps(log, d)


def customers_from_dump_and_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the latest dump as the initial keyed table, then merge the log from the dump time on."""
    d, log = _logs(spark, base_dir, "customer_dumps", "customer_log")
    folder = f"{workspace.job_dir(spark, 'customers_from_dump_and_log', base_dir)}/run={_run_id()}"
    loaded = dumps.latest_dump(d).select(*schemas.CUSTOMER_COLUMNS)
    table = UpsertTable(spark, folder, ["id"], loaded.schema)
    table.write(loaded, 0)
    since = dumps.dump_cutoff_ms(d)
    if since is not None:
        table.write(dumps.log_tail(log, since), 1, gone=is_delete())
    return table.read()


# -- raw topics ----------------------------------------------------------------------------


def change_topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode raw records once, land the typed log apart from the rejects and
    partitioned by source table, then return the typed log."""
    (records,) = _logs(spark, base_dir, "topic_records")
    folder = f"{workspace.job_dir(spark, 'change_topic_decode', base_dir)}/run={_run_id()}"
    landed = topics.classified_records(records).withColumn("rejected", F.col("reason").isNotNull())
    landed.write.partitionBy("rejected", "source_table").parquet(folder)
    return spark.read.schema(landed.schema).parquet(folder).filter(~F.col("rejected")).select(*schemas.DECODED_CHANGE_LOG.fieldNames())


def dead_letter_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records that cannot be decoded, with the reason, written to a dead-letter folder."""
    (records,) = _logs(spark, base_dir, "topic_records")
    folder = f"{workspace.job_dir(spark, 'dead_letter_records', base_dir)}/run={_run_id()}"
    topics.dead_letters(records).write.parquet(folder)
    return spark.read.parquet(folder).select("topic", "partition", "offset", "value", "reason")


def topic_schema_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and JSON types found in each topic's records, and since when, to notice changed source tables."""
    (records,) = _logs(spark, base_dir, "topic_records")
    return topics.field_history(records)


def envelope_unwrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope records flattened to image, op, table and source time."""
    (records,) = _logs(spark, base_dir, "topic_records")
    return topics.unwrap_envelopes(records)


def order_schema_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order records across schema versions, with a field added later."""
    (records,) = _logs(spark, base_dir, "topic_records")
    return topics.order_records_all_versions(records)


def topic_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted state of each topic: latest value per key, tombstones removing keys."""
    (records,) = _logs(spark, base_dir, "topic_records")
    return topics.compact_topics(records)


def capture_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of broker-minus-commit lag per topic."""
    (records,) = _logs(spark, base_dir, "topic_records")
    return monitoring.capture_lag_percentiles(topics.decode_change_records(records, keep=("ts",)))


def topic_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow-listed events with their per-table topic, written partitioned by topic."""
    logs = _logs(spark, base_dir, "order_log", "customer_log", "product_log")
    routed = topics.route_events(logs, ["orders", "customers", "products"])
    folder = f"{workspace.job_dir(spark, 'topic_route', base_dir)}/run={_run_id()}"
    routed.write.partitionBy("topic").parquet(folder)
    return spark.read.parquet(folder).select("topic", "id", "__op", "__source_ts_ms", "__seq")


def change_log_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order log encoded as schemaless JSON key and value records."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return topics.encode_change_log(orders)


# -- customer 360 over time ---------------------------------------------------------------


def customer_360_daily_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer 360 as it stood at the end of each UTC day."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    return customer360_daily.customer_360_daily_as_of(orders, customers)


def customer_360_incremental(
    spark: SparkSession,
    base_dir: str,
    cutoff: datetime = datetime(2024, 3, 8, tzinfo=timezone.utc),
) -> DataFrame:
    """Build customer 360 from events before the cutoff, store it with its state,
    then merge the events from the cutoff on, rewriting only touched customers."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    t = int(cutoff.timestamp() * 1000)
    folder = f"{workspace.job_dir(spark, 'customer_360_incremental', base_dir)}/run={_run_id()}"
    views = live.LiveViews(spark, folder, [live.CUSTOMERS])
    for batch, part in enumerate((F.col("__source_ts_ms") < t, F.col("__source_ts_ms") >= t)):
        views.apply(batch, orders.filter(part), customers.filter(part))
    return views.read(live.CUSTOMERS)


# -- fulfilment and tier reports -----------------------------------------------------------


def order_status_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked orders per booking day and how many reached each later status."""
    (orders,) = _logs(spark, base_dir, "order_log")
    return fulfilment.order_status_funnel(orders)


def revenue_by_tier_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked orders and revenue per day by the customer's tier at booking."""
    orders, customers = _logs(spark, base_dir, "order_log", "customer_log")
    return fulfilment.revenue_by_tier_daily(orders, customers)


def product_stock_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's logged stock at the end of every UTC day while it exists."""
    (products,) = _logs(spark, base_dir, "product_log")
    return fulfilment.product_stock_daily(products)


# -- customer accounts -----------------------------------------------------------------------


def merge_customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind each customer account, found through email addresses that accounts share or shared."""
    (customers,) = _logs(spark, base_dir, "customer_log")
    return accounts.merged_accounts(customers)


def erase_deleted_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer log and dumps anew without the personal data of deleted customers, and return all rows.

    Only the new tables are free of it. Whoever owns the old ones, and those of
    earlier runs, has to delete them.
    """
    names = ("customer_log", "customer_dumps")
    stored = dict(zip(names, _logs(spark, base_dir, *names), strict=True))
    folder = f"{workspace.job_dir(spark, 'erase_deleted_customers', base_dir)}/run={_run_id()}"
    erased = accounts.erased_customers(stored["customer_log"])
    out = []
    for name, rows in stored.items():
        accounts.without_personal_data(rows, erased).write.parquet(f"{folder}/{name}.parquet")
        out.append(tables.read_table(spark, folder, name).withColumn("store", F.lit(name)))
    return out[0].unionByName(out[1], allowMissingColumns=True).select("store", "dump_date", *schemas.CUSTOMER_LOG.names)
