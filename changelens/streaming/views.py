"""Continuous versions of the keyed views, as Structured Streaming queries.

Each function starts a query over change streams and returns it; the keyed
tables it maintains live under ``folder``. Every micro-batch is handled with
the same batch operators as the backfill jobs, and its writes are keyed by
the batch id, so a restart from the checkpoint (which may replay the last
uncommitted batch) neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from changelens import schemas
from changelens.functions.columns import EVENT_ORDER, is_booking_event, is_delete, not_delete
from changelens.operators.asof import asof_lookup
from changelens.operators.changelog import first_per_key, last_per_key
from changelens.plans.revenue import UNKNOWN
from changelens.sinks.upserts import UpsertTable
from changelens.sources import topics
from changelens.streaming import live
from changelens.streaming.runner import run_batches, tagged_union

ORDER = list(EVENT_ORDER)
#: How long revenue windows wait for late orders before they close.
WATERMARK_SECONDS = 5


def _side(batch: DataFrame, side: str, columns: list[str]) -> DataFrame:
    return batch.filter(F.col("__side") == side).select(*columns)


# -- current table ------------------------------------------------------------------


def current_table_query(
    spark: SparkSession, log: DataFrame, folder: str, columns: list[str], key: str = "id", trigger: dict | None = None
) -> StreamingQuery:
    """Keep a table current from its change log: each batch's last event per key
    is merged newest-wins by (commit time, offset); deletes stay as tombstones so
    a late older event cannot bring a deleted key back."""
    table = _current(spark, folder, log.schema, columns, key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(last_per_key(batch, [key]), batch_id, gone=is_delete())

    return run_batches(log, handle, f"{folder}/checkpoint", trigger)


def _current(spark: SparkSession, folder: str, log: StructType, columns: list[str], key: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/table", [key], StructType([log[c] for c in (*columns, *ORDER)]), ORDER)


def read_current_table(spark: SparkSession, folder: str, log: StructType, columns: list[str], key: str = "id") -> DataFrame:
    return _current(spark, folder, log, columns, key).read().select(*columns)


# -- served views ----------------------------------------------------------------------


def live_views_query(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    folder: str,
    names: Collection[str] = tuple(live.VIEW_KEYS),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the named views current from streams of ``order_log``, ``customer_log`` and ``product_log`` events."""
    views = live.LiveViews(spark, folder, names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        views.apply(batch_id, *(_side(batch, n, schemas.TABLE_SCHEMAS[n].names) if n in streams else None for n in LOGS))

    return run_batches(tagged_union(streams), handle, f"{folder}/checkpoint", trigger)


def live_topics_query(spark: SparkSession, records: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep all views current straight from raw capture-topic records.

    Records that can't be decoded go to ``dead_letter``. By default the query
    takes up new records until it is stopped.
    """
    views = live.LiveViews(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = topics.classified_records(batch, keep=("ts",)).persist()
        rejected = parsed.filter(F.col("reason").isNotNull()).select(*DEAD_LETTER.names)
        dead_letters(spark, folder).write(rejected, batch_id)
        logs = topics.change_logs(parsed.filter(F.col("reason").isNull()))
        views.apply(batch_id, *(logs[n] for n in LOGS))
        parsed.unpersist()

    return run_batches(records, handle, f"{folder}/checkpoint", trigger or {"processingTime": "1 second"})


LOGS = ("order_log", "customer_log", "product_log")
DEAD_LETTER = StructType([*schemas.TOPIC_RECORDS.fields[:3], StructField("value", StringType()), StructField("reason", StringType())])


def dead_letters(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/dead_letter", ["topic", "partition", "offset"], DEAD_LETTER)


# -- windowed revenue ---------------------------------------------------------------------------

_PRODUCT_HISTORY = ["id", "category", "__op", *ORDER]


def booked_category_query(
    spark: SparkSession, orders: DataFrame, products: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """First stage of streaming revenue: append each newly booked order with the
    category its product had at booking time.

    An order books at its first qualifying event seen; a table of bookings
    makes later events of the order (and redeliveries) no-ops. Product events
    are kept as they come.
    """
    bookings = UpsertTable(spark, f"{folder}/bookings", ["id"], BOOKED)
    stream = tagged_union({"o": orders, "p": products})

    def handle(batch: DataFrame, batch_id: int) -> None:
        _side(batch, "p", _PRODUCT_HISTORY).write.mode("append").parquet(f"{folder}/product_history")
        order_rows = _side(batch, "o", [f.name for f in schemas.ORDER_LOG.fields])
        cand = first_per_key(order_rows.filter(is_booking_event()), ["id"])
        cand = cand.join(bookings.read(before=batch_id).select("id"), "id", "left_anti")
        looked = asof_lookup(
            cand,
            spark.read.schema(StructType([schemas.PRODUCT_LOG[c] for c in _PRODUCT_HISTORY])).parquet(f"{folder}/product_history"),
            fact_key="product_id",
            fact_time_ms="__source_ts_ms",
            dim_columns=["category", "__op"],
            out="prod",
        )
        known = F.col("prod").isNotNull() & not_delete("prod.__op")
        booked = looked.select(
            "id",
            "created_at",
            "total_amount",
            F.when(known, F.coalesce(F.col("prod.category"), F.lit(UNKNOWN))).otherwise(F.lit(UNKNOWN)).alias("category"),
            *ORDER,
        )
        path = f"{folder}/booked/batch={batch_id}"
        try:
            # An interrupted attempt may have left none, some or all of these rows
            # (they depend only on state before the batch), so the rest is added.
            landed = spark.read.schema(BOOKED).parquet(path).select("id")
            booked = booked.join(landed, "id", "left_anti")
        except AnalysisException:
            pass
        booked.write.mode("append").parquet(path)
        bookings.write(spark.read.schema(BOOKED).parquet(path), batch_id)

    return run_batches(stream, handle, f"{folder}/checkpoint_bookings", trigger)


BOOKED = StructType([schemas.ORDER_LOG[c] for c in ("id", "created_at", "total_amount")] + [schemas.PRODUCT_LOG[c] for c in ("category", *ORDER)])


def window_revenue_query(
    spark: SparkSession, folder: str, watermark: str = f"{WATERMARK_SECONDS} seconds", size: str = "5 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Second stage: tumbling event-time windows over the booked stream with a
    watermark, each window emitted once when the watermark passes its end."""
    booked = spark.readStream.schema(BOOKED).parquet(f"{folder}/booked")
    totals = (
        booked.withWatermark("created_at", watermark)
        .groupBy(F.window("created_at", size), "category")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("__sum"),
            F.count("total_amount").alias("__nn"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "category",
            "order_count",
            F.col("__sum").cast("double").alias("total_revenue"),
            F.when(F.col("__nn") > 0, F.col("__sum").cast("double") / F.col("__nn")).alias("avg_order_value"),
        )
    )
    writer = (
        totals.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{folder}/windows")
        .option("checkpointLocation", f"{folder}/checkpoint_windows")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


# -- raw topic landing ------------------------------------------------------------------------------


def landing_queries(
    spark: SparkSession, records: DataFrame, folder: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land raw topic records as a typed change log partitioned by source table
    and UTC day, and rejected records in a dead-letter folder.

    Both use the built-in Parquet file sink, whose commit log makes each
    micro-batch land exactly once across restarts; tombstones and heartbeat
    records land nowhere.
    """
    decoded = topics.with_source_date(topics.decode_change_records(records))
    typed = (
        decoded.writeStream.format("parquet")
        .partitionBy("source_table", "source_date")
        .option("path", f"{folder}/log")
        .option("checkpointLocation", f"{folder}/checkpoint_log")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    rejected = (
        topics.dead_letters(records)
        .writeStream.format("parquet")
        .option("path", f"{folder}/dead_letter")
        .option("checkpointLocation", f"{folder}/checkpoint_dead_letter")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return typed, rejected


WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, category string, order_count bigint, "
    "total_revenue double, avg_order_value double"
)
