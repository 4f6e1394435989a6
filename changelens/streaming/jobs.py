"""Continuous jobs over the table folder: each reads the change logs as streams,
runs until all available input is processed, and returns the maintained table.

State, checkpoints and outputs live in a per-input folder under the session's
checkpoint directory; running a job again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens import schemas, workspace
from changelens.plans import revenue
from changelens.sinks.upserts import stored_rows
from changelens.sources.tables import read_table, table_path
from changelens.streaming import early_orders, live, views
from changelens.streaming.runner import await_done, change_stream


def _log_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of part files.

    The path is written as a pattern, because a plain one must be a folder.
    """
    return change_stream(spark, table_path(base_dir, name).removesuffix(".parquet") + "[.]parquet", schemas.TABLE_SCHEMAS[name])


def current_orders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the current orders table from the order log read as a stream: upserts, deletes, replays skipped."""
    folder = workspace.job_dir(spark, "current_orders_stream", base_dir)
    await_done(views.current_table_query(spark, _log_stream(spark, base_dir, "order_log"), folder, schemas.ORDER_COLUMNS))
    return views.read_current_table(spark, folder, schemas.ORDER_LOG, schemas.ORDER_COLUMNS)


def _live_view(spark: SparkSession, base_dir: str, job: str, view: str) -> DataFrame:
    folder = workspace.job_dir(spark, job, base_dir)
    logs = {n: _log_stream(spark, base_dir, n) for n in ("order_log", "customer_log")}
    await_done(views.live_views_query(spark, logs, folder, [view]))
    return live.LiveViews(spark, folder, [view]).read(view)


def enriched_orders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the enriched orders view from the order and customer logs read as streams."""
    return _live_view(spark, base_dir, "enriched_orders_stream", live.ENRICHED)


def customer_360_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep customer 360 from the order and customer logs read as streams, rewriting touched customers."""
    return _live_view(spark, base_dir, "customer_360_stream", live.CUSTOMERS)


def hold_early_orders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold orders booked before their customer or product exists, and release them when it appears within 24 hours."""
    folder = workspace.job_dir(spark, "hold_early_orders_stream", base_dir)
    logs = [_log_stream(spark, base_dir, n) for n in views.LOGS]
    await_done(early_orders.early_orders_query(spark, *logs, folder))
    return early_orders.EarlyOrders(spark, folder).read()


def live_views_from_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep enriched orders, windowed revenue and customer 360 straight from the raw
    topics, until all records are taken up; ``view_name`` tells their rows apart."""
    folder = workspace.job_dir(spark, "live_views_from_topics", base_dir)
    query = views.live_topics_query(spark, _log_stream(spark, base_dir, "topic_records"), folder)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return served_views(live.LiveViews(spark, folder))


def served_views(kept: live.LiveViews) -> DataFrame:
    """All kept views as one table; columns that a view lacks are null."""
    out = None
    for name in kept.views:
        rows = kept.read(name).select(F.lit(name).alias("view_name"), "*")
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def revenue_by_window_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowed category revenue from the order and product logs as streams, each window emitted when a 5-second watermark closes it."""
    folder = workspace.job_dir(spark, "revenue_by_window_stream", base_dir)
    orders = _log_stream(spark, base_dir, "order_log")
    products = _log_stream(spark, base_dir, "product_log")
    await_done(views.booked_category_query(spark, orders, products, folder))
    if not stored_rows(spark, f"{folder}/booked", views.BOOKED).take(1):
        return spark.createDataFrame([], views.WINDOW_SCHEMA)
    await_done(views.window_revenue_query(spark, folder))
    return spark.read.schema(views.WINDOW_SCHEMA).parquet(f"{folder}/windows")


def revenue_late_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts and deletes that correct the closed windows of ``revenue_by_window_stream``, which late and reordered orders made wrong."""
    streamed = revenue_by_window_stream(spark, base_dir)
    folder = workspace.job_dir(spark, "revenue_by_window_stream", base_dir)
    newest = stored_rows(spark, f"{folder}/booked", views.BOOKED).agg(F.unix_millis(F.max("created_at"))).first()[0]
    orders, products = (read_table(spark, base_dir, n) for n in ("order_log", "product_log"))
    booked = revenue.revenue_by_window_booked(orders, products)
    if newest is None:
        return revenue.late_corrections(streamed, booked.limit(0))
    closed = F.col("window_end") <= F.timestamp_millis(F.lit(newest - 1000 * views.WATERMARK_SECONDS))
    return revenue.late_corrections(streamed.filter(closed), booked.filter(closed))


def change_topic_landing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land raw topic records as a typed change log partitioned by table and day, and rejects in a dead-letter folder, exactly once."""
    folder = workspace.job_dir(spark, "change_topic_landing_stream", base_dir)
    records = _log_stream(spark, base_dir, "topic_records")
    for q in views.landing_queries(spark, records, folder):
        await_done(q)
    landed = spark.read.parquet(f"{folder}/log")
    return landed.select(*schemas.DECODED_CHANGE_LOG.fieldNames(), "source_date")
