"""Keyed JSON documents for bulk delivery to a search index.

Each output row is (index_name, doc_id, doc): the index, the document id
derived from the view key, and the document as JSON text. Timestamps are
rendered as ISO-8601 UTC text ending in Z, money as JSON numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.functions.columns import iso_utc
from changelens.plans.customer360 import C360_COLUMNS
from changelens.plans.enriched import ENRICHED_COLUMNS


def _document(view: DataFrame, fields: list[str], keep_nulls: bool) -> Column:
    types = dict(view.dtypes)
    rendered = [
        iso_utc(c).alias(c) if types[c] in ("timestamp", "timestamp_ntz") else F.col(c) for c in fields
    ]
    return F.to_json(F.struct(*rendered), {"ignoreNullFields": "true" if not keep_nulls else "false"})


def to_documents(view: DataFrame, index: str, keys: list[str], fields: list[str], keep_nulls: bool) -> DataFrame:
    doc_id = F.concat_ws("_", *[F.col(k).cast("string") for k in keys])
    return view.select(
        F.lit(index).alias("index_name"),
        doc_id.alias("doc_id"),
        _document(view, fields, keep_nulls).alias("doc"),
    )


def order_documents(enriched_orders: DataFrame) -> DataFrame:
    """Enriched orders keyed by order id; absent customer fields are omitted."""
    return to_documents(enriched_orders, "enriched-orders", ["order_id"], ENRICHED_COLUMNS, keep_nulls=False)


def customer_documents(c360: DataFrame) -> DataFrame:
    """Customer 360 rows keyed by customer id; null fields are written as JSON null."""
    return to_documents(c360, "customer-360", ["customer_id"], C360_COLUMNS, keep_nulls=True)


def revenue_documents(revenue: DataFrame) -> DataFrame:
    """Revenue windows keyed by start and category; null fields are written as JSON null."""
    docs = revenue.withColumn("doc_id", F.concat_ws("_", iso_utc("window_start"), "category"))
    return docs.select(F.lit("revenue-5m").alias("index_name"), "doc_id", _document(revenue, revenue.columns, True).alias("doc"))


def _bulk_entry() -> Column:
    """An action line naming index and id, then the document."""
    action = F.to_json(F.struct(F.struct(F.col("index_name").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return F.concat(action, F.lit("\n"), F.col("doc"))


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Bulk-index request bodies, one document per row (newline-delimited JSON)."""
    return docs.select(_bulk_entry().alias("value"))


#: The most bytes that one bulk request may have, unless a single document has more.
REQUEST_BYTES = 2 << 20


def packed(docs: DataFrame, limit: int = REQUEST_BYTES) -> DataFrame:
    """Number the bulk request that each document (index_name, doc_id, doc) goes into.

    All documents of an index are thought of as lined up, and each joins the
    request of the half ``limit`` in which it begins; one that takes up more
    than half a limit goes alone. So no request exceeds the limit, and there
    are hardly more than twice as many as there must be. Lengths are added up
    by slices of the documents first, so no task sees them all.
    """
    half = limit // 2
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = docs.withColumns({
        "size": F.octet_length(_bulk_entry()) + 1,
        "slice": F.pmod(F.xxhash64("doc_id"), F.lit(slices)),
    }).withColumn("alone", (F.col("size") > half).cast("int"))
    line = ["index_name", "alone"]
    totals = sized.groupBy(*line, "slice").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy(*line).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select(*line, "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy(*line, "slice").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(begins, [*line, "slice"])
    number = 2 * F.floor((F.col("begin") + F.col("before")) / half) + F.col("alone")
    return placed.select("index_name", "doc_id", number.alias("request_no"), "doc")


def write_requests(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into bulk requests and write each body, ready to send, as a file of its own; return the packed documents."""
    packed(docs).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    entry = F.struct("doc_id", _bulk_entry().alias("entry"))
    lines = F.array_join(F.sort_array(F.collect_list(entry)).getField("entry"), "\n")
    bodies = rows.groupBy("index_name", "request_no").agg(lines.alias("value"))  # the writer ends the last line
    bodies.select("index_name", "value").write.partitionBy("index_name").option("maxRecordsPerFile", 1).text(f"{folder}/requests")
    return rows


def bulk_actions(changes: DataFrame, index: str = "enriched-orders") -> DataFrame:
    """Bulk request bodies for ``plans.enriched.index_changes``: an action line, followed by the document unless it is a delete."""
    target = F.to_json(F.struct(F.lit(index).alias("_index"), F.col("order_id").cast("string").alias("_id")))
    line = F.concat(F.lit('{"'), F.col("action"), F.lit('":'), target, F.lit("}"))
    body = _document(changes, ENRICHED_COLUMNS, keep_nulls=False)
    return changes.select(F.when(F.col("action") == "delete", line).otherwise(F.concat(line, F.lit("\n"), body)).alias("value"))


def write_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write documents keyed by doc_id as JSON lines grouped by index, and the
    same documents as bulk-index request bodies, into a new folder; return
    what was written.
    """
    docs.write.partitionBy("index_name").json(f"{folder}/documents")
    written = spark.read.schema("doc_id string, doc string, index_name string").json(f"{folder}/documents")
    bulk_lines(written).write.text(f"{folder}/bulk")
    return written.select("index_name", "doc_id", "doc")
