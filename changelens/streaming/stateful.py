"""Views whose state Spark keeps for each key: order documents as they are emitted, and running customer totals.

Both take events as they arrive. What arrives late isn't corrected afterwards;
``streaming.live`` does that at a higher cost.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from changelens import schemas
from changelens.functions.columns import is_booking_event, not_delete
from changelens.plans.customer360 import order_totals
from changelens.plans.enriched import CUSTOMER_ATTRIBUTES, document_columns
from changelens.sinks.upserts import UpsertTable
from changelens.streaming.live import ENRICHED, VIEW_SCHEMAS
from changelens.streaming.runner import run_batches

_ORDER = T.StructType(
    [schemas.ORDER_LOG[c] for c in ("id", "order_ref", "product_id", "quantity", "total_amount", "currency", "status", "channel", "__source_ts_ms", "__seq")]
)
_CUSTOMER = T.StructType([schemas.CUSTOMER_LOG[c] for c in CUSTOMER_ATTRIBUTES])
_JSON = {"ignoreNullFields": "false"}


def _look_up(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Give each order event the customer's version of its time, from those that have arrived."""
    rows = pd.concat(list(frames))
    versions = {(ts, seq): event for ts, seq, event in json.loads(state.get[0])} if state.exists else {}
    new = rows[~rows["is_order"]]
    versions |= {(ts, seq): event for ts, seq, event in zip(new["ts"].tolist(), new["seq"].tolist(), new["event"], strict=True)}
    times = sorted(versions)
    state.update((json.dumps([[*at, versions[at]] for at in times]),))
    orders = rows[rows["is_order"]]
    found = [bisect_right(times, (ts, float("inf"))) for ts in orders["ts"].tolist()]
    yield pd.DataFrame({"event": orders["event"], "customer": [versions[times[k - 1]] if k else None for k in found]})


def enriched_events(orders: DataFrame, customers: DataFrame, slices: int = 8) -> DataFrame:
    """Streams of order and customer events connected by customer: one document for each order event but deletes.

    The state of a customer is the list of their versions. A customer's orders
    are spread over ``slices`` groups, each with the versions of its own, so
    that one customer with very many orders doesn't occupy one task.
    """
    order_rows = orders.filter(not_delete()).select(
        "customer_id",
        F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"),
        F.lit(True).alias("is_order"),
        F.col("__source_ts_ms").alias("ts"),
        F.col("__seq").alias("seq"),
        F.to_json(F.struct(*_ORDER.names), _JSON).alias("event"),
    )
    customer_rows = customers.select(
        F.col("id").alias("customer_id"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<bigint>")).alias("slice"),
        F.lit(False).alias("is_order"),
        F.col("__source_ts_ms").alias("ts"),
        F.col("__seq").alias("seq"),
        F.to_json(F.struct(*_CUSTOMER.names), _JSON).alias("event"),
    )
    looked = order_rows.unionByName(customer_rows).groupBy("customer_id", "slice").applyInPandasWithState(
        _look_up, "event string, customer string", "versions string", "append", GroupStateTimeout.NoTimeout
    )
    rows = looked.select(F.from_json("event", _ORDER).alias("o"), F.from_json("customer", _CUSTOMER).alias("cust")).select("o.*", "cust")
    return rows.select(F.col("__seq").alias("seq"), *document_columns(rows))


_TOTALS = "customer_id bigint, spend decimal(22,2), orders bigint, amounts bigint, last_order_time timestamp, preferred_channel string"


def emitted_documents(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/documents", ["seq"], f"seq bigint, {VIEW_SCHEMAS[ENRICHED]}")


def enriched_events_query(spark: SparkSession, orders: DataFrame, customers: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Store every document as it is emitted, once for each event, also if an event is delivered again."""
    table = emitted_documents(spark, folder)
    return run_batches(enriched_events(orders, customers), table.write, f"{folder}/checkpoint", trigger, reused=False)


def running_totals(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/totals", ["customer_id"], _TOTALS)


def customer_totals_query(
    spark: SparkSession, orders: DataFrame, folder: str, repeats_within: str = "3 days", trigger: dict | None = None
) -> StreamingQuery:
    """Keep the totals of each customer; a batch only emits the customers whose orders it books.

    An order counts at the first booking event that arrives. It is remembered
    for ``repeats_within`` of event time, within which its later events must come.
    """
    booked = orders.filter(is_booking_event() & F.col("customer_id").isNotNull())
    timed = booked.withColumn("event_time", F.timestamp_millis("__source_ts_ms")).withWatermark("event_time", repeats_within)
    totals = order_totals(timed.dropDuplicatesWithinWatermark(["id"]))
    return run_batches(totals, running_totals(spark, folder).write, f"{folder}/checkpoint", trigger, output_mode="update", reused=False)
