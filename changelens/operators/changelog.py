"""Change-log operators: dedupe, latest and first event per key, current tables,
bookings and validity intervals.

A change log holds one row per delivered event; redelivery repeats a row with
the same ``__seq``. Operators that pick one event per key by event order do not
need an explicit dedupe, because copies of an event are identical and either
one may win. Operators that count events dedupe inside the shuffle they
already need, never with a separate global shuffle on ``__seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.columns import EVENT_ORDER, is_booking_event, ms_to_timestamp, not_delete
from changelens.operators.scans import with_neighbours


def _order_cols(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def distinct_events(log: DataFrame, co_key: str | None = None) -> DataFrame:
    """One row per distinct ``__seq``.

    With ``co_key`` (a column equal for all copies of an event, such as the
    entity id) the dedupe runs on a hash partitioning by that column, so an
    operator keyed by it afterwards reuses the same shuffle.
    """
    if co_key is None:
        return log.dropDuplicates(["__seq"])
    return log.repartition(co_key).dropDuplicates([co_key, "__seq"])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER, last: bool = False
) -> DataFrame:
    """The first (or last) row per key in the given order.

    ``row_number() = 1`` plans as a WindowGroupLimit, which keeps only the
    leading row per key on the map side before the shuffle, so a key with many
    events ships one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order, descending=last))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    return first_per_key(df, keys, order, last=True)


def current_table(log: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Materialise a table from its change log.

    Each key's last event by (commit time, offset) decides: a delete removes
    the key, any other op (a null op included) gives that event's row image.
    A late-arriving older event never replaces a newer one.
    """
    latest = last_per_key(log, [key])
    return latest.filter(not_delete("__op")).select(*columns)


def latest_state(log: DataFrame, key: str = "id") -> DataFrame:
    """Each key's last event, deletes included (a delete carries the prior image)."""
    return last_per_key(log, [key])


def booked_orders(order_log: DataFrame) -> DataFrame:
    """Each order's booking event: its first event that is neither a delete nor cancelled.

    Returns the whole event row of the booking; later events do not undo it.
    """
    return first_per_key(order_log.filter(is_booking_event()), ["id"])


def booked_orders_view(order_log: DataFrame) -> DataFrame:
    """The booking of every order as a keyed table."""
    b = booked_orders(order_log)
    return b.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "product_id",
        "total_amount",
        "status",
        "channel",
        "created_at",
        ms_to_timestamp("__source_ts_ms").alias("booked_at"),
        F.col("__seq").alias("seq"),
    )


def validity_intervals(
    log: DataFrame, attributes: Sequence[str], key: str = "id", bucket_ms: int | None = None
) -> DataFrame:
    """Validity-interval history of an entity's attributes (slowly changing dimension).

    One row per non-delete event; ``valid_to`` is the commit time of the key's
    next event of any kind, deletes included, or null for the current version.
    The next event is found by a scan split by (key, day), so an entity with
    very many events does not load one task.
    """
    scanned = with_neighbours(log, key, ["__op"], bucket_ms)
    return scanned.filter(not_delete("__op")).select(
        key,
        *attributes,
        F.col("__seq").alias("seq"),
        ms_to_timestamp("__source_ts_ms").alias("valid_from"),
        ms_to_timestamp("__next_ts").alias("valid_to"),
    )


def align_logs(*logs: DataFrame) -> DataFrame:
    """Read change logs written under different schema versions as one table.

    Columns are matched by name; a column that an older version lacks is null
    in its rows (additive schema evolution).
    """
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log, allowMissingColumns=True)
    return out
