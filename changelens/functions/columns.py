"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation. Time arithmetic is done on epoch values, which makes every
result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event order of a change log: source commit time, then delivery offset.
EVENT_ORDER = ("__source_ts_ms", "__seq")

# Values of the source tables' enumerations, as declared in the shop schema.
ORDER_STATUSES = ["PLACED", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"]
CHANNELS = ["WEB", "MOBILE", "STORE"]
TIERS = ["STANDARD", "SILVER", "GOLD", "PLATINUM"]
CATEGORIES = ["ELECTRONICS", "GROCERY", "FASHION", "HOME", "TRAVEL", "OTHER"]

MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delete(op: str | Column = "__op") -> Column:
    """True for a delete event; a null op is not a delete."""
    return col(op).isNotNull() & (col(op) == F.lit("d"))


def not_delete(op: str | Column = "__op") -> Column:
    """Any event but a delete, a null op included; written so the Parquet scan can take it."""
    return col(op).isNull() | (col(op) != F.lit("d"))


def is_booking_event(op: str | Column = "__op", status: str | Column = "status") -> Column:
    """An order event that books the order: a known, non-delete op and a live status."""
    return (
        col(op).isNotNull()
        & (col(op) != F.lit("d"))
        & col(status).isNotNull()
        & (col(status) != F.lit("CANCELLED"))
    )


def ms_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(col(ms))


def timestamp_to_ms(ts: str | Column) -> Column:
    return F.unix_millis(col(ts))


def utc_date_of_ms(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_of_ts(ts: str | Column) -> Column:
    return utc_date_of_ms(F.unix_millis(col(ts)))


def utc_day_start(date: str | Column) -> Column:
    """00:00 UTC of a date as a timestamp."""
    return F.timestamp_seconds(F.unix_date(col(date)).cast("long") * F.lit(86_400))


def utc_minute_of_ms(ms: str | Column) -> Column:
    return F.timestamp_millis(F.floor(col(ms) / F.lit(MS_PER_MINUTE)) * F.lit(MS_PER_MINUTE))


def iso_utc(ts: str | Column) -> Column:
    """ISO-8601 UTC text ending in Z, whatever the session zone.

    The fraction follows the usual instant text form: none for whole seconds,
    else milliseconds, or microseconds when those are needed.
    """
    micros = F.unix_micros(col(ts))
    secs = F.floor(micros / F.lit(1_000_000))
    frac = micros - secs * F.lit(1_000_000)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    sod = F.pmod(secs, F.lit(86_400))
    base = F.format_string(
        "%sT%02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    fraction = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 1000 == 0, F.format_string(".%03d", (frac / 1000).cast("int")))
        .otherwise(F.format_string(".%06d", frac.cast("int")))
    )
    return F.when(col(ts).isNotNull(), F.concat(base, fraction, F.lit("Z")))


def tumbling_start(ts: str | Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of `size_seconds` holding `ts`."""
    micros = F.unix_micros(col(ts))
    size = F.lit(size_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def tumbling_end(ts: str | Column, size_seconds: int) -> Column:
    micros = F.unix_micros(col(ts))
    size = F.lit(size_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size) + size)


def full_name_strict(first: str | Column, last: str | Column) -> Column:
    """first + ' ' + last; null when either part is null (SQL CONCAT)."""
    return F.concat(col(first), F.lit(" "), col(last))


def full_name_lenient(first: str | Column, last: str | Column) -> Column:
    """first + ' ' + last with a missing part read as empty text."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def ord_struct(ts: str = "__source_ts_ms", seq: str = "__seq") -> Column:
    """Orderable event position (commit time, then delivery offset)."""
    return F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"))
