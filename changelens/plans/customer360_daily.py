"""Customer 360 as it stood at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.columns import EVENT_ORDER, utc_date_of_ms
from changelens.operators.changelog import booked_orders


def customer_360_daily_as_of(order_log: DataFrame, customer_log: DataFrame) -> DataFrame:
    """Customer 360 as it stood at the end of each UTC day.

    An order's booking as of day D is its overall booking if that happened by
    the end of D, so per-day booking totals accumulate over days. Per-day
    totals and each customer's last event per day are aggregated first (one
    row per customer and day); a running window per customer over days then
    gives the as-of values, and a day sequence fills days without changes.
    Only the first and last day are brought to the driver (two scalars).
    """
    bounds = order_log.agg(
        utc_date_of_ms(F.min("__source_ts_ms")).alias("lo"), utc_date_of_ms(F.max("__source_ts_ms")).alias("hi")
    ).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return order_log.sparkSession.createDataFrame([], DAILY_SCHEMA)
    first_day, last_day = F.lit(lo), F.lit(hi)

    def day_of(ms: str) -> Column:
        return F.greatest(utc_date_of_ms(ms), first_day)

    b = booked_orders(order_log).filter(F.col("customer_id").isNotNull())
    chan = F.when(F.col("channel").isNotNull(), F.struct(*[F.col(c) for c in EVENT_ORDER]))
    per_day = b.groupBy("customer_id", day_of("__source_ts_ms").alias("day")).agg(
        F.sum("total_amount").cast("decimal(38,2)").alias("__spend"),
        F.count(F.lit(1)).alias("__orders"),
        F.max("created_at").alias("__last"),
        F.max_by(F.col("channel"), chan).alias("__chan"),
    )
    cust_day = (
        customer_log.filter(utc_date_of_ms("__source_ts_ms") <= last_day)
        .groupBy(F.col("id").alias("customer_id"), day_of("__source_ts_ms").alias("day"))
        .agg(
            F.max_by(F.col("tier"), F.struct(*[F.col(c) for c in EVENT_ORDER])).alias("__tier"),
            F.count(F.lit(1)).alias("__events"),
        )
    )
    changes = per_day.join(cust_day, ["customer_id", "day"], "full_outer")
    starts = changes.groupBy("customer_id").agg(F.min("day").alias("__from"))
    dense = starts.select("customer_id", F.explode(F.sequence(F.col("__from"), last_day)).alias("day"))
    filled = dense.join(changes, ["customer_id", "day"], "left")
    upto = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    result = filled.select(
        F.col("day").alias("as_of_date"),
        "customer_id",
        F.last("__tier", ignorenulls=True).over(upto).alias("tier"),
        F.sum("__events").over(upto).alias("__known"),
        F.sum("__spend").over(upto).cast("double").alias("total_spend"),
        F.sum("__orders").over(upto).alias("order_count"),
        F.max("__last").over(upto).alias("last_order_time"),
        F.last("__chan", ignorenulls=True).over(upto).alias("preferred_channel"),
    )
    return result.filter((F.col("__known") > 0) & (F.col("order_count") > 0)).drop("__known")


DAILY_SCHEMA = (
    "as_of_date date, customer_id bigint, tier string, total_spend double, order_count bigint, "
    "last_order_time timestamp, preferred_channel string"
)
