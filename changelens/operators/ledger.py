"""Set-based table updates: pricing new orders, advancing order status from
fulfilment scans, applying a stock ledger, and a repeatable random pick."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.columns import not_delete
from changelens.operators.asof import asof_lookup, fitted_bucket_ms

# Fulfilment steps an order moves through, in order; CANCELLED and unknown values do not move.
STATUS_STEPS = ["PLACED", "CONFIRMED", "SHIPPED", "DELIVERED"]


def price_order_requests(
    requests: DataFrame, product_log: DataFrame, bucket_ms: int | None = None
) -> DataFrame:
    """Priced order rows at the product's price when requested.

    Requests whose product has no event at or before the request, whose
    as-of event is a delete, or whose price is null are skipped.
    """
    looked = asof_lookup(
        requests,
        product_log,
        fact_key="product_id",
        fact_time_ms=F.unix_millis(F.col("requested_at")),
        dim_key="id",
        dim_columns=["price", "__op"],
        out="prod",
        bucket_ms=bucket_ms,
        fact_dedupe="request_id",
    )
    priced = looked.filter(F.col("prod").isNotNull() & not_delete("prod.__op") & F.col("prod.price").isNotNull())
    quantity = F.coalesce(F.col("quantity"), F.lit(1))
    return priced.select(
        "request_id",
        "customer_id",
        "product_id",
        quantity.alias("quantity"),
        F.col("prod.price").alias("unit_price"),
        (quantity * F.col("prod.price")).try_cast("decimal(12,2)").alias("total_amount"),
        F.lit("AED").alias("currency"),
        F.lit("PLACED").alias("status"),
        F.coalesce(F.col("channel"), F.lit("WEB")).alias("channel"),
        F.col("requested_at").alias("created_at"),
    )


def sample_per_group(df: DataFrame, group: str, pick: str, seed: int = 42) -> DataFrame:
    """One row per non-null group, chosen by the smallest seeded hash of ``pick``.

    The choice depends only on the values and the seed, never on partitioning
    or row order, and runs as a partial aggregation (no group is gathered).
    """
    score = F.struct(F.xxhash64(F.lit(seed), F.col(pick)).alias("h"), F.col(pick).alias("v"))
    return (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.min(score).alias("__s"))
        .select(group, F.col("__s.v").alias(pick))
    )


def advance_order_status(current_orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Apply fulfilment scans: each scan moves its order one step along
    PLACED -> CONFIRMED -> SHIPPED -> DELIVERED, in scan order.

    An order at step i with k scans ends at step min(i + k, 3), so only the
    number of scans and the times of the first three matter. Scans are reduced
    to that per order (a count and a top-3 window that keeps three rows per
    order on the map side), then joined to the current orders.
    """
    scans = ticks.dropDuplicates(["order_id", "tick_id"])
    counts = scans.groupBy("order_id").agg(F.count(F.lit(1)).alias("__k"))
    w = Window.partitionBy("order_id").orderBy("ticked_at", "tick_id")
    first3 = (
        scans.withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") <= 3)
        .groupBy("order_id")
        .agg(*[F.max(F.when(F.col("__rn") == i, F.col("ticked_at"))).alias(f"__t{i}") for i in (1, 2, 3)])
    )
    per_order = counts.join(first3, "order_id")
    step = F.array_position(F.array(*[F.lit(s) for s in STATUS_STEPS]), F.col("status")).cast("int") - 1
    joined = current_orders.select("id", "status", "updated_at").join(
        per_order.withColumnRenamed("order_id", "id"), "id", "left"
    )
    k = F.coalesce(F.col("__k"), F.lit(0)).cast("int")
    advances = F.when(step >= 0, F.least(k, F.lit(3) - step)).otherwise(F.lit(0))
    new_step = step + advances
    with_adv = joined.withColumn("__adv", advances)
    last_time = F.element_at(F.array("__t1", "__t2", "__t3"), F.greatest(F.col("__adv"), F.lit(1)))
    return with_adv.select(
        "id",
        F.col("status").alias("old_status"),
        F.when(F.col("__adv") > 0, F.element_at(F.array(*[F.lit(s) for s in STATUS_STEPS]), new_step + 1))
        .otherwise(F.col("status"))
        .alias("status"),
        F.col("__adv").alias("advances"),
        F.when(F.col("__adv") > 0, last_time).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def apply_stock_moves(product_log: DataFrame, moves: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Apply the stock ledger to each product, flooring at zero after every move.

    With opening stock O and prefix sums P_k of the deltas, the floored stock
    after move k is O + P_k - min(0, O + min_{j<=k} P_j). Prefix sums and
    prefix minima combine associatively, so the scan is split by (product,
    time bucket): a window per bucket gives local prefix values, a window over
    one row per (product, bucket) gives each bucket's carry-in, and the two
    combine exactly. A hot product is spread over its buckets instead of being
    sorted in one task; buckets are a day wide unless a product has more than
    about a million moves in a day.
    """
    if bucket_ms is None:
        bucket_ms = fitted_bucket_ms(moves, F.col("product_id"), F.unix_millis("moved_at"), base_ms=86_400_000)
    w_first = Window.partitionBy("id").orderBy("__source_ts_ms", "__seq")
    firsts = (
        product_log.withColumn("__rn", F.row_number().over(w_first))
        .filter(F.col("__rn") == 1)
        .select(
            "id",
            F.coalesce(F.col("stock"), F.lit(100)).cast("long").alias("opening_stock"),
            F.col("updated_at").alias("__first_updated"),
        )
    )
    valid = (
        moves.filter(F.col("delta").isNotNull())
        .dropDuplicates(["move_id"])
        .join(firsts.select(F.col("id").alias("product_id"), "opening_stock"), "product_id", "inner")
        .withColumn("__b", F.floor(F.unix_millis("moved_at") / F.lit(bucket_ms)))
        .withColumn("delta", F.col("delta").cast("long"))
    )
    local = Window.partitionBy("product_id", "__b").orderBy("moved_at", "move_id")
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = valid.withColumn("__p", F.sum("delta").over(running))
    scanned = scanned.withColumn("__m", F.min("__p").over(running))
    scanned = scanned.withColumn("__m_prev", F.lag("__m").over(local))

    per_bucket = scanned.groupBy("product_id", "__b").agg(F.sum("delta").alias("__s"), F.min("__p").alias("__bm"))
    before = Window.partitionBy("product_id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__cs", F.coalesce(F.sum("__s").over(before), F.lit(0).cast("long")))
    carry = carry.withColumn("__cm", F.min(F.col("__cs") + F.col("__bm")).over(before))
    joined = scanned.join(carry.select("product_id", "__b", "__cs", "__cm"), ["product_id", "__b"])

    opening = F.col("opening_stock")
    level = opening + F.col("__cs") + F.col("__p")
    low = opening + F.least(F.col("__cm"), F.col("__cs") + F.col("__m"))
    low_prev = opening + F.least(F.col("__cm"), F.col("__cs") + F.col("__m_prev"))
    after = level - F.least(F.lit(0).cast("long"), low)
    before_move = level - F.col("delta") - F.least(F.lit(0).cast("long"), F.coalesce(low_prev, opening))
    staged = joined.select(
        "product_id", "moved_at", "move_id", after.alias("__after"), (after != before_move).alias("__changed")
    )
    per_product = staged.groupBy("product_id").agg(
        F.max_by("__after", F.struct("moved_at", "move_id")).alias("__final"),
        F.count(F.lit(1)).alias("moves"),
        F.max(F.when(F.col("__changed"), F.col("moved_at"))).alias("__last_change"),
    )
    result = firsts.join(per_product.withColumnRenamed("product_id", "id"), "id", "left")
    return result.select(
        "id",
        F.col("opening_stock").cast("int").alias("opening_stock"),
        F.coalesce(F.col("__final"), F.col("opening_stock")).cast("int").alias("stock"),
        F.coalesce(F.col("moves"), F.lit(0)).cast("long").alias("moves"),
        F.coalesce(F.col("__last_change"), F.col("__first_updated")).alias("updated_at"),
    )
