"""Data-quality audits of change-event images and current tables: declared
constraints, unique business keys and foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.functions.columns import CATEGORIES, CHANNELS, ORDER_STATUSES, TIERS

# NOT NULL columns of each source table (all but the timestamps and orders.total_amount).
NOT_NULL = {
    "orders": ["id", "order_ref", "customer_id", "product_id", "quantity", "unit_price", "currency", "status", "channel"],
    "customers": ["id", "email", "first_name", "last_name", "city", "country", "tier"],
    "products": ["id", "sku", "name", "category", "price", "stock"],
}

# Enumerated columns and their allowed values.
ENUMS = {
    "orders": {"status": ORDER_STATUSES, "channel": CHANNELS},
    "customers": {"tier": TIERS},
    "products": {"category": CATEGORIES},
}

# Maximum text lengths in characters.
LENGTHS = {
    "orders": {"order_ref": 36, "currency": 3},
    "customers": {"email": 255, "first_name": 100, "last_name": 100, "city": 100, "country": 100},
    "products": {"sku": 50, "name": 255},
}


def _rule_checks(table: str) -> list:
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[table]]
    checks += [
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.lit(f"enum:{c}"))
        for c, values in ENUMS[table].items()
    ]
    checks += [
        F.when(F.char_length(F.col(c)) > F.lit(limit), F.lit(f"length:{c}")) for c, limit in LENGTHS[table].items()
    ]
    return checks


def constraint_violations(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per change event and broken rule, per source table.

    Each image is checked with column expressions into an array of broken
    rules; only events with violations are exploded, and copies of an event are
    removed after that, so the dedupe shuffles only violating rows.
    """
    per_table = []
    for table, log in logs.items():
        rules = F.filter(F.array(*_rule_checks(table)), lambda r: r.isNotNull())
        per_table.append(
            log.select(
                F.lit(table).alias("source_table"),
                F.col("__seq").alias("seq"),
                F.col("id"),
                F.explode(rules).alias("rule"),
            )
        )
    return reduce(DataFrame.unionByName, per_table).dropDuplicates(["source_table", "seq", "rule"])


def duplicate_keys(current: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Values of a unique business key held by more than one current id.

    Inputs are current tables (one row per id), so counting rows counts ids.
    """
    parts = []
    for table, (df, column) in current.items():
        parts.append(
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(
                F.count(F.lit(1)).alias("id_count"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
            )
            .filter(F.col("id_count") > 1)
            .select(F.lit(table).alias("source_table"), F.lit(column).alias("column_name"), "value", "id_count", "min_id", "max_id")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders whose customer or product is not a current row.

    Left anti joins on the foreign key; a hot customer id on the order side is
    split by adaptive execution's skew handling for anti joins.
    """
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "product_id")
    no_customer = o.filter(F.col("customer_id").isNotNull()).join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti"
    )
    no_product = o.filter(F.col("product_id").isNotNull()).join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_anti"
    )
    return no_customer.select("order_id", F.lit("customer").alias("missing"), "customer_id", "product_id").unionByName(
        no_product.select("order_id", F.lit("product").alias("missing"), "customer_id", "product_id")
    )


def conform_orders(order_log: DataFrame) -> DataFrame:
    """Apply the orders table's defaults and recompute its generated total per event."""
    events = order_log.dropDuplicates(["__seq"])
    quantity = F.coalesce(F.col("quantity"), F.lit(1))
    return events.select(
        "__seq",
        "id",
        quantity.alias("quantity"),
        "unit_price",
        (quantity * F.col("unit_price")).try_cast("decimal(12,2)").alias("total_amount"),
        F.coalesce(F.col("currency"), F.lit("AED")).alias("currency"),
        F.coalesce(F.col("status"), F.lit("PLACED")).alias("status"),
        F.coalesce(F.col("channel"), F.lit("WEB")).alias("channel"),
    )
