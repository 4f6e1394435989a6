"""Customer accounts that belong to one person, and the erasure of deleted customers' personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.functions.columns import is_delete
from changelens.operators.components import components

PERSONAL = ("email", "first_name", "last_name", "city", "country")


def mail_address(email: str | Column) -> Column:
    """An address in lower case without white space around it; null if nothing is left."""
    trimmed = F.regexp_replace(email, r"(?U)^\s+|\s+$", "")
    return F.nullif(F.lower(trimmed), F.lit(""))


def merged_accounts(customer_log: DataFrame) -> DataFrame:
    """(customer_id, person_id, accounts) for every id in the log.

    Ids are linked if they ever had the same address, deleted customers
    included; a person is everyone reachable through such links and is named by
    the smallest id. Each address links its ids to the smallest of them, so one
    that very many accounts share brings no more links than accounts.
    """
    held = customer_log.select("id", mail_address("email").alias("address")).filter("address IS NOT NULL").distinct()
    shared = held.groupBy("address").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    links = held.join(shared, "address").select(F.col("id").alias("a"), F.col("first").alias("b"))
    persons = components(links)
    sizes = persons.groupBy("root").agg(F.count(F.lit(1)).alias("accounts"))
    ids = customer_log.select("id").distinct()
    grouped = persons.join(sizes, "root")
    return ids.join(grouped, ids["id"] == grouped["node"], "left").select(
        F.col("id").alias("customer_id"),
        F.coalesce("root", "id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts"),
    )


def erased_customers(customer_log: DataFrame) -> DataFrame:
    """Ids whose last event is a delete; customers created again afterwards aren't among them."""
    last = customer_log.groupBy("id").agg(F.max_by(F.coalesce(is_delete(), F.lit(False)), F.struct("__source_ts_ms", "__seq")).alias("deleted"))
    return last.filter("deleted").select("id")


def without_personal_data(rows: DataFrame, erased: DataFrame, columns: tuple[str, ...] = PERSONAL) -> DataFrame:
    """All rows of a table, with the personal columns of erased ids set to null."""
    gone = erased.select("id", F.lit(True).alias("__erased"))
    blank = {c: F.when(F.col("__erased").isNull(), F.col(c)) for c in columns}
    return rows.join(gone, "id", "left").withColumns(blank).select(*rows.columns)
