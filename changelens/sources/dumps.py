"""Full table dumps as change sources: the initial snapshot, and change events
recovered by diffing consecutive dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.columns import not_delete, utc_day_start
from changelens.schemas import CUSTOMER_COLUMNS

IMAGE_COLUMNS = [c for c in CUSTOMER_COLUMNS if c != "id"]


def initial_snapshot_events(dumps: DataFrame, table: str = "customers") -> DataFrame:
    """The earliest dump as snapshot-read ('r') events at 00:00 UTC of its date.

    The earliest date is fetched first, one value, and then filters the scan.
    """
    first = dumps.agg(F.min("dump_date")).first()[0]
    rows = dumps.filter(F.col("dump_date") == F.lit(first))
    return rows.select(
        *CUSTOMER_COLUMNS,
        F.lit("r").alias("__op"),
        F.lit(table).alias("__table"),
        F.unix_millis(utc_day_start("dump_date")).alias("__source_ts_ms"),
        F.lit("false").alias("__deleted"),
    )


def snapshot_diff(dumps: DataFrame, key: str = "id", compare: list[str] = IMAGE_COLUMNS) -> DataFrame:
    """Create, update and delete events between each dump and the one before it.

    Each dump row is paired with the next dump date (from a window over the
    distinct dates, one row per date), so one full outer join on (date, key)
    compares every pair of consecutive dumps at once. Applying the events to
    the earlier dump gives the later one.
    """
    dates = dumps.select("dump_date").distinct()
    nxt = dates.select("dump_date", F.lead("dump_date").over(Window.orderBy("dump_date")).alias("__next"))
    image = F.struct(*[F.col(c) for c in compare])
    prev = (
        dumps.join(F.broadcast(nxt), "dump_date")
        .filter(F.col("__next").isNotNull())
        .select(F.col("__next").alias("dump_date"), F.col(key), image.alias("before"))
    )
    has_prev = nxt.filter(F.col("__next").isNotNull()).select(F.col("__next").alias("dump_date"))
    cur = dumps.join(F.broadcast(has_prev), "dump_date", "left_semi").select(
        "dump_date", F.col(key), image.alias("after")
    )
    joined = prev.join(cur, ["dump_date", key], "full_outer")
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u"))
    )
    return joined.withColumn("op", op).filter(F.col("op").isNotNull()).select("dump_date", key, "op", "before", "after")


def dump_cutoff_ms(dumps: DataFrame) -> int | None:
    """00:00 UTC of the latest dump date, in epoch milliseconds (one scalar)."""
    value = dumps.agg(F.unix_millis(utc_day_start(F.max("dump_date")))).first()[0]
    return None if value is None else int(value)


def latest_dump(dumps: DataFrame, columns: list[str] = CUSTOMER_COLUMNS) -> DataFrame:
    latest = dumps.agg(F.max("dump_date")).first()[0]
    return dumps.filter(F.col("dump_date") == F.lit(latest)).select(*columns)


def log_tail(log: DataFrame, since_ms: int) -> DataFrame:
    """Each id's last event at or after ``since_ms`` (deletes included).

    The time bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    tail = log.filter(F.col("__source_ts_ms") >= F.lit(since_ms))
    w = Window.partitionBy("id").orderBy(F.col("__source_ts_ms").desc(), F.col("__seq").desc())
    return tail.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def bootstrap_from_dump(dumps: DataFrame, log: DataFrame, columns: list[str] = CUSTOMER_COLUMNS) -> DataFrame:
    """The table rebuilt from its latest dump plus the change log from the dump time on.

    For ids with events at or after the dump time, the last such event decides
    (a delete removes the id); other ids keep their dump row.
    """
    since = dump_cutoff_ms(dumps)
    base = latest_dump(dumps, columns)
    if since is None:
        return base
    last = log_tail(log, since)
    kept = base.join(last.select("id"), "id", "left_anti")
    live = last.filter(~F.coalesce(F.col("__op") == "d", F.lit(False))).select(*columns)
    return kept.unionByName(live)


def reconcile_log_with_dumps(log: DataFrame, dumps: DataFrame, compare: list[str] = IMAGE_COLUMNS) -> DataFrame:
    """Where a table rebuilt from its change log disagrees with a full dump of it.

    One row per dump date, id and issue: ``missing_in_log``, ``missing_in_dump``
    or ``differs:`` and the column. The log counts up to 00:00 UTC of the dump
    date, by commit time. It is first reduced to each id's last event before
    each dump, a partial aggregation; that state then holds until the dump
    before which the id has its next event, so no id brings more rows to a task
    than there are dumps.
    """
    dates = dumps.select("dump_date").distinct().agg(F.sort_array(F.collect_list("dump_date")).alias("__dates"))
    event = F.struct(*[F.col(c) for c in compare], F.col("__op"))
    before = F.size(F.filter("__dates", lambda d: F.unix_millis(utc_day_start(d)) <= F.col("__source_ts_ms")))
    last = (
        log.join(F.broadcast(dates))  # one row: the dates of all dumps
        .withColumn("__dump", before)
        .filter(F.col("__dump") < F.size("__dates"))
        .groupBy("id", "__dump")
        .agg(F.max_by(event, F.struct("__source_ts_ms", "__seq")).alias("logged"), F.first("__dates").alias("__dates"))
    )
    until = F.coalesce(F.lead("__dump").over(Window.partitionBy("id").orderBy("__dump")), F.size("__dates"))
    rebuilt = (
        last.withColumn("__until", until)
        .filter(not_delete("logged.__op"))
        .select("id", "logged", F.explode(F.slice("__dates", F.col("__dump") + 1, F.col("__until") - F.col("__dump"))).alias("dump_date"))
    )
    dumped = dumps.dropDuplicates(["dump_date", "id"]).select("dump_date", "id", F.struct(*compare).alias("dumped"))
    differing = [F.when(~F.col(f"logged.{c}").eqNullSafe(F.col(f"dumped.{c}")), F.lit(f"differs:{c}")) for c in compare]
    issues = (
        F.when(F.col("logged").isNull(), F.array(F.lit("missing_in_log")))
        .when(F.col("dumped").isNull(), F.array(F.lit("missing_in_dump")))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    return rebuilt.join(dumped, ["dump_date", "id"], "full_outer").select("dump_date", "id", F.explode(issues).alias("issue"))
