"""Keyed tables on plain Parquet: batches are appended, and reading takes the newest row of each key.

Nothing is rewritten in place, so a batch that is written again after a failure
changes nothing. Superseded rows are left behind by ``compact``, which starts
the table anew from its current rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.operators.changelog import last_per_key

_BATCH, _GONE = "__batch", "__gone"


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet rows in a folder, none if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class UpsertTable:
    """A table with one current row for each ``key``.

    The row of the latest batch counts, or with ``order`` the one that is last
    by those columns, whichever batch it came in. A deletion is a row too, so
    with ``order`` it outlasts older rows that arrive after it.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType | str, order: Sequence[str] = ()):
        schema = spark.createDataFrame([], schema).schema
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), list(key), schema
        self.order = [*order, _BATCH]
        self._stored = T.StructType([*schema.fields, T.StructField(_BATCH, T.LongType()), T.StructField(_GONE, T.BooleanType())])

    def _folder(self) -> str:
        """Where rows go since the last compaction."""
        try:
            begun = self.spark.read.schema("begun long").json(f"{self.path}/compacted").agg(F.max("begun")).first()[0]
        except AnalysisException:
            begun = None
        return f"{self.path}/rows-{begun or 0}"

    def _latest(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        rows = stored_rows(self.spark, self._folder(), self._stored)
        if before is not None:
            rows = rows.filter(F.col(_BATCH) < before)
        if of is not None:
            rows = rows.join(of, of.columns, "left_semi")
        return last_per_key(rows, self.key, self.order)

    def read(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """Current rows; with ``before``, as they stood before that batch, and with ``of`` those of the given key values only."""
        return self._latest(before, of).filter(~F.col(_GONE)).select(*self.schema.names)

    def write(self, rows: DataFrame, batch: int, gone: Column | None = None) -> None:
        """Append a batch; rows for which ``gone`` holds delete their keys."""
        flag = F.lit(False) if gone is None else F.coalesce(gone, F.lit(False))
        rows.withColumn(_GONE, flag).withColumn(_BATCH, F.lit(batch).cast("long")).select(*self._stored.names).write.mode("append").parquet(self._folder())

    def write_changes(self, rows: DataFrame, batch: int, gone: Column | None = None) -> None:
        """Append only rows that differ from the current ones, so that running a job again adds nothing."""
        flag = F.lit(False) if gone is None else F.coalesce(gone, F.lit(False))
        content = F.struct(*self.schema.names, _GONE)
        new = rows.withColumn(_GONE, flag).select(*self.schema.names, _GONE).withColumn("__new", content)
        old = self._latest().select(*self.key, content.alias("__old"))
        changed = new.join(old, self.key, "left").filter(~F.col("__new").eqNullSafe(F.col("__old"))).select("__new.*")
        self.write(changed, batch, F.col(_GONE))

    def compact(self, before: int) -> None:
        """Go on in a new folder that begins with the current rows, as they stand before the given batch."""
        self._latest(before).select(*self._stored.names).write.mode("append").parquet(f"{self.path}/rows-{before}")
        self.spark.createDataFrame([(before,)], "begun long").write.mode("append").json(f"{self.path}/compacted")
