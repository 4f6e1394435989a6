"""Sums of per-key numbers over lists of keys, where neither side need fit in memory.

The frequent keys and their numbers are sent to every task. A key counts as
frequent if it makes up at least one part in ``COMMON`` of all uses, so there
can't be more than ``COMMON`` of them, however large the table. All other keys
go through a join, where each has few rows by the same token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON = 1 << 20


@dataclass
class Frequent:
    """Keys in ascending order, and a row of numbers for each."""

    keys: np.ndarray
    values: np.ndarray

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def each(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first number of each key, 0 for keys that aren't frequent, and which keys those are."""
        at, found = self._find(keys)
        return np.where(found, self.values[at, 0] if len(self.keys) else 0.0, 0.0), ~found

    def sums(self, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums over each list ``keys[first[i]:first[i + 1]]``, and which keys are not among the frequent ones."""
        at, found = self._find(keys)
        totals = np.zeros((len(first) - 1, self.values.shape[1]))
        if found.any():
            filled = np.diff(first) > 0
            for k in range(self.values.shape[1]):
                totals[filled, k] = np.add.reduceat(np.where(found, self.values[at, k], 0), first[:-1][filled])
        return totals, ~found


def frequent(table: DataFrame, names: list[str], common: int = COMMON) -> tuple[Frequent, DataFrame]:
    """Split ``table`` (key, uses, and a number for each of ``names``) into its frequent keys and all others."""
    total = table.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    often = F.col("uses") * common >= total
    rows = table.filter(often).select("key", *[F.col(n).cast("double").alias(n) for n in names]).toPandas().sort_values("key")
    return Frequent(rows["key"].to_numpy(dtype=np.int64), rows[names].to_numpy(dtype=float)), table.filter(~often)


def with_rest(rows: DataFrame, others: DataFrame, names: list[str]) -> DataFrame:
    """Add to the sums in ``rows`` (row, rest, and a sum for each of ``names``) what the keys listed in ``rest`` contribute.

    ``row`` is unique. Keys that ``others`` lacks add nothing.
    """
    listed = rows.select("row", F.explode("rest").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("times"))
    found = listed.join(others.select("key", *names), "key")
    more = found.groupBy("row").agg(*[F.sum(F.col(n) * F.col("times")).cast("double").alias(f"rest_{n}") for n in names])
    kept = [c for c in rows.columns if c not in (*names, "rest")]
    return rows.join(more, "row", "left").select(*kept, *[(F.col(n) + F.coalesce(f"rest_{n}", F.lit(0.0))).alias(n) for n in names])
