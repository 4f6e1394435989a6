"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, targets follow from the weights, and the ratio of
target to size is the source's repetition rate. Each document is emitted
floor(rate) times, and once more with a probability equal to the fraction,
decided by a seeded hash of its id, so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.llm.tables import read
from changelens.workspace import written

WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` times all sizes by them. No target exceeds ``most`` times its
    source's size; what lies above is divided again among the others. That ends
    where every target is the smaller of its limit and weight times one common
    level, so the level is computed directly: sources reach their limits in the
    order of limit over weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))
    by = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    levelled = weighed.withColumn("level", left / by).withColumn("full", F.col("limit") / F.col("weight") <= F.col("level"))
    level = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("limit") / F.col("weight"))).over(everything)
    return levelled.select("source", "source_size", F.coalesce(F.least("limit", F.col("weight") * level), "limit").alias("target"))


def copies(rate: Column, key: Column, seed: int) -> Column:
    """How often a document is emitted: floor(rate), and one more with the fraction as probability."""
    uniform = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")).cast("long")


def mixture(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``size`` is the number of words, 0 for a null or blank text. Null is a
    source of its own. A source without words has target 0 and is left out of
    the mix. Repeated rows count and are decided alike; rows without a doc_id
    share one decision; an empty table gives an empty result.
    """
    sized = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    planned = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = planned.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))
    joined = sized.join(planned, F.col("source").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "source", "size", "source_size", "target", copies(F.col("rate"), F.col("doc_id"), seed).alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture takes it, with the columns of ``docs``."""
    plan = mixture(docs, **options).select(F.col("source").alias("of"), "source_size", "target").distinct()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Read back, the plan has a known size: while it is small, texts stay where they are.
    plan = written(plan.select("of", rate.alias("rate")), "rates")
    taken = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.of")))
    times = F.array_repeat(F.lit(1), copies(F.col("p.rate"), F.col("d.doc_id"), options.get("seed", 17)).cast("int"))
    return taken.select("d.*", F.explode(times).alias("copy of a row")).drop("copy of a row")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a 3:1:2 mix of 150 % of all words takes from every document."""
    rows = mixture(read(spark, sf_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
