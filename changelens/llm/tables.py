"""Tables and texts that the text operators read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def sampled(docs: DataFrame, ids: list[int]) -> DataFrame:
    """(doc_id, text) for a bounded list of doc_ids, of several rows with one id the first text in order."""
    return docs.filter(F.col("doc_id").isin(ids)).groupBy("doc_id").agg(F.min("text").alias("text"))


def sampled_texts(docs: DataFrame, ids: list[int]) -> dict[int, str]:
    return {r.doc_id: r.text for r in sampled(docs, ids).collect()}
