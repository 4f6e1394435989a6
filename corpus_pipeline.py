"""Turn raw documents into a training corpus, stage by stage.

Each stage works on everything its predecessor kept; results are written to
shared storage between stages, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from changelens.llm.tables import read
from changelens.workspace import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half by a model trained on the labelled ones."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"))
    return toxicity.toxicity(docs.withColumn("kept", F.struct("*")), model).filter("toxicity < 0.5").select("kept.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each group of near duplicates: that with the smallest id, or one of those that share it."""
    groups = near_duplicates.near_duplicates(docs, shingle_words=4, max_bits=4)
    first = F.count_if(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first")
    # Most ids stand for one row that stays. Only the others are listed, so that texts needn't move to be compared with a long list.
    others = written(groups.groupBy(F.col("doc_id").alias("id")).agg(first).filter("first != 1"), "other_ids")
    repeated = written(others.filter("first > 1"), "repeated_ids")
    single = docs.join(others, docs["doc_id"].eqNullSafe(others["id"]), "left_anti")
    return single.unionByName(docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["id"]), "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources reach their target weights."""
    return mixing.mixed(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The extent of each document in the corpus's token files."""
    return token_files.tokenized(docs, token_files.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
