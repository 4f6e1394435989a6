"""Stages of the corpus pipeline on odd rows, all of them made up."""

import pytest

import corpus_pipeline as pipeline
from tests.conftest import data_dir

LONG = " ".join(f"word{k}" for k in range(60_000))
ROWS = [
    (1, "one two three four five six seven eight nine ten"),
    (2, "one two three four five six seven eight nine ten"),
    (3, "an altogether different text about the weather in spring"),
    (3, "an altogether different text about the weather in spring"),
    (4, None),
    (5, ""),
    (6, LONG),
]
CLASHING = "doc_id long, text string, first int, id int, kept int, count int, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, 2, 3, 4, ("web", None)[r[0] % 2]) for r in ROWS], CLASHING)


def test_one_row_of_each_group_stays(spark, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6]
    assert pipeline.drop_near_duplicates(spark, docs.limit(0), "").collect() == []


@pytest.mark.parametrize("stage", [pipeline.drop_toxic, pipeline.drop_benchmark])
def test_filters_keep_clean_rows_and_their_columns(spark, docs, stage):
    folder = data_dir("sf0.001")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in ROWS)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_mixing_and_token_files_cover_every_row(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    extents = pipeline.write_token_files(spark, docs, "").orderBy("start").collect()
    assert [r.doc_id for r in extents] == sorted(r[0] for r in ROWS)
    assert pipeline.write_token_files(spark, docs.limit(0), "").collect() == []


def test_kept_documents_need_no_long_list(spark):
    # Made-up texts in which one copy has to go; the ids of all that stay take more room than may be sent to every task.
    rows = [(k * 7919, " ".join(f"w{k * j % 9973}" for j in range(1, 12))) for k in range(1, 9000)]
    docs = spark.createDataFrame([*rows, (10**9, rows[0][1])], "doc_id long, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        kept = pipeline.drop_near_duplicates(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        ids = {r.doc_id for r in kept.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert rows[0][0] in ids and 10**9 not in ids
