import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changelens.llm import text_sketches as ts


def plain_likeness(a, b):
    x, y = set(Counter((a or "").split("\n")).items()), set(Counter((b or "").split("\n")).items())
    return 1 - len(x ^ y) / (len(x) + len(y))


def rows():
    texts = [None, "", "one line", "one line", "a\nb\na\n\n\nc", "a\nb\nc\n\n", "é🙂" * 9, "\n".join(f"p{i}" for i in range(900)), "\n".join(f"p{i}" for i in range(5, 905))]
    texts += ["\n".join(f"{k % 7} {j}" for j in range(k)) for k in range(1, 60, 3)]
    return [(i * 40_000 - 70_000, t) for i, t in enumerate(texts)]


def test_equals_comparing_the_paragraphs(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows()], "doc_id long, text string, edit string, next int")
    got = {r.doc_id: r for r in ts.edited_sketches(docs).collect()}
    assert len(got) == len(rows())
    for k, (i, text) in enumerate(rows()):
        text, after = text or "", rows()[(k + 1) % len(rows())][1] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == pytest.approx(plain_likeness(text, edited)), i
        assert got[i].near_next == pytest.approx(plain_likeness(text, after)), i
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (Counter(text.split("\n")) == Counter(edited.split("\n")))


def test_peeling_reports_when_it_gets_stuck(spark):
    df = spark.range(1).select(F.array([F.lit(f"{i}") for i in range(200)]).alias("a"))
    df = df.select(ts.paragraph_digests(F.array_join("a", "\n")).alias("a"), ts.paragraph_digests(F.lit("")).alias("b"))
    df = df.withColumns({"a_table": ts.table(F.col("a")), "b_table": ts.table(F.col("b"))})
    row = df.select(ts.peel(ts.subtract(F.col("a_table"), F.col("b_table"))).alias("n"), ts.likeness("a", "b").alias("near")).first()
    assert row.n is None and row.near == 0


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(7, "a\nb"), (7, "a\nb"), (7, "c"), (None, "d"), (None, None), (1 << 40, "e"), (-5, "ff"), (7, "a\nb")]
    got = ts.edited_sketches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_chars) for r in got) == Counter((i, len(t or "")) for i, t in rows)
    assert len({r for r in got if (r.doc_id, r.n_chars) == (7, 3)}) == 1
    assert next(r for r in got if r.doc_id == 1 << 40).edited_sha256 == hashlib.sha256(b"e").hexdigest()


def test_stuck_tables_are_retried_until_all_is_recovered(spark):
    # These digests share all three cells, so that no table that holds two of them can be peeled.
    digests = [d for h in range(40_000) if (d := (h << 42 | 0x5 << 36 | 0x5 << 28 | 0x5 << 20)) < 1 << 62][:20]
    df = spark.createDataFrame([(digests,)], "raw array<long>")
    valid = F.transform("raw", lambda d: d.bitwiseOR(F.xxhash64(F.shiftrightunsigned(d, 20)).bitwiseAND(F.lit((1 << 20) - 1))))
    df = df.select(F.array_sort(valid).alias("a"), F.expr("cast(array() as array<bigint>)").alias("b"))
    one = df.select(ts.peel(ts.subtract(ts.table(F.col("a")), ts.table(F.col("b")))).alias("n"), ts._retried(F.col("a"), F.col("b")).alias("all")).first()
    assert one.n is None and getattr(one, "all") == len(digests)


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "ab\ncd")], "doc_id long, text string")
    row = ts.edited_sketches(docs).first()
    assert row.edited_sha256 == hashlib.sha256(b"ab\nab").hexdigest() and row.near_next == 1
    assert ts.edited_sketches(docs.limit(0)).count() == 0
