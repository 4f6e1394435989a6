import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changelens.llm import repeated_passages as rp


def plain(rows):
    """Every window of every document in a dictionary."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows if d is not None}
    least = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 12):
            least.setdefault(tuple(words[d][i : i + 13]), d)
    out = {}
    for d, w in words.items():
        gone = {k for i in range(len(w) - 12) if least[tuple(w[i : i + 13])] < d for k in range(i, i + 13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[d] = (len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up_rows():
    rng = np.random.default_rng(8)
    words = [f"v{k}ü" for k in range(60)] + ["the", "of"]
    passages = [" ".join(rng.choice(words, int(n))) for n in rng.integers(10, 60, 12)]
    rows = [(90, None), (91, ""), (92, " \n"), (93, "a\xa0b \x1c c"), (94, "the of " * 3000), (95, "the of " * 40), (96, passages[0]), (97, passages[0])]
    for d in range(70):
        parts = [" ".join(rng.choice(words, int(rng.integers(0, 80)))) if rng.random() < 0.6 else passages[rng.integers(12)] for _ in range(4)]
        rows.append((int(d * 7 % 71) - 5, "\n ".join(parts)))
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_brute_force(spark, partitions, monkeypatch):
    monkeypatch.setattr(rp, "BUCKET_BYTES", 3000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, [1]) for d, t in rows], "doc_id long, text string, spans array<int>").repartition(partitions)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept, r.kept_sha256) for r in rp.without_repeats(docs).collect()}
    assert got == plain(rows)
    assert sum(x[1] for x in got.values()) > 500


def test_common_words_fill_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(rp, "BUCKET_BYTES", 20_000)
    rng = np.random.default_rng(3)
    cores = [f"so{k} it is" for k in range(3000)]
    codes = rp.words_of(pa.array(cores)).hashes()
    at = np.arange(0, len(codes), 3)
    core = cores[int(rp.span_hashes(codes, at, at + 3).argmin())]  # the minimiser of nearly every window that has it
    text = lambda n: " ".join(f"w{k}" for k in rng.integers(50_000, size=n))
    passage = text(40)
    rows = [(d, " ".join(f"{text(9)} {core}" for _ in range(20)) + (f" {passage} " if d % 3 == 0 else " ") + text(30)) for d in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sizes = F.sum(F.octet_length("sizes") / 4)
    load = sorted(r[0] for r in rp.packed_stretches(docs).groupBy("bucket").agg(sizes).collect())
    assert len(load) > 50
    assert load[-1] < 3 * load[len(load) // 2]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept, r.kept_sha256) for r in rp.without_repeats(docs).collect()}
    assert got == plain(rows)
    assert sum(x[1] for x in got.values()) >= 199 * 40


def test_windows_with_one_hash_are_told_apart(monkeypatch):
    rows = made_up_rows()[8:30]
    monkeypatch.setattr(rp, "span_hashes", lambda codes, a, b: (np.asarray(codes)[a] % np.uint64(3)) if len(a) else np.zeros(0, np.uint64))
    doc, texts = np.array([d for d, _ in rows]), pa.array([t for _, t in rows], pa.string())
    packed = pa.Table.from_batches([rp._pack(doc, texts, 1, np.zeros(rp.CELLS, dtype=bool))])
    gone = {(d, k) for d, a, b in zip(*rp._judge(packed).to_pydict().values(), strict=True) for k in range(a, b)}
    want = plain(rows)
    assert {d: len([1 for x, _ in gone if x == d]) for d in want} == {d: x[1] for d, x in want.items()}


def test_empty_table_and_rows_without_id(spark):
    text = "q " * 20
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    assert rp.without_repeats(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.n_removed) for r in rp.without_repeats(docs).collect()) == [(0, 0), (1, 0), (2, 20), (2, 20)]
