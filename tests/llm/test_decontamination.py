import numpy as np
import pytest

from changelens.llm import decontamination as dc


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(5)
    rare = [f"{a}{b}{c}" for a in "bdfgk" for b in ("aro", "ilu", "ome", "uné") for c in ("st", "ng", "lle", "rth", "x")]
    common = ["the", "of", "and", "to", "in"]

    def text(n):
        return [str(rng.choice(common)) if rng.random() < 0.4 else str(rng.choice(rare)) + str(rng.integers(30)) for _ in range(n)]

    items = [text(int(n)) for n in rng.integers(15, 60, 40)]
    docs, want = [(0, None), (1, ""), (2, "the of and to")], set()
    for i in range(3, 400):
        words = text(int(rng.integers(5, 600)))
        if i % 10 == 0:
            item = int(rng.integers(40))
            copy = list(items[item])
            if i % 20 == 0:  # a paraphrase: every sixth word replaced
                copy[::6] = ["zzz"] * len(copy[::6])
            at = int(rng.integers(len(words) + 1))
            words[at:at] = copy
            want.add((i, item))
        docs.append((i, ("\n" if i % 3 else " ").join(words).title() if i % 4 == 0 else " ".join(words)))
    docs.append((500, "the of and " * 50_000 + " ".join(items[3])))
    want.add((500, 3))
    benchmark = [(i, " ".join(x), i, " ".join(x[1:5])) for i, x in enumerate(items)]
    benchmark += [(40, None, 0, None), (41, "the of", 0, ""), benchmark[3]]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string, doc_id long, answer string"), want


def test_copies_and_paraphrases_are_found_and_nothing_else(tables):
    docs, benchmark, want = tables
    assert {(r.doc_id, r.item_id) for r in dc.benchmark_matches(docs, benchmark).collect()} == want
    kept = dc.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()} - {d for d, _ in want}


def test_blocks_of_items_give_the_same(tables, monkeypatch):
    docs, benchmark, want = tables
    monkeypatch.setattr(dc, "BLOCK_ITEMS", 15)
    assert {(r.doc_id, r.item_id) for r in dc.benchmark_matches(docs, benchmark).collect()} == want


def test_exact_copies_of_a_large_benchmark_are_found(spark):
    rng = np.random.default_rng(7)
    text = lambda n: " ".join(f"w{k}" for k in np.where(rng.random(n) < 0.3, rng.integers(50, size=n), rng.integers(20_000, size=n)))
    items = [text(int(n)) for n in rng.integers(15, 60, 2000)]
    copied = range(0, 2000, 10)
    docs = [(i, f"{text(100)} {items[i]} {text(100)}") for i in copied] + [(i, text(250)) for i in range(2000, 2200)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.benchmark_matches(docs, benchmark).collect()}
    assert {(i, i) for i in copied} - found == set()
    assert not {r.doc_id for r in dc.without_benchmark(docs, benchmark).collect()} & set(copied)


def test_short_items_are_found_word_for_word(spark):
    rng = np.random.default_rng(9)
    text = lambda n: " ".join(f"r{k}" for k in rng.integers(100_000, size=n))
    common = ["who", "was", "the", "first", "to", "see", "it", "from", "above", "and", "when"]
    items = {n: " ".join(common[:n]) for n in range(5, 12)} | {20: " ".join(common[::-1] + common[:9:2] + common[1:9:2])}
    docs = [(n, f"{text(200 + 3 * n)} {item.upper()} {text(190)}") for n, item in items.items()]
    docs += [(100, text(50) + " who was not the first to see it"), (101, items[5]), (102, "x " + items[5]), (103, " ".join(common[1:5]))]
    docs += [(1000 + i, f"{text(30)} {' '.join(rng.permutation(common))}") for i in range(300)]  # the same words in other orders
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.benchmark_matches(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert {x for x in found if x[0] < 1000 and x[1] < 12} == {(n, k) for n in range(5, 12) for k in range(5, n + 1)} | {(101, 5), (102, 5)}
    assert (20, 20) in found


def test_empty_tables(tables):
    docs, benchmark, _ = tables
    assert dc.benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert dc.benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert dc.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_common_subsequence():
    masks = {1: 0b1001, 2: 0b0010, 3: 0b0100}
    assert dc._common([1, 2, 3, 1], masks, [1, 3, 2, 9, 1]) == 3
