import re

import pytest

from changelens.llm import mixing


def plain_targets(sizes, weights, share, most):
    """Divide, cut at the limits and divide what is above again, until nothing is."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if most * sizes[s] <= level * weight[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "a b\tc", "\xa0 x", "one two three four five"]
    rows = [(i, texts[i % 5] if i % 7 else "w " * (i % 90), [None, "b", "é", "Z", "a", "hot", "hot", "hot"][i % 8], 1.0) for i in range(3000)]
    return spark.createDataFrame([*rows, (9000, None, "silent", 1.0)], "doc_id long, text string, source string, target double")


def test_targets_and_taken_words(spark, docs):
    rows = mixing.mixture(docs).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    sizes = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r["size"] * r.copies
    assert sum(want.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(taken[s] == pytest.approx(want[s], rel=0.25) for s in sizes if s != "silent")


def test_mixed_repeats_rows(spark, docs):
    plan = {r.doc_id: r.copies for r in mixing.mixture(docs).collect()}
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counts == {k: n for k, n in plan.items() if n}


def test_empty_and_wordless_tables(spark, docs):
    assert mixing.mixture(docs.limit(0)).count() == 0
    assert [r.copies for r in mixing.mixture(docs.filter("text is null")).collect()] == [0] * docs.filter("text is null").count()


def test_texts_stay_where_they_are(docs):
    plan = mixing.mixed(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
