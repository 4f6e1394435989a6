import os

import numpy as np
import pytest

from changelens.llm import toxicity as tx

INSULTS = ["blarghead", "snotwit", "grumfool"]  # made up for the test


def made_up_corpus(n, seed):
    """Texts of invented words; toxic ones hide one insult with a random ending."""
    rng = np.random.default_rng(seed)
    parts = ["ta", "ri", "mo", "ne", "lu", "ska", "pel", "dor", "vin", "é"]
    for i in range(n):
        words = ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(rng.integers(5, 120))]
        if i % 3 == 0:
            words[rng.integers(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "ish", "ery", "!"])
        yield i, " ".join(words), int(i % 3 == 0)


def test_held_out_accuracy(spark):
    rows = list(made_up_corpus(1500, 1))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(-1, None)], "doc_id long, toxic int")
    model = tx.fit(docs, labels)
    out = tx.toxicity(docs, model).withColumn("held_out", tx.held_out(docs.doc_id)).filter("held_out").collect()
    assert 200 < len(out) < 400
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in out]) > 0.97


def test_unseen_misspelling_and_odd_texts(spark):
    rows = list(made_up_corpus(1500, 2))
    model = tx.train([t for _, t, _ in rows], np.array([y == 1 for _, _, y in rows]))
    texts = ["ta ri snotwitz mo ne", "ta ri mo ne " * 20_000 + "xgrumfool", None, "", " \n", "ta ri mo ne", "é"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in tx.toxicity(df, model).collect()}
    assert got[0] > 0.5 and got[1] > 0.5 and got[5] < 0.5
    assert got[2] == got[3] == got[4] == pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert tx.toxicity(df.limit(0), model).count() == 0


def test_one_class_or_no_labels(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = tx.fit(df, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert 0 <= tx.toxicity(df, model).first().toxicity <= 1


def test_a_task_trains_on_the_sample(spark, monkeypatch):
    monkeypatch.setattr(tx, "train", lambda texts, toxic: tx.Model(np.zeros(tx.BUCKETS, np.float32), float(os.getpid())))
    rows = list(made_up_corpus(50, 3))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    assert tx.fit(docs, labels).bias != os.getpid()
