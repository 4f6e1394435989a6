import os
import re
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changelens.llm import attention_model, language_model, lookup
from changelens.llm.language_model import _tokenizer, fit, likelihoods

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = {"en": "the cat sat on a mat and saw one dog".split(), "fr": "le chat est sur un tapis et voit deux chiens".split()}


def _texts(n: int) -> list[str]:
    """Made-up texts, each in the words of one language."""
    rng = np.random.default_rng(3)
    return [" ".join(rng.choice(WORDS[("en", "fr")[k % 2]], rng.integers(1, 60))) for k in range(n)]


def _plain(texts: dict, learn) -> dict:
    tokens = {k: [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for k, t in texts.items()}
    counts = Counter(w for k, ws in tokens.items() if learn(k) for w in ws)
    total = sum(counts.values())
    return {k: (len(ws), sum(w in counts for w in ws), total, sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)) for k, ws in tokens.items()}


@pytest.mark.parametrize("common", [1 << 20, 12, 1])
def test_counts_match_and_context_helps(spark, monkeypatch, common):
    monkeypatch.setattr(lookup.frequent, "__defaults__", (common,))
    texts = dict(enumerate(_texts(300))) | {300: None, 301: "", 302: " \n ", 303: "été THE cat " * 3, 304: "a" * 5000 + " cat" * 3000}
    docs = spark.createDataFrame([(k, t, 1, 2.0) for k, t in texts.items()], "doc_id long, text string, row int, score double").repartition(3)
    rows = {r.doc_id: r for r in likelihoods(docs, F.col("doc_id") % 4 != 0, RANKS).collect()}
    want = _plain(texts, lambda k: k % 4 != 0)
    assert set(rows) == set(texts)
    for k, (n, known, total, base) in want.items():
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (n, known, total)
        assert rows[k].base_score == pytest.approx(base, rel=1e-9)
        assert rows[k].score < 0
    unseen = [k for k in range(0, 300, 4)]
    assert sum(rows[k].score for k in unseen) > sum(rows[k].base_score for k in unseen)
    test_counts_match_and_context_helps.scores = getattr(test_counts_match_and_context_helps, "scores", []) + [{k: r.score for k, r in rows.items()}]
    first = test_counts_match_and_context_helps.scores[0]
    assert {k: r.score for k, r in rows.items()} == pytest.approx(first, rel=1e-6)  # whichever way a word's count is found


def test_an_empty_table_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "one text"), (None, "one text")], "doc_id long, text string")
    assert likelihoods(docs.limit(0), F.lit(True), RANKS).collect() == []
    rows = likelihoods(docs, F.lit(False), RANKS).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0)] * 2


def test_the_attention_model_learns_from_every_text(spark):
    ranks = Path(RANKS).read_bytes()
    tokenizer = _tokenizer(ranks)
    words = {i: tokenizer.decode_single_token_bytes(i) for i in range(1000, 9000)}
    ids = [i for i, w in words.items() if re.fullmatch(rb" [a-z]{3,}", w)][:901]
    short = [(k, words[i].decode()) for k, i in enumerate(ids[:600])]  # one word each, and one text of many
    docs = spark.createDataFrame([*short, (600, words[ids[600]].decode() * 2000)], "doc_id long, text string").repartition(2)
    chance = fit(docs, ranks).mixed.mean(axis=1)
    assert len(ids) == 901 and chance[ids[:601]].min() > 3 * chance[ids[601:]].max()


def test_every_token_is_scored_once_and_sees_only_what_precedes_it():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 30, n) for n in (0, 1, 15, 16, 17, 100)]
    model = attention_model.train(texts, 31, steps=3)
    due = np.concatenate([np.append(t, 30) for t in texts])
    seen = np.concatenate([np.append(30, t) for t in texts])
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    found = attention_model.log_probabilities(model, model.tables(), seen, due, first)
    assert np.isfinite(found).all() and model.mixed.sum(axis=0) == pytest.approx(1, abs=1e-3)
    for t in range(len(texts)):  # by itself, and one position at a time
        a, b = first[t], first[t + 1]
        for at in range(a, b):
            alone = attention_model.log_probabilities(model, model.tables(), seen[a : at + 1], due[a : at + 1], np.array([0, at + 1 - a]))
            assert alone[-1] == pytest.approx(found[at], abs=1e-4)


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 9, 200)
    model = attention_model.train([text], 10, steps=2)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    seen, due = np.append(9, text), np.append(text, 9)
    at, before = attention_model.windows(np.array([0, len(due)]))
    y = due[at[:, -attention_model.STEP :]].ravel()
    real = np.append(True, np.diff(at[:, -attention_model.STEP :].ravel()) != 0)
    slopes, _ = attention_model._slopes(model, seen[at], y, real, before)

    def loss() -> float:
        return -attention_model.log_probabilities(model, model.tables(), seen, due, np.array([0, len(due)])).mean()

    for name, w in model.weights.items():
        k = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        usual = w[k]
        w[k] = usual + 1e-4
        up = loss()
        w[k] = usual - 1e-4
        assert (up - loss()) / 2e-4 == pytest.approx(slopes[name][k], rel=0.02, abs=1e-5), name
        w[k] = usual


def test_each_word_is_spelt_once_and_as_in_its_text(monkeypatch):
    ranks = Path(RANKS).read_bytes()
    real, asked = _tokenizer(ranks), []

    class Counting:
        n_vocab, decode_single_token_bytes = real.n_vocab, real.decode_single_token_bytes

        def encode_to_numpy(self, text: str, **more) -> np.ndarray:
            asked.append(text)
            return real.encode_to_numpy(text, **more)

    monkeypatch.setattr(language_model, "_tokenizer", lambda _: Counting())
    spell = language_model._speller.__wrapped__(ranks)
    texts = ["The cat's  mat, 12.5", None, " \n", "x\u00a0 \u3000y \u00e9t\u00e9 <|endoftext|>", "the CAT'S mat,"]
    for _ in range(2):
        ids, first = spell(pa.array(texts, pa.string()))
        want = [real.encode(" " + " ".join(t.split(" ")), disallowed_special=()) for t in ("the cat's mat, 12.5", "x\u00a0 \u3000y \u00e9t\u00e9 <|endoftext|>", "the cat's mat,")]
        end = [real.n_vocab]
        assert ids.tolist() == want[0] + end + end + end + want[1] + end + want[2] + end
        assert first[-1] == len(ids) and len(first) == len(texts) + 1
    words = " ".join(asked).split(" ")
    assert sum(w == "cat's" for w in words) == sum(w == "mat," for w in words) == 1


def test_windows_of_a_run_add_up_to_the_same_slopes():
    rng = np.random.default_rng(2)
    first = np.cumsum([0, 1, 70, 16, 200, 5])
    due = rng.integers(0, 9, first[-1])
    due[first[1:] - 1] = 9
    seen = np.append(9, due[:-1])
    model = attention_model.start(10)
    found = []
    for run in (1, 4):
        at, before = attention_model.windows(first, run)
        scored = at[:, attention_model.WINDOW - attention_model.STEP :]
        real = attention_model._fresh(scored)
        assert sorted(scored.ravel()[real]) == list(range(len(due)))
        found.append(attention_model._slopes(model, seen[at], due[scored].ravel(), real, before)[0])
    for name, slope in found[0].items():
        assert found[1][name] == pytest.approx(slope, rel=1e-3, abs=1e-6), name


def test_large_attention_scores_stay_finite():
    rng = np.random.default_rng(4)
    due = np.append(rng.integers(0, 9, 100), 9)
    model = attention_model.start(10)
    model.weights["query"] *= 3000
    seen, first = np.append(9, due[:-1]), np.array([0, len(due)])
    together = attention_model.log_probabilities(model, model.tables(), seen, due, first)
    alone = attention_model.log_probabilities(model, model.tables(), seen[:20], due[:20], np.array([0, 20]))
    assert np.isfinite(together).all() and together[:20] == pytest.approx(alone, abs=1e-4)
