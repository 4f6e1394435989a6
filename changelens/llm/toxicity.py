"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the average of vectors of its character n-grams, a passage the
average of its words, and a softmax over the passage vector says how likely it
is toxic. Embeddings and softmax are trained together, so a misspelt or
inflected word that was never seen takes its meaning from the n-grams it
shares with known ones. A text is as toxic as its worst passage: one insult in
a long document would vanish in an average over all of it. In training, a
toxic text therefore teaches by its worst passage only, once the first rounds
have found it.

The model is linear, so each distinct word has one number, and scoring a text
is a running sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.tables import read, sampled
from changelens.llm.words import Words, pieces, span_hashes, words_of

#: Words of a passage; passages start every half of it.
PASSAGE = 4
#: Lengths of character n-grams; a word that is shorter or as long also counts whole.
GRAMS = (3, 4, 5)
BUCKETS = 1 << 20
DIM = 8
#: Bytes of text scored at once.
_PIECE = 1 << 19
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Model:
    """What each n-gram's vector adds for the toxic against the clean class, and the bias."""

    grams: np.ndarray
    bias: float


def _word_grams(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the chosen words, and where each word's begin."""
    is_start = (words.data & 0xC0) != 0x80
    chars = np.append(np.flatnonzero(is_start), len(words.data))
    rank = np.cumsum(is_start)
    begin = rank[words.starts[which]] - 1
    count = rank[words.ends[which] - 1] - begin
    per = [np.where(count >= n, count - n + 1, 0) for n in GRAMS] + [np.ones_like(count)]
    total = np.sum(per, axis=0)
    first = np.concatenate([[0], np.cumsum(total)])
    out = np.empty(first[-1], dtype=np.int64)
    codes = _CODES[words.data]
    shift = first[:-1].copy()
    for n, k in zip((*GRAMS, None), per, strict=True):
        owner = np.repeat(np.arange(len(which)), k)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(k) - k, k)
        a = begin[owner] + inner
        b = a + (count[owner] if n is None else n)
        hashed = span_hashes(codes, chars[a], chars[b])
        out[shift[owner] + inner] = (hashed ^ np.uint64(0 if n else 0x5555)) % np.uint64(BUCKETS)
        shift += k
    return out, first


def _grams_of_distinct(words: Words, which: np.ndarray, at_once: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """The same for many words, copied out of their texts a few at a time, so that little memory is in use."""
    raw, grams, sizes = words.data.tobytes(), [], []
    for at in range(0, len(which), at_once):
        part = which[at : at + at_once]
        spelt = [raw[a:b].decode() for a, b in zip(words.starts[part].tolist(), words.ends[part].tolist(), strict=True)]
        gram, first = _word_grams(words_of(pa.array(spelt, pa.string())), np.arange(len(part)))
        grams.append(gram.astype(np.int32))
        sizes.append(np.diff(first))
    return np.concatenate(grams), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _fresh(word: np.ndarray) -> np.ndarray:
    """1 for each word, 0 where the same word stands less than a passage before it: repeats add nothing."""
    order = np.argsort(word, kind="stable")
    near = (np.diff(word[order]) == 0) & (np.diff(order) < PASSAGE)
    out = np.ones(len(word), dtype=np.float32)
    out[order[1:][near]] = 0
    return out


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges of the passages of texts whose words begin at ``first``, and each one's text."""
    counts = np.diff(first)
    step = PASSAGE // 2
    n = np.where(counts > 0, np.maximum(-(-(counts - PASSAGE) // step), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    begin = first[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    return begin, np.minimum(begin + PASSAGE, first[text + 1]), text


def train(texts: list[str], toxic: np.ndarray, rounds: int = 80, rate: float = 0.1, least: int = 15, hard: float = 150.0, seed: int = 0) -> Model:
    """Fit embeddings and softmax together by gradient steps over all passages.

    N-grams seen fewer than ``least`` times stay neutral. Once a fifth of the
    rounds has passed, a toxic text counts by its worst passage alone, and the
    worst passage of a clean text weighs ``hard`` times as much as its others.
    """
    rng = np.random.default_rng(seed)
    weights, bias = rng.normal(0, 0.1, DIM).astype(np.float32), 0.0
    words = words_of(pa.array(texts, pa.string()), lower=True)
    if not len(words.starts) or toxic.all() or not toxic.any():
        return Model(np.zeros(BUCKETS, np.float32), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))))
    unique, word = words.distinct()
    gram, at = _grams_of_distinct(words, unique)
    size = np.diff(at)
    owner = np.repeat(np.arange(len(unique), dtype=np.int32), size)
    often = np.bincount(gram, np.bincount(word)[owner], BUCKETS) >= least
    owner, gram = owner[often[gram]], gram[often[gram]]  # rarer n-grams stay at zero
    used, gram = np.unique(gram, return_inverse=True)
    gram, owner = gram.astype(np.int32), owner.astype(np.int32)
    table = rng.normal(0, 0.1, (len(used), DIM)).astype(np.float32)
    fresh = _fresh(word)
    begin, end, text = _passages(words.first)
    first_of_text = np.flatnonzero(np.diff(text, prepend=-1))
    passages = np.diff(np.append(first_of_text, len(text)))
    label = toxic[text]
    scale = PASSAGE / (end - begin)
    square = [np.zeros_like(table), np.zeros_like(weights)]
    for turn in range(rounds):
        single = np.bincount(owner, (table @ weights)[gram], len(unique)) / size
        sums = np.concatenate([[0.0], np.cumsum(single[word] * fresh, dtype=np.float64)])
        logit = (sums[end] - sums[begin]) * scale + bias
        share = np.ones(len(text))
        if turn >= rounds // 5:
            worst = logit == np.repeat(np.maximum.reduceat(logit, first_of_text), passages)
            share[label & ~worst] = 0
            share[~label & worst] = hard
        share[label] /= share[label].sum()
        share[~label] /= share[~label].sum()
        error = share * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label)
        # What each position of the text, then each distinct word and n-gram, gets of the passages that cover it.
        change = np.bincount(begin, error * scale, len(word) + 1) - np.bincount(end, error * scale, len(word) + 1)
        pull = np.bincount(word, np.cumsum(change)[:-1] * fresh, len(unique))
        pull = np.bincount(gram, (pull / size)[owner], len(used)).astype(np.float32)
        for k, (value, slope) in enumerate(((table, pull[:, None] * weights), (weights, pull @ table))):
            square[k] = 0.9 * square[k] + 0.1 * slope**2
            usual = np.sqrt(square[k])
            value -= rate * slope / (usual + 1e-9)
        bias -= rate * float(error.sum())
    grams = np.zeros(BUCKETS, dtype=np.float32)
    grams[used] = table @ weights
    return Model(grams, bias)


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability of the toxic class for each text; one without words gets the bias alone."""
    out = []
    for a, b in pieces(texts, _PIECE):
        words = words_of(texts.slice(a, b - a), lower=True)
        worst = np.full(b - a, model.bias)
        if len(words.starts):
            unique, word = words.distinct()
            gram, at = _word_grams(words, unique)
            value = np.add.reduceat(model.grams[gram], at[:-1]) / np.diff(at)
            sums = np.concatenate([[0.0], np.cumsum(value[word] * _fresh(word), dtype=np.float64)])
            begin, end, text = _passages(words.first)
            logit = (sums[end] - sums[begin]) / (end - begin) * PASSAGE + model.bias
            worst[words.counts > 0] = np.maximum.reduceat(logit, np.flatnonzero(np.diff(text, prepend=-1)))
        out.append(1 / (1 + np.exp(-np.clip(worst, -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 5_000) -> Model:
    """Train on labelled documents that aren't held out.

    The sample is bounded: at most ``per_class`` documents of either class, in
    the order of a hash of their ids, of texts up to ``max_chars`` characters.
    A task trains on it; the caller's process gets the finished model alone.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.filter(F.length("text") <= max_chars)
    labelled = known.join(short.select("doc_id"), "doc_id", "left_semi")  # ids alone; texts are fetched for the sample only
    label: dict[int, int] = {}
    for toxic in (0, 1):
        of = labelled.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        label |= {r.doc_id: toxic for r in of.select("doc_id").collect()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = {i: t for batch in batches for i, t in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True)}
        order = sorted(texts, key=lambda i: (label[i], i))
        model = train([texts[i] for i in order], np.array([label[i] for i in order], dtype=bool))
        yield pa.RecordBatch.from_pydict({"grams": [model.grams.tobytes()], "bias": [float(model.bias)]})

    found = sampled(short, list(label)).repartition(1).mapInArrow(learn, "grams binary, bias double").first()
    return Model(np.frombuffer(found.grams, dtype=np.float32), found.bias) if found else train([], np.zeros(0, dtype=bool))


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, computed from the column text alone.

    Null, empty and blank texts get the model's score for no words at all. An
    existing column of that name is replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a fixed number of buckets, whatever the corpus

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        return pd.Series(score(shared.value, pa.array(texts, pa.string())))

    return docs.withColumn("toxicity", scored("text"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on the labelled ones that aren't held out."""
    docs = read(spark, sf_dir, "documents")
    rows = toxicity(docs.select("doc_id", "text"), fit(docs, read(spark, sf_dir, "labels")))
    rows = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
