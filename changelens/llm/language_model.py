"""How likely a text is, by a language model trained on the corpus.

Texts are lower-cased and read as words, then an end. Each word can be drawn
whole, as often as it occurs in the training texts, or be spelt out in subword
ids, each predicted from those before it by a causal self-attention model. Both
ways count, each with a fixed share. Both learn from all training texts.

Texts are spelt in subword ids once, and these are stored; counting, learning
and scoring read them alone. Frequent words are looked up where the ids are
read. All others travel to their counts together with what spelling them out
would cost.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import attention_model
from changelens.llm.lookup import frequent
from changelens.llm.tables import read
from changelens.llm.words import mix, pieces, span_hashes, words_of
from changelens.workspace import written

#: How the byte-level vocabulary expects texts to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = 400_000  # bytes of stored ids worked off at once
_BLOCK = 1024  # ids whose vectors travel together
_KNOWN_WORDS = 400_000  # spellings a Python worker remembers, at most about 80 MB

SPELT = "doc_id long, taught boolean, ids binary"
SCORED = (
    "row long, doc_id long, n_tokens long, n_known double, counted double, score double, "
    "rest array<struct<key: long, spelt: double>>"
)


@lru_cache(maxsize=1)  # kept by a Python worker from task to task
def _tokenizer(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={})


@dataclass
class Subwords:
    """Words of many texts, each text followed by an end, and the subword ids that spell them.

    Text t has the ids ``ids[first[t]:first[t + 1]]``, the last of them its
    end. Word w begins at ``starts[w]``.
    """

    ids: np.ndarray
    first: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, column: pa.Array, tokenizer) -> Iterator[tuple[int, int, Subwords]]:
        """Ranges of rows, and what is stored for them."""
        column = column.cast(pa.large_binary())
        opens, kind = _opens(tokenizer), _kind(tokenizer)
        for a, b in pieces(column.view(pa.large_string()), _PIECE):
            part = column.slice(a, b - a)
            first = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + b - a + 1] // kind.itemsize
            ids = np.frombuffer(part.buffers()[2], kind)[first[0] : first[-1]]
            yield a, b, cls(ids, first - first[0], np.flatnonzero(opens.take(ids)))

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(mix(self.ids + np.uint64(1)), self.starts, np.append(self.starts[1:], len(self.ids)))


def _kind(tokenizer) -> np.dtype:
    """How ids are stored; the end is the one after the last of the vocabulary."""
    return np.min_scalar_type(tokenizer.n_vocab)


@lru_cache(maxsize=1)
def _opens(tokenizer) -> np.ndarray:
    """Which ids begin a word: those with a space in front, and the end."""
    return np.array([*(tokenizer.decode_single_token_bytes(i)[:1] == b" " for i in range(tokenizer.n_vocab)), True])


@lru_cache(maxsize=1)  # kept by a Python worker from task to task
def _speller(ranks: bytes) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to their subword ids, ends included, and where each text begins.

    Each word is spelt by itself, with a space before it, and then remembered.
    """
    tokenizer = _tokenizer(ranks)
    opens, kind = _opens(tokenizer), _kind(tokenizer)
    known: dict[bytes, bytes] = {}

    def learn(new: list[bytes]) -> None:
        ids = tokenizer.encode_to_numpy((b" " + b" ".join(new)).decode(), disallowed_special=()).astype(kind)
        starts = np.flatnonzero(opens[ids])
        if len(starts) == len(new):
            raw, cuts = ids.tobytes(), [*(starts * kind.itemsize).tolist(), ids.nbytes]
            known.update(zip(new, map(raw.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        else:  # other white space than that between words can join two of them
            known.update((w, tokenizer.encode_to_numpy(" " + w.decode(), disallowed_special=()).astype(kind).tobytes()) for w in new)

    def spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(texts, lower=True)
        chosen, spelling = words.distinct() if len(words.starts) else (np.zeros(0, int), np.zeros(0, int))
        raw = words.data.tobytes()
        spelt = [raw[a:b] for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist(), strict=True)]
        if len(known) > _KNOWN_WORDS:
            known.clear()
        if new := [w for w in spelt if w not in known]:
            learn(new)
        ids = [*map(known.__getitem__, spelt), kind.type(tokenizer.n_vocab).tobytes()]
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // kind.itemsize
        order = np.insert(spelling, words.first[1:], len(spelt))  # the end follows each text like a word
        per_word = size[order]
        to = np.append(0, np.cumsum(per_word))
        shift = (np.cumsum(size) - size)[order] - to[:-1]
        flat = np.frombuffer(b"".join(ids), dtype=kind)
        return flat.take(np.repeat(shift, per_word) + np.arange(to[-1])), to[words.first + np.arange(len(texts) + 1)]

    return spell


def spelt_out(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, taught, ids): the subword ids of each text of ``docs`` (doc_id, taught, text), its end included."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = _speller(shared.value)
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                ids, first = spell(part.column("text"))
                offsets = pa.array(first * ids.itemsize, pa.int32())
                column = pa.Array.from_buffers(pa.binary(), b - a, [None, offsets.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("taught"), column], ["doc_id", "taught", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "taught", "text").mapInArrow(run, SPELT)


def word_counts(spelt: DataFrame, ranks: bytes) -> DataFrame:
    """(key, uses): how often each word, and the end of a text, occurs in ``spelt``, words told apart by 64-bit hashes."""
    shared = spelt.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for _, _, found in Subwords.read(batch.column("ids"), tokenizer):
                keys, uses = np.unique(found.keys(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(uses)], ["key", "uses"])

    return spelt.select("ids").mapInArrow(run, "key long, uses long").groupBy("key").agg(F.sum("uses").alias("uses"))


def fit(docs: DataFrame, ranks: bytes, parts: Sequence[int] = (1, 8, 64), least: int = 60, passes: int = 10) -> attention_model.Model:
    """Train the attention model on every text of ``docs`` (doc_id, text)."""
    return _fitted(spelt_out(docs.withColumn("taught", F.lit(True)), ranks), ranks, parts, least, passes)


def _fitted(spelt: DataFrame, ranks: bytes, parts: Sequence[int] = (1, 8, 64), least: int = 60, passes: int = 10) -> attention_model.Model:
    """Train the attention model on every text that ``spelt`` has the ids of.

    The texts are dealt by a hash of their ids into rounds, which end at
    ``parts`` out of the last of them. In a round, each task goes on from the
    shared model through all its texts, and the models of all tasks are then
    averaged. Tasks with few texts repeat them, up to ``passes`` times, until
    they have made ``least`` steps.
    """
    spark = spelt.sparkSession
    model = attention_model.start(_tokenizer(ranks).n_vocab + 1)
    held = np.zeros_like(model.mixed, dtype=float)  # uses of each id in all rounds
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts[-1]))
    for begin, end in zip((0, *parts), parts, strict=False):
        shared = spark.sparkContext.broadcast((ranks, model))
        texts = spelt.filter((part >= begin) & (part < end)).select("ids")
        sums = texts.mapInArrow(_learner(shared, least, passes), "block int, sums binary").groupBy("block").applyInArrow(_added, "block int, sums binary")
        model = _averaged(model, {r.block: np.frombuffer(r.sums) for r in sums.collect()}, held)
    return model


def _learner(shared: Broadcast, least: int, passes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = shared.value
        learner, tokenizer = attention_model.Learner(model), _tokenizer(ranks)
        few: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, _, found in Subwords.read(batch.column("ids"), tokenizer):
                learner.learn(found.ids, found.first)
                if learner.steps < least:
                    few.append((found.ids, found.first))
        for _ in range(passes - 1):
            for ids, first in few if learner.steps < least else ():
                learner.learn(ids, first, again=True)
        # Sums over tasks give averages: an id's vector counts as often as the task met it, all else by the task's tokens.
        uses, w = learner.uses, learner.model.weights
        if total := uses.sum():
            table = np.column_stack([uses, uses[:, None] * w["embed"], learner.responsible()])
            blocks = [(at // _BLOCK, table[at : at + _BLOCK]) for at in range(0, len(table), _BLOCK) if uses[at : at + _BLOCK].any()]
            blocks.append((-1, np.concatenate([[total], *(total * w[name].ravel() for name in sorted(w) if name != "embed")])))
            for block, sums in blocks:
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([sums.tobytes()], pa.binary())], ["block", "sums"])

    return run


def _added(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer()) for x in rows.column("sums"))
    return pa.table({"block": rows.column("block").slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})


def _averaged(model: attention_model.Model, sums: dict[int, np.ndarray], held: np.ndarray) -> attention_model.Model:
    """The mean of the models that tasks made of ``model``, which stays as it is if none had a text.

    Adds to ``held`` what each distribution was responsible for.
    """
    if not sums:
        return model
    total, rest = sums[-1][0], sums[-1][1:]
    weights = {"embed": model.weights["embed"].copy()}
    for name in sorted(model.weights.keys() - {"embed"}):
        old = model.weights[name]
        weights[name], rest = (rest[: old.size] / total).reshape(old.shape).astype(np.float32), rest[old.size :]
    table = np.zeros((model.end + 1, 1 + attention_model.DIM + attention_model.MIXED))
    for block in sums.keys() - {-1}:
        part = table[block * _BLOCK : (block + 1) * _BLOCK]
        part[:] = sums[block].reshape(part.shape)
    uses, embed, more = np.split(table, [1, 1 + attention_model.DIM], axis=1)
    held += more
    met = uses[:, 0] > 0
    weights["embed"][met] = embed[met] / uses[met]
    return attention_model.Model(model.end, weights, attention_model.estimated(held, held.sum(axis=1)))


def likelihoods(docs: DataFrame, learn: Column, ranks_path: str, spelling: float = 0.5) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, ...), learning from the rows where ``learn`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are words and one end. ``n_known`` of them occur in the
    ``train_tokens`` of the training texts. ``base_score`` is what word counts
    alone make of the text, with one added to each; ``score`` is the model's,
    in which ``spelling`` is the share of words that are spelt out.
    Both are decimal logarithms. A null or blank text is an end alone. Repeated
    rows are scored and counted each, and an empty table gives an empty result.
    """
    ranks = Path(ranks_path).read_bytes()
    spelt = written(spelt_out(docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("taught"), "text"), ranks), "spelt")
    taught = spelt.filter("taught")
    counts = written(word_counts(taught, ranks), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("key")).first()
    # What each use of a word adds to the chance of drawing it whole, as a multiple of the share of spelt words.
    whole = (1 - spelling) / spelling / max(total, 1)
    known, others = frequent(counts, ["uses"])
    shared = docs.sparkSession.sparkContext.broadcast((ranks, known, _fitted(taught, ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known, model = shared.value
        tokenizer, tables = _tokenizer(ranks), model.tables()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b, found in Subwords.read(batch.column("ids"), tokenizer):
                seen = np.append(found.ids.dtype.type(model.end), found.ids[:-1])
                log_p = attention_model.log_probabilities(model, tables, seen, found.ids, found.first)
                spelt = np.add.reduceat(log_p, found.starts) / np.log(10)
                keys = found.keys().view(np.int64)
                uses, rare = known.each(keys)
                first = np.searchsorted(found.starts, found.first)
                score = spelt + np.log10(spelling) + np.logaddexp(0, np.log(np.maximum(uses * whole, 1e-300)) - spelt * np.log(10)) / np.log(10)
                sums = [np.add.reduceat(x, first[:-1]) for x in ((uses > 0).astype(float), np.log10(uses + 1), score)]
                rest = pa.StructArray.from_arrays([pa.array(keys[rare]), pa.array(spelt[rare])], ["key", "spelt"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[first], pa.int32()), rest)
                arrays = [pa.array(np.arange(row, row + b - a)), batch.column("doc_id").slice(a, b - a), pa.array(np.diff(first)), *map(pa.array, sums), lists]
                yield pa.RecordBatch.from_arrays(arrays, ["row", "doc_id", "n_tokens", "n_known", "counted", "score", "rest"])
                row += b - a

    rows = written(spelt.select("doc_id", "ids").mapInArrow(run, SCORED), "scored")
    # What a count adds to a score that so far takes the word as unknown.
    gain = F.log10(F.col("uses") * F.lit(whole)) - F.col("spelt")
    gain = F.greatest(gain, F.lit(0.0)) + F.log1p(F.pow(F.lit(10.0), -F.abs(gain))) / F.lit(float(np.log(10)))
    more = rows.select("row", F.inline("rest")).join(others, "key").groupBy("row").agg(
        F.count(F.lit(1)).alias("more_n_known"), F.sum(F.log10(F.col("uses") + 1)).alias("more_counted"), F.sum(gain).alias("more_score")
    )

    def with_more(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0))

    return rows.join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        with_more("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (with_more("counted") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        with_more("score").alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a seventh of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(True))


def scored_documents(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Likelihood of every document under a model of those that aren't held out.

    Subwords are those of ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names, unless a path is given.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = likelihoods(read(spark, sf_dir, "documents"), ~held_out(F.col("doc_id")), path)
    return rows.withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
