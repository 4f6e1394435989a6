"""Find documents that repeat or paraphrase items of a benchmark.

Benchmark items are cut into short passages, weighted by TF-IDF with document
frequencies from the whole corpus, and factorised by randomised SVDs in Spark
tasks. Each latent space has as many directions as passages, so none of them
loses weight however large the benchmark is. Every passage of the corpus is
folded into the spaces that share enough words with it, and those with a high
cosine to a benchmark passage are candidates. What a corpus passage weighs
beyond the benchmark's isn't held against it, so an item of few or common words
is also found among rare ones. A candidate counts if the longest common
subsequence of words covers most of the item, and, unless the copy is nearly
complete, if the item's answer is there as well. Items of a few words count
only where they stand word for word.

A benchmark of any size is worked off in blocks of items, so what tasks receive
is bounded. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.tables import read
from changelens.llm.words import Words, pieces, words_of

#: Words between passage starts; a passage is two steps long.
STEP = 16
#: Passages, and so directions at most, of one latent space.
RANK = 256
COSINE = 0.4
#: Cosine of a short item that is there as a whole, less rounding.
WHOLE = 0.99
#: Share of the item's words that must appear in order, and the share from which the answer needn't be checked.
COMMON, COMPLETE = 0.6, 0.9
#: Items with fewer words are found everywhere and are left out.
LEAST_WORDS = 5
#: Items with fewer words must be there word for word, as parts of them are common phrases.
SHORT_WORDS = 12
BLOCK_ITEMS = 5000


@dataclass
class Space:
    """A latent space that holds up to RANK passages of the benchmark whole."""

    terms: np.ndarray
    latent: np.ndarray
    passages: np.ndarray
    item_of: np.ndarray
    #: Squared weight of each passage, the cosine asked of it, and the least squared weight that any match shares.
    weights: np.ndarray
    limits: np.ndarray
    least: float


@dataclass
class Block:
    """A block of benchmark items with all that a task needs to find them."""

    ids: list
    items: list[np.ndarray]
    answers: list[np.ndarray | None]
    terms: np.ndarray
    idf: np.ndarray = field(default_factory=lambda: np.zeros(0))
    unseen: float = 1.0
    spaces: list[Space] = field(default_factory=list)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)


def _hashes(text: str | None) -> np.ndarray:
    words = words_of(pa.array([text], pa.string()), lower=True)
    return words.hashes() if len(words.starts) else np.zeros(0, dtype=np.uint64)


def _read_block(rows: list) -> Block | None:
    items = [(r.item_id, _hashes(r.text), _hashes(r.answer) if r.answer else None) for r in rows]
    items = [x for x in items if len(x[1]) >= LEAST_WORDS]
    if not items:
        return None
    return Block([x[0] for x in items], [x[1] for x in items], [x[2] for x in items], np.unique(np.concatenate([x[1] for x in items])))


def _document_frequencies(docs: DataFrame, block: Block) -> tuple[np.ndarray, int]:
    """In how many documents each term of the block occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, n = shared.value, 0
        found = np.zeros(len(block.terms) + 1, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text")
            for a, b in pieces(texts):
                words = words_of(texts.slice(a, b - a), lower=True)
                n += b - a
                if len(words.starts):
                    term = block.look_up(words.hashes())
                    pair = np.unique((words.text_of_word() * len(found) + term)[term >= 0])
                    found += np.bincount(pair % len(found), minlength=len(found))
        found[-1] = n
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(block.terms) + 1, dtype=np.int64)
    for r in rows:  # at most one for each term of the block
        out[r.term] = r.n
    return out[:-1], int(out[-1])


def _passage_terms(block: Block) -> tuple[list[np.ndarray], list[int]]:
    terms, item_of = [], []
    for k, item in sorted(enumerate(block.items), key=lambda x: len(x[1]) >= SHORT_WORDS):  # light passages share spaces
        for at in range(0, max(1, len(item) - STEP), STEP):
            terms.append(block.look_up(item[at : at + 2 * STEP]))
            item_of.append(k)
    return terms, item_of


def _factorise(rows: list[np.ndarray], idf: np.ndarray, power: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors of the TF-IDF matrix of passages, one row per term, and the passages in their space."""
    matrix = np.array([np.bincount(x, idf[x], len(idf)) for x in rows], dtype=np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    basis = np.random.default_rng(0).normal(size=(len(idf), min(matrix.shape))).astype(np.float32)
    for _ in range(power + 1):
        basis = matrix.T @ (matrix @ np.linalg.qr(basis)[0])
    latent = np.linalg.qr(basis)[0]
    return latent, matrix @ latent


def _spaces(spark: SparkSession, block: Block) -> list[Space]:
    """Latent spaces of all passages of the block, RANK of them in each."""
    passages, item_of = _passage_terms(block)
    terms, rows = [], []
    for at in range(0, len(passages), RANK):
        part = passages[at : at + RANK]
        terms.append(np.unique(np.concatenate(part)))
        rows.append((len(rows), [np.searchsorted(terms[-1], x).tolist() for x in part], block.idf[terms[-1]].tolist()))

    def factorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _factorise([np.array(x) for x in row["passages"]], np.array(row["idf"], dtype=np.float32))
                yield pa.RecordBatch.from_pylist([{"space": row["space"], "latent": found[0].tobytes(), "folded": found[1].tobytes()}])

    given = spark.createDataFrame(rows, "space long, passages array<array<long>>, idf array<float>").repartition(len(rows))
    out = []
    for r in sorted(given.mapInArrow(factorise, "space long, latent binary, folded binary").collect()):  # bounded by the block
        latent = np.frombuffer(r.latent, dtype=np.float32).reshape(len(terms[r.space]), -1)
        folded = np.frombuffer(r.folded, dtype=np.float32).reshape(-1, latent.shape[1])
        part, items = passages[r.space * RANK :][:RANK], np.array(item_of[r.space * RANK :][:RANK])
        weights = np.array([((np.bincount(x) * block.idf[: x.max() + 1]) ** 2).sum() for x in part])
        limits = np.array([WHOLE if len(block.items[k]) < SHORT_WORDS else COSINE for k in items])
        least = min(limit**2 * (block.idf[x] ** 2).sum() for limit, x in zip(limits, part, strict=True))
        out.append(Space(terms[r.space], latent, folded, items, weights, limits, float(least)))
    return out


def _common(item: list[int], masks: dict[int, int], text: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each word of the item."""
    full = (1 << len(item)) - 1
    state = full
    for word in text:
        hit = state & masks.get(word, 0)
        state = ((state + hit) | (state - hit)) & full
    return len(item) - state.bit_count()


class Finder:
    """Finds the items of one block in batches of texts."""

    def __init__(self, block: Block):
        self.block = block
        self.masks = []
        for item in block.items:
            masks: dict[int, int] = {}
            for k, word in enumerate(item.tolist()):
                masks[word] = masks.get(word, 0) | 1 << k
            self.masks.append(masks)
        self.square = np.append(block.idf**2, block.unseen**2)
        self.spaces = []
        for space in block.spaces:
            row = np.full(len(self.square), len(space.terms))
            row[space.terms] = np.arange(len(space.terms))
            table = np.vstack([space.latent * block.idf[space.terms, None], np.zeros((1, space.latent.shape[1]), dtype=np.float32)])
            self.spaces.append((space, row, table, np.where(row < len(space.terms), self.square, 0)))

    def candidates(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word of the passage, cosine) for passages close to one of the benchmark's."""
        counts = words.counts
        steps = -(-counts // STEP)
        text = np.repeat(np.arange(len(counts)), steps)
        inner = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
        begin = words.first[text] + inner * STEP
        term = self.block.look_up(hashes)
        energy = np.add.reduceat(self.square[term], begin)
        known = np.add.reduceat(np.where(term >= 0, self.square[term], 0), begin)
        last = np.append(text[1:] != text[:-1], True)
        norm = energy + np.where(last, 0, np.append(energy[1:], 0))
        bound = known + np.where(last, 0, np.append(known[1:], 0))
        # The part of a passage in terms of the benchmark bounds its cosine, so most need no product.
        least = min(space.least for space, *_ in self.spaces)
        near = np.flatnonzero((bound >= np.minimum(COSINE**2 * norm, least)) & ~(last & (inner > 0)))
        for part in np.array_split(near, len(near) // 500 + 1):
            at = begin[part][:, None] + np.arange(2 * STEP)
            inside = at < words.first[text[part] + 1][:, None]
            terms = np.where(inside, term[np.minimum(at, len(term) - 1)], -1)
            for space, row, table, square in self.spaces:
                close = np.flatnonzero(square[terms].sum(axis=1) >= np.minimum(COSINE**2 * norm[part], space.least))
                latent = table[row[terms[close]]].sum(axis=1)
                cosine = latent @ space.passages.T / np.sqrt(np.minimum(norm[part[close], None], space.weights))
                for k, passage in np.argwhere(cosine >= space.limits):
                    window = part[close[k]]
                    yield int(text[window]), int(space.item_of[passage]), int(begin[window]), min(float(cosine[k, passage]), 1.0)

    def find(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float]]:
        """(text, item) to (share of the item's words found in order, cosine)."""
        words = words_of(texts, lower=True)
        found: dict[tuple[int, int], tuple[float, float]] = {}
        if not len(words.starts):
            return found
        hashes = words.hashes()
        for text, item, begin, cosine in self.candidates(words, hashes):
            seen = found.get((text, item), (0.0, 0.0))
            if seen[0] == 1:
                continue
            mine = self.block.items[item]
            a, b = max(begin - len(mine), words.first[text]), min(begin + 2 * STEP + len(mine), words.first[text + 1])
            around = hashes[a:b]
            if len(mine) < SHORT_WORDS:
                if len(around) >= len(mine) and (np.lib.stride_tricks.sliding_window_view(around, len(mine)) == mine).all(axis=1).any():
                    found[text, item] = (1.0, cosine)
                continue
            shared = [word for word in around.tolist() if word in self.masks[item]]
            if len(shared) < COMMON * len(mine):
                continue
            share = _common(mine, self.masks[item], shared) / len(mine)
            if share >= COMPLETE or share >= COMMON and self.answered(item, around):
                found[text, item] = max(seen, (share, cosine))
        return found

    def answered(self, item: int, around: np.ndarray) -> bool:
        """Whether most words of the item's answer are there; its rarest words stand in for an answer not given."""
        answer = self.block.answers[item]
        if answer is None or not len(answer):
            words = np.unique(self.block.items[item])
            idf = self.block.idf[self.block.look_up(words)]
            answer = words[np.argsort(-idf, kind="stable")[: -(-len(words) // 4)]]
        return bool(np.isin(answer, around).mean() >= 0.5)


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Block]:
    """Blocks of the distinct items, ready to search with."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select("item_id", "text", answer.cast("string").alias("answer")).distinct()
    held: list = []
    rows = items.toLocalIterator()
    while True:
        row = next(rows, None)
        held += [row] if row else []
        if held and (row is None or len(held) == BLOCK_ITEMS):
            block, held = _read_block(held), []
            if block:
                found, n = _document_frequencies(docs, block)
                block.idf = np.log((n + 1) / (found + 1)).astype(np.float32) + 1
                block.unseen = float(block.idf.mean())
                block.spaces = _spaces(docs.sparkSession, block)
                yield block
        if row is None:
            return


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, common, cosine) for each row of ``docs`` and item of ``benchmark`` that it contains.

    ``common`` is the share of the item's words found in order. ``benchmark``
    has item_id and text, and may have answer. Items with a null text or fewer
    than five words are left out, and those of fewer than twelve must be there word
    for word; null and empty documents contain nothing;
    repeated rows are reported each; with either table empty so is the result.
    """
    schema = f"doc_id long, item_id {dict(benchmark.dtypes)['item_id']}, common double, cosine double"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value)
            for batch in batches:
                texts, doc_ids = batch.column("text"), batch.column("doc_id")
                for a, b in pieces(texts):
                    found = finder.find(texts.slice(a, b - a))
                    rows = [(doc_ids[a + t].as_py(), finder.block.ids[i], *x) for (t, i), x in found.items()]
                    columns = zip(*rows, strict=True) if rows else ([], [], [], [])
                    yield pa.RecordBatch.from_arrays([pa.array(c, None if rows else pa.null()) for c in columns], ["doc_id", "item_id", "common", "cosine"]).cast(
                        pa.schema({"doc_id": pa.int64(), "item_id": pa.array(finder.block.ids).type, "common": pa.float64(), "cosine": pa.float64()})
                    )

        out = out.union(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``, decided row by row without a shuffle."""
    for block in _blocks(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text"))
                clean = np.ones(batch.num_rows, dtype=bool)
                for a, b in pieces(texts):
                    clean[[a + t for t, _ in finder.find(texts.slice(a, b - a))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_matches(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
