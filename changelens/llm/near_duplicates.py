"""Near-duplicate documents by 64-bit similarity fingerprints.

Each text is reduced to one 64-bit number in which similar texts differ in few
bits. To find all numbers that differ in at most ``max_bits`` bits, the 64
bits are cut into ``max_bits + 2`` blocks: such a pair is equal in at least
two of them. Equal numbers are merged first; then every number goes to one
bucket for each choice of two blocks, and distances are verified inside the
buckets only.

A bucket never yields all its pairs. Usual buckets are reduced to a spanning
forest where they lie. A bucket with more than ``dense_bucket`` numbers is
spread out instead: two numbers differ in at most 2r bits exactly if some
number lies within r bits of both, so each number is sent to all numbers
within r bits, and those that meet are linked. That is exact as well, and its
cost grows in proportion to the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.tables import read
from changelens.llm.words import pieces, words_of
from changelens.operators.components import components
from changelens.workspace import written

SEED = 42
#: Bytes of text, and shingles, worked off at once.
_PIECE, _SLICE = 1 << 19, 1 << 14


def _text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Bitwise majority over the XXH64 of each text's shingles, repeats included; 0 without words."""
    words = words_of(texts, lower=True).joined()
    raw = words.data.tobytes()
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    text = np.repeat(np.arange(len(counts)), shingles)
    at = np.arange(first[-1]) - first[text] + words.first[text]
    to = np.minimum(at + shingle_words, words.first[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros((len(counts), 64), dtype=np.int64)
    for a in range(0, len(at), _SLICE):  # in slices, as the bits take many times the room of the text
        here = slice(a, a + _SLICE)
        spans = zip(words.starts[at[here]].tolist(), words.ends[to[here]].tolist(), strict=True)
        hashes = np.fromiter((digest(raw[x:y], SEED) for x, y in spans), dtype="<u8", count=len(at[here]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = np.flatnonzero(np.diff(text[here], prepend=-1))
        ones[text[here][begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp): the fingerprint of each text as a signed 64-bit number.

    A-Z are lower-cased; fewer words than a shingle form one shingle; a null,
    empty or blank text has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in pieces(texts, _PIECE):
                fp = _text_fingerprints(texts.slice(a, b - a), shingle_words)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(fp)], ["doc_id", "fp"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return kept.mapInArrow(run, "doc_id long, fp long")


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of two out of ``max_bits + 2`` blocks, as signed 64-bit numbers."""
    edges = [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect whatever numbers are connected by distances up to ``max_bits``."""
    edges, left = [], fps
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            node = front.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= max_bits
            edges += [(int(node), int(x)) for x in left[near]]
            front += list(left[near])
            left = left[~near]
    return edges


def _within(max_flips: int, free_bits: list[int]) -> np.ndarray:
    """All masks with up to ``max_flips`` of the given bits set."""
    masks = [sum(1 << b for b in chosen) for k in range(max_flips + 1) for chosen in combinations(free_bits, k)]
    return np.array(masks, dtype=np.uint64).view(np.int64)


def links(numbers: DataFrame, max_bits: int = 4, dense_bucket: int = 4096) -> DataFrame:
    """Edges (a, b) between the distinct values of column fp that give the components of
    the graph linking every two values that differ in at most ``max_bits`` bits."""
    masks = _block_masks(max_bits)
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("way"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for k, m in enumerate(masks)]))
    keyed = numbers.select("fp", keys.alias("key")).select("key.way", "key.part", "fp")
    sizes = keyed.groupBy("way", "part").count().filter("count > 1")
    shared = keyed.join(sizes, ["way", "part"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("fps")
            values, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            edges = [e for a, b in zip(offsets, offsets[1:], strict=False) for e in _forest(values[a:b], max_bits)]
            a, b = zip(*edges, strict=True) if edges else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    usual = shared.filter(F.col("count") <= dense_bucket).groupBy("way", "part").agg(F.collect_list("fp").alias("fps"))
    usual = usual.select("fps").mapInArrow(connect, "a long, b long")

    reach = (max_bits + 1) // 2  # for an odd limit too far by one bit, so distances are verified again

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free = [_within(reach, [b for b in range(64) if not m >> b & 1]) for m in masks]
        for batch in batches:
            for way, fp in zip(batch.column("way").to_pylist(), batch.column("fp").to_pylist(), strict=True):
                met = free[way] ^ np.int64(fp)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(met), way, np.int32)), pa.array(met), pa.array(np.full(len(met), fp))], ["way", "met", "fp"])

    dense = shared.filter(F.col("count") > dense_bucket).select("way", "fp").mapInArrow(spread, "way int, met long, fp long")
    # Few distinct numbers lie so close to one point, whatever the size of the bucket.
    dense = dense.groupBy("way", "met").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
    return usual.union(dense.select("fps").mapInArrow(connect, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits, the row's own
    included. Texts without words share the fingerprint zero and are linked
    like any others. Rows without a doc_id get a fingerprint and the component
    of the rows they are linked to; repeated rows stay repeated; an empty table
    gives an empty result. Other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    joined = components(links(distinct.select("fp"), max_bits))
    rooted = distinct.join(joined, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_fp = rooted.join(named, "root").select("fp", "component_id")
    return prints.join(by_fp, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document: four-word shingles, up to four differing bits."""
    return near_duplicates(read(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
