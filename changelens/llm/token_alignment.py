"""Align the tokens that two tokenizers cut the same texts into.

Tokens are intervals of bytes. All tokens of both kinds are sorted by where
they start, and the furthest end so far is carried along. Where a start reaches
it, no token spans that point, and a new group begins: groups are the smallest
stretches that both tokenizers cut in the same places. Within a group,
overlapping tokens are paired; a pair whose ends agree is a link. How often two
ids are linked in the whole corpus tells which token of one vocabulary stands
for which of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.lookup import frequent, with_rest
from changelens.llm.tables import read
from changelens.llm.words import pieces
from changelens.workspace import written

#: Bytes of text aligned at once.
_PIECE = 1 << 19
_ID = (1 << 32) - 1

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next free one from U+0100."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Side:
    """One tokenizer: a function from texts to ids, and the bytes of each id."""

    encode: object
    spelling: pa.Array
    size: np.ndarray

    @classmethod
    def of(cls, encode, tokens: list[bytes]) -> Side:
        return cls(encode, pa.array(tokens, pa.large_binary()), np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)))


@lru_cache(maxsize=1)  # kept by a Python worker from task to task
def _sides(byte_json: str, piece_model: bytes) -> tuple[Side, Side, pa.Array]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker a core, and each thread would keep memory of its own
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(byte_json)
    a.encode_special_tokens = True  # their strings in a text are plain text
    letters = _byte_letters()
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i) or "") for i in range(a.get_vocab_size())]
    b = SentencePieceProcessor(model_proto=piece_model)
    b_pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(b_pieces)]
    # Each id in decimal, followed by a comma inside its group and by the group's own mark at its end.
    texts = [f"{i}{mark}" for n, end in ((len(a_bytes), "|"), (len(b_bytes), ";")) for i in range(n) for mark in (",", end)]
    return (
        Side.of(lambda texts: [e.ids for e in a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)], a_bytes),
        Side.of(lambda texts: b.encode(texts, num_threads=1), b_bytes),
        pa.array(texts, pa.large_string()),
    )


def _buffer(strings: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all strings in a row, and where each begins."""
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset : strings.offset + len(strings) + 1]
    return memoryview(strings.buffers()[2] or b"").cast("B"), offsets


def _encoded(side: Side, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts, how many each has, and whether they spell it out with a space before it."""
    lists = side.encode(texts)
    count = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    ids = np.fromiter(chain.from_iterable(lists), dtype=np.int32, count=count.sum())
    data, at = _buffer(side.spelling.take(pa.array(ids)))
    to = np.cumsum(count)
    spelt = [data[at[a] : at[b]] == (" " + t).encode() for t, a, b in zip(texts, to - count, to, strict=True)]
    return ids, count, np.array(spelt, dtype=bool)


def intervals(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Coalesce two rows of adjoining intervals that cover the same stretch from 0 on.

    Returns the group of each interval of either row, and the pairs of
    intervals that overlap, as positions in a and b.
    """
    n = len(a_ends)
    starts = np.concatenate([a_ends[:1] * 0, a_ends[:-1], b_ends[:1] * 0, b_ends[:-1]])
    ends = np.concatenate([a_ends, b_ends])
    is_b = np.arange(len(ends)) >= n
    order = np.lexsort((is_b, starts))
    starts, is_b = starts[order], is_b[order]
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), dtype=bool)
    breaks[1:] = starts[1:] >= reach[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(breaks) - 1
    last = np.append(starts[1:] > starts[:-1], True) if len(order) else breaks  # nothing else starts in the same place
    a = np.maximum.accumulate(np.where(is_b, -1, order))[last]
    b = np.maximum.accumulate(np.where(is_b, order - n, -1))[last]
    return group[:n], group[n:], a, b


def align(texts: list[str], sides: tuple[Side, Side, pa.Array]) -> dict[str, list | np.ndarray | pa.Array]:
    """Token and group counts, a digest of the groups and the links of each text."""
    a_side, b_side, decimal = sides
    (a_ids, n_a, a_spelt), (b_ids, n_b, b_spelt) = _encoded(a_side, texts), _encoded(b_side, texts)
    usable = a_spelt & b_spelt & np.fromiter(map(bool, texts), dtype=bool, count=len(texts))
    a_ids, b_ids = a_ids[np.repeat(usable, n_a)], b_ids[np.repeat(usable, n_b)]
    n_a, n_b = n_a * usable, n_b * usable
    a_ends, b_ends = np.cumsum(a_side.size[a_ids]), np.cumsum(b_side.size[b_ids])
    a_group, b_group, a, b = intervals(a_ends, b_ends)

    together = a_ends[a] == b_ends[b]
    a, b = a[together], b[together]
    links = a_ids[a].astype(np.int64) << 32 | b_ids[b]
    first_link = np.searchsorted(a, np.concatenate([[0], np.cumsum(n_a)]))

    # Written out, a group's a ids come first, then its b ids.
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_first = np.searchsorted(a_group, np.arange(groups + 1))
    b_first = np.searchsorted(b_group, np.arange(groups + 1))
    entry = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    entry[np.arange(len(a_ids)) + b_first[a_group]] = 2 * a_ids.astype(np.int64) + (np.diff(a_group, append=groups) > 0)
    entry[np.arange(len(b_ids)) + a_first[b_group + 1]] = 2 * (len(a_side.size) + b_ids.astype(np.int64)) + (np.diff(b_group, append=groups) > 0)
    data, at = _buffer(decimal.take(pa.array(entry)))
    to = np.cumsum(n_a + n_b)
    spans = zip((to - n_a - n_b).tolist(), to.tolist(), strict=True)
    digests = [hashlib.sha256(data[at[x] : at[y] - 1]).hexdigest() if y > x else "" for x, y in spans]
    return {"n_a": n_a, "n_b": n_b, "n_groups": _groups_per_text(a_group, n_a), "groups_sha256": digests, "links": _lists(links, first_link)}


def _groups_per_text(group: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Groups of each text, from the group of each of its tokens."""
    to = np.cumsum(count)
    out = np.zeros(len(count), dtype=np.int64)
    some = count > 0
    out[some] = group[to[some] - 1] - group[to[some] - count[some]] + 1
    return out


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int64()))


def alignments(docs: DataFrame, byte_json: str, piece_model: str) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, groups_sha256, links) for every row of ``docs`` (doc_id, text, ...).

    ``byte_json`` is the file of a byte-level tokenizer (a), ``piece_model``
    that of a piece tokenizer (b) that puts a space before each text. ``row``
    numbers the rows once the result is written. A link is ``a << 32 | b``. A
    text that is null or empty, or that either tokenizer changes, has no tokens.
    Repeated rows, and rows without a doc_id, are rows like any others.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((Path(byte_json).read_text(encoding="utf-8"), Path(piece_model).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(*files.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column("text")
            for a, b in pieces(texts, _PIECE):
                found = align([t or "" for t in texts.slice(a, b - a).to_pylist()], sides)
                columns = {"row": np.arange(row, row + b - a), "doc_id": batch.column("doc_id").slice(a, b - a), **found}
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, (list, np.ndarray)) else x for x in columns.values()], list(columns))
                row += b - a

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """(key, uses, best) for every pair of ids linked anywhere: how often, and whether its b id is linked to no other a id more often."""
    counts = aligned.select(F.explode("links").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("uses"))
    counts = written(counts.withColumn("b", F.col("key").bitwiseAND(F.lit(_ID))), "linked_ids")
    most = counts.groupBy("b").agg(F.max("uses").alias("most"))
    return counts.join(most, "b").select("key", "uses", (F.col("uses") == F.col("most")).cast("long").alias("best"))


def aligned_texts(docs: DataFrame, byte_json: str, piece_model: str) -> DataFrame:
    """Counts of tokens, groups and links of each row of ``docs``, with the corpus-wide standing of its links.

    ``n_best`` counts links to the a id that the b id is linked to most often
    (ties included), ``count_sum`` adds up how often each link's ids are linked.
    An empty table gives an empty result.
    """
    aligned = written(alignments(docs, byte_json, piece_model), "alignments")
    known, others = frequent(linked_ids(aligned).withColumn("count", F.col("uses")), ["count", "best"])
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            links = batch.column("links")
            first = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            keys = links.flatten().to_numpy()
            sums, left = shared.value.sums(keys, first)
            rest = _lists(keys[left], np.concatenate([[0], np.cumsum(left)])[first])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums[:, 0]), pa.array(sums[:, 1]), rest], ["row", "count", "best", "rest"])

    summed = aligned.select("row", "links").mapInArrow(look, "row long, count double, best double, rest array<long>")
    summed = with_rest(written(summed, "link_sums"), others, ["count", "best"])
    rows = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "groups_sha256")
    standing = summed.select("row", F.col("best").cast("long").alias("n_best"), F.col("count").cast("long").alias("count_sum"))
    return rows.join(standing, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document.

    Their files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return aligned_texts(read(spark, sf_dir, "documents"), str(folder / "byte_bpe_50k.json"), str(folder / "piece_bpe_32k.model"))
