"""Remove passages that an earlier document already has, by exact windows of words.

Every window of ``WINDOW`` consecutive words has a minimiser: the smallest hash
among its shorter runs of ``CORE`` words. Neighbouring windows mostly share it,
so a stretch of them travels as one packed string to the bucket of that
minimiser, instead of each window on its own. Equal windows have equal
minimisers and so meet in one bucket, where sorting finds the smallest
document of each.

Stretches that repeat within a batch of texts are settled there, and only the
smallest document's copy travels on, so a passage that a third of all
documents share reaches its bucket once for each batch.

A run of words that is common everywhere would draw far more than one bucket's
share. All texts are weighed for such minimisers first; their windows travel
one by one, each to the bucket of its own hash, where equal ones still meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.tables import read
from changelens.llm.words import Words, pieces, span_hashes, words_of

WINDOW = 13
CORE = 3
#: Windows of one packed string at most, and bytes of text for each bucket.
STRETCH = 64
BUCKET_BYTES = 4 << 20
#: Minimisers are weighed in this many cells.
CELLS = 1 << 20

_PACKED = "bucket long, doc_ids binary, starts binary, sizes binary, words binary"
_SPANS = "doc_id long, start long, stop long"


def _take(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The spans of an array one after the other."""
    size = ends - starts
    return data[np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())]


def _stretches(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each stretch that shares a minimiser, and the minimiser."""
    n = len(hashes) - CORE + 1
    cores = span_hashes(hashes, np.arange(n), np.arange(n) + CORE) if n > 0 else np.zeros(0, np.uint64)
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(hashes))
    window = np.flatnonzero(left >= WINDOW)
    if not len(window):
        return window, window, cores[:0]
    span = WINDOW - CORE + 1
    least, width = cores, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[window], least[window + span - width])
    new = np.append(True, (np.diff(window) != 1) | (least[1:] != least[:-1]))
    begin = np.flatnonzero(new)
    since = np.arange(len(window)) - np.repeat(begin, np.diff(np.append(begin, len(window))))
    begin = np.flatnonzero(since % STRETCH == 0)
    return window[begin], window[np.append(begin[1:], len(window)) - 1], least[begin]


def _cell(minimiser: np.ndarray) -> np.ndarray:
    return (minimiser % np.uint64(CELLS)).astype(np.int64)


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of stretches in the cells that stand out among these texts; cell -1 has the bytes of all texts."""
    total, weight = 0, np.zeros(CELLS)
    for batch in batches:
        texts = batch.column("text")
        for a, b in pieces(texts):
            words = words_of(texts.slice(a, b - a))
            total += len(words.data)
            if len(words.starts):
                first, last, minimiser = _stretches(words, words.hashes())
                np.add.at(weight, _cell(minimiser), words.ends[last + WINDOW - 1] - words.starts[first])
    heavy = np.flatnonzero(weight > 8 * weight.mean() + 500)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(heavy, -1)), pa.array(np.append(weight[heavy], total).astype(np.int64))], ["cell", "bytes"])


def _load(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of buckets, and for each cell whether it would overfill one."""
    cells = docs.select("text").mapInArrow(_weigh, "cell long, bytes long").groupBy("cell").agg(F.sum("bytes").alias("bytes"))
    found = cells.filter((F.col("bytes") > BUCKET_BYTES) | (F.col("cell") < 0)).toArrow()  # at most one row for each cell
    cell, size = found.column("cell").to_numpy(), found.column("bytes").to_numpy()
    total = int(size[cell < 0].sum())
    common = np.zeros(CELLS, dtype=bool)
    common[cell[(cell >= 0) & (size > 8 * total / CELLS)]] = True
    return total // BUCKET_BYTES + 1, common


def _split(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, minimiser: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same stretches, but those of common minimisers cut into single windows that go by their own hash."""
    alone = common[_cell(minimiser)]
    windows = np.where(alone, last - first + 1, 1)
    alone, last, minimiser = (np.repeat(x, windows) for x in (alone, last, minimiser))
    first = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(len(alone))
    last[alone] = first[alone]
    minimiser[alone] = span_hashes(hashes, first[alone], first[alone] + WINDOW)
    return first, last, minimiser


def _pack(doc_ids: np.ndarray, texts: pa.Array, buckets: int, common: np.ndarray) -> pa.RecordBatch:
    """Packed stretches by bucket; spans already known to repeat go along without words."""
    words = words_of(texts).joined()
    hashes = words.hashes() if len(words.starts) else np.zeros(0, np.uint64)
    first, last, minimiser = _stretches(words, hashes)
    if len(first):
        first, last, minimiser = _split(hashes, first, last, minimiser, common)
    stop = last + WINDOW
    doc = doc_ids[words.text_of_word()[first]] if len(first) else np.zeros(0, np.int64)
    inside = first - words.first[:-1][words.text_of_word()[first]] if len(first) else first
    content = span_hashes(hashes, first, stop) if len(first) else minimiser
    order = np.lexsort((doc, content))
    begins = np.flatnonzero(np.append(True, np.diff(content[order]) != 0)) if len(order) else order
    leader = np.empty_like(order)
    leader[order] = np.repeat(order[begins], np.diff(np.append(begins, len(order))))
    raw, a, b = words.data.tobytes(), words.starts[first], words.ends[stop - 1] + 1 if len(first) else stop
    settled = np.flatnonzero(doc > doc[leader])
    same = [raw[a[i] : b[i]] == raw[a[j] : b[j]] for i, j in zip(settled.tolist(), leader[settled].tolist(), strict=True)]
    settled = settled[np.array(same, dtype=bool)]
    travels = np.ones(len(first), dtype=bool)
    travels[settled] = False
    rows = []
    bucket = (minimiser % np.uint64(buckets)).astype(np.int64)
    # Settled spans go wherever their documents' numbers point, so that no bucket gathers them.
    bucket[settled] = doc[settled] % buckets
    order = np.lexsort((travels, bucket))
    key = bucket[order] * 2 + travels[order]
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(key) != 0)), len(order)) if len(order) else np.zeros(1, int)
    press = zstandard.ZstdCompressor(3)
    for x, y in zip(cuts[:-1], cuts[1:], strict=True):
        part = order[x:y]
        text = press.compress(_take(words.data, a[part], b[part]).tobytes()) if travels[part[0]] else None
        size = (stop - first)[part].astype(np.int32)
        rows.append((int(bucket[part[0]]), doc[part].tobytes(), inside[part].astype(np.int32).tobytes(), size.tobytes(), text))
    kinds = [pa.int64(), *[pa.binary()] * 4]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["bucket", "doc_ids", "starts", "sizes", "words"])


def _later_windows(doc: np.ndarray, hashes: np.ndarray, at: np.ndarray, words: Words) -> np.ndarray:
    """For windows at words ``at`` of documents ``doc``: whether a smaller document has an equal one."""
    key = span_hashes(hashes, at, at + WINDOW)
    order = np.lexsort((doc, key))
    begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    leader = np.empty_like(order)
    leader[order] = np.repeat(order[begins], np.diff(np.append(begins, len(order))))
    later = np.flatnonzero(leader != np.arange(len(order)))
    raw, a, b = words.data.tobytes(), words.starts[at], words.ends[at + WINDOW - 1]
    out = doc > doc[leader]
    unlike = [raw[a[i] : b[i]] != raw[a[j] : b[j]] for i, j in zip(later.tolist(), leader[later].tolist(), strict=True)]
    for shared in np.unique(key[later[np.array(unlike, dtype=bool)]]):  # different windows with one hash
        group = order[np.searchsorted(key[order], shared) : np.searchsorted(key[order], shared, side="right")]
        least: dict[bytes, int] = {}
        for i in group:  # smallest document first
            out[i] = doc[i] > least.setdefault(raw[a[i] : b[i]], doc[i])
    return out


def _judge(table: pa.Table) -> pa.Table:
    """Spans of words to remove, from all that came to one bucket."""
    spans, press = [], zstandard.ZstdDecompressor()
    rows = table.select(["doc_ids", "starts", "sizes", "words"]).to_pylist()
    numbers = lambda rows, name, kind: np.frombuffer(b"".join(r[name] for r in rows), dtype=kind).astype(np.int64)
    known = [r for r in rows if r["words"] is None]
    if known:
        start = numbers(known, "starts", np.int32)
        spans.append((numbers(known, "doc_ids", np.int64), start, start + numbers(known, "sizes", np.int32)))
    rows = [r for r in rows if r["words"] is not None]
    if rows:
        doc, start, size = numbers(rows, "doc_ids", np.int64), numbers(rows, "starts", np.int32), numbers(rows, "sizes", np.int32)
        words = words_of(pa.array([b"".join(press.decompress(r["words"]) for r in rows)], pa.large_binary()).cast(pa.large_string()))
        first = np.cumsum(size) - size
        windows = size - WINDOW + 1
        owner = np.repeat(np.arange(len(doc)), windows)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        gone = np.flatnonzero(_later_windows(doc[owner], words.hashes(), first[owner] + inner, words))
        if len(gone):
            new = np.append(True, (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0))
            a, b = gone[new], gone[np.append(new[1:], True)]
            spans.append((doc[owner[a]], start[owner[a]] + inner[a], start[owner[b]] + inner[b] + WINDOW))
    columns = [np.concatenate(c) for c in zip(*spans, strict=True)] if spans else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("doc_id", "start", "stop"), columns, strict=True)))


def packed_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of windows, packed for the bucket where equal windows meet."""
    buckets, common = _load(docs)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id").to_numpy()
            for a, b in pieces(texts):
                yield _pack(doc_ids[a:b], texts.slice(a, b - a), buckets, shared.value)

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    return known.mapInArrow(pack, _PACKED)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): ranges of words of ``docs`` covered by windows that a smaller doc_id has too."""
    return packed_stretches(docs).groupBy("bucket").applyInArrow(_judge, _SPANS)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, kept_sha256) for every row of ``docs`` (doc_id, text).

    ``kept`` are the remaining words joined by single spaces. Windows are judged
    on the given texts, not on what is left of them. A null or blank text has
    no words; a text of fewer than 13 keeps all. Rows with the same doc_id are
    taken for copies of one document and treated alike; rows without one keep
    all and take nothing from others. An empty table gives an empty result.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text"), batch.column("spans")
            for a, b in pieces(texts):
                words = words_of(texts.slice(a, b - a)).joined()
                part = spans.slice(a, b - a)
                found = part.flatten()
                of = np.repeat(np.arange(b - a), part.value_lengths().fill_null(0).to_numpy())
                edge = np.zeros(len(words.starts) + 1, dtype=np.int64)
                for name, step in (("start", 1), ("stop", -1)):
                    np.add.at(edge, words.first[of] + found.field(name).to_numpy(), step)
                stays = np.cumsum(edge)[:-1] == 0
                data = _take(words.data, words.starts[stays], words.ends[stays] + 1).tobytes()
                ends = np.concatenate([[0], np.cumsum((words.ends - words.starts + 1) * stays)])[words.first]
                kept = [data[x : max(x, y - 1)] for x, y in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                left = np.concatenate([[0], np.cumsum(stays)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(words.counts, pa.int64()),
                        pa.array(words.counts - np.diff(left), pa.int64()),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"],
                )

    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what it keeps."""
    return without_repeats(read(spark, sf_dir, "documents")).drop("kept")
