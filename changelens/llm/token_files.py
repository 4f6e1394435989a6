"""Token ids of a corpus in succinct, searchable files.

Documents are tokenized in the order of their ids and cut into shards. A shard
is one compressed file that holds a wavelet matrix: one bit per token and
level, the tokens regrouped by that bit from level to level, with running
counts of ones beside them. From those bits alone a token at any position can
be read, a token's occurrences before a position counted, and its n-th
occurrence found, without unpacking the shard.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.llm.tables import read
from changelens.llm.words import pieces, words_of
from changelens.workspace import fresh_dir

END = 2
SHARD_TOKENS = 1 << 22
#: Spellings remembered at a time, about 120 MB: half of them since the last change of generations, half from before.
KNOWN_WORDS = 600_000
#: Texts or spellings encoded at once; the tokenizer's own results take much more room than ids.
_ENCODED = 5000
_BLOCK = 512  # bits between two running counts

SHARD = "shard long, n_tokens long, levels int, planes binary, ones binary, doc_ids array<long>, ends array<long>"


def _narrow(levels: int) -> type:
    return np.uint16 if levels <= 16 else np.uint32


@dataclass
class WaveletMatrix:
    """``planes[k]`` has bit k, from the highest, of the tokens as ordered by the bits above it."""

    n: int
    planes: np.ndarray
    ones: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(tokens.max(initial=0)).bit_length())
        width = -(-len(tokens) // _BLOCK) * (_BLOCK // 8)
        planes = np.zeros((levels, width), dtype=np.uint8)
        tokens = tokens.astype(_narrow(levels))
        for level in range(levels):
            bit = tokens & tokens.dtype.type(1 << (levels - 1 - level)) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[level, : len(packed)] = packed
            tokens = np.concatenate([np.compress(~bit, tokens), np.compress(bit, tokens)])
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(levels, -1, _BLOCK // 64).sum(axis=2, dtype=np.uint32)
        ones = np.zeros((levels, counts.shape[1] + 1), dtype=np.uint32)
        np.cumsum(counts, axis=1, out=ones[:, 1:])
        return cls(int(planes.shape[1] and len(tokens)), planes, ones)

    @property
    def levels(self) -> int:
        return len(self.planes)

    def _zeros(self, level: int) -> int:
        return self.n - int(self.ones[level, -1])

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // _BLOCK
        rest = self.planes[level, block * (_BLOCK // 8) : -(-at // 8)].copy()
        if at % 8 and len(rest):
            rest[-1] &= (1 << at % 8) - 1
        return int(self.ones[level, block]) + int(np.bitwise_count(rest).sum())

    def access(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for level in range(self.levels):
            bit = int(self.planes[level, at // 8]) >> at % 8 & 1
            token = token << 1 | bit
            ones = self._rank(level, at)
            at = self._zeros(level) + ones if bit else at - ones
        return token

    def _range(self, token: int, to: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``to`` lie below the last plane."""
        if token >> self.levels:
            return 0, 0
        a, b = 0, to
        for level in range(self.levels):
            ones_a, ones_b = self._rank(level, a), self._rank(level, b)
            if token >> (self.levels - 1 - level) & 1:
                a, b = self._zeros(level) + ones_a, self._zeros(level) + ones_b
            else:
                a, b = a - ones_a, b - ones_b
        return a, b

    def count(self, token: int, to: int | None = None) -> int:
        """Occurrences of a token before position ``to``, or in all."""
        a, b = self._range(token, self.n if to is None else to)
        return b - a

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) one or zero of a plane."""
        blocks = self.ones[level].astype(np.int64)
        if not bit:
            blocks = np.arange(len(blocks)) * _BLOCK - blocks
        block = int(np.searchsorted(blocks, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * (_BLOCK // 8) : (block + 1) * (_BLOCK // 8)], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - blocks[block]])

    def find(self, token: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of a token."""
        at = self._range(token, self.n)[0] + k
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros(level) if bit else at)
        return at

    def decode(self) -> np.ndarray:
        """All tokens, regrouped backwards from the last plane to the first."""
        zeros = [self._zeros(level) for level in range(self.levels)]
        tokens = np.zeros(self.n, dtype=_narrow(self.levels))
        for level in reversed(range(self.levels)):
            bit = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            before = np.empty_like(tokens)
            before[np.flatnonzero(~bit)] = tokens[: zeros[level]]
            before[np.flatnonzero(bit)] = tokens[zeros[level] :] | tokens.dtype.type(1 << (self.levels - 1 - level))
            tokens = before
        return tokens.astype(np.uint32)


#: Shows whether a tokenizer treats the parts of a text as it treats the whole.
_PROBE = "It's 3.5 (new) words, isn't it? See a-b/c."


@lru_cache(maxsize=1)  # kept by a Python worker from task to task
def encoder(tokenizer_json: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to their token ids, end id included, and where each text ends.

    Most tokenizers with word ends never join characters across ASCII white
    space, or letters with punctuation. For those, each spelling is encoded
    once, by itself, and then remembered. Others encode every text as a whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker a core, and each thread would keep memory of its own
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}

    def encode_all(texts: list[str]) -> list[bytes]:
        parts = (texts[at : at + _ENCODED] for at in range(0, len(texts), _ENCODED))
        return [array("I", e.ids).tobytes() for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def encode_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal known, older
        words = words_of(texts).cut_at_marks()
        chosen, spelling = words.distinct() if len(words.starts) else (np.zeros(0, int), np.zeros(0, int))
        raw = words.data.tobytes()
        spelt = [raw[a:b] for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist(), strict=True)]
        if len(known) > KNOWN_WORDS // 2:
            known, older = {}, known
        ids = [*map(known.get, spelt), array("I", [END]).tobytes()]
        for k in [k for k, x in enumerate(ids) if x is None]:
            if (x := older.get(spelt[k])) is not None:  # a word that is still in use lives on
                ids[k] = known[spelt[k]] = x
        new = [k for k, x in enumerate(ids) if x is None]
        for k, x in zip(new, encode_all([spelt[k].decode() for k in new]), strict=True):
            ids[k] = known[spelt[k]] = x
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        order = np.insert(spelling, words.first[1:], len(spelt))  # the end id follows each text like a word
        per_word = size[order]
        to = np.cumsum(per_word)
        shift = (np.cumsum(size) - size)[order] - to + per_word
        return flat[np.repeat(shift, per_word) + np.arange(len(shift) and to[-1])], to[words.first[1:] + np.arange(len(texts))]

    def encode_whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [x + array("I", [END]).tobytes() for x in encode_all([x or "" for x in texts.to_pylist()])]
        return np.frombuffer(b"".join(ids), dtype=np.uint32), np.cumsum([len(x) // 4 for x in ids])

    probe = pa.array([_PROBE])
    return encode_parts if np.array_equal(encode_parts(probe)[0], encode_whole(probe)[0]) else encode_whole


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenize ``docs`` (doc_id, text) in the order of doc_id into the new folder ``path``, one file a shard.

    Every document ends with id 2; a null or empty text consists of it alone.
    Rows without a doc_id come first, repeated rows stay repeated, and an empty
    table gives a folder without shards. A document is never split, so one of
    more than ``shard_tokens`` tokens makes its shard longer.
    """
    source = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(source.value)
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            tokens = np.concatenate([x[1] for x in held])
            shift = np.cumsum([0, *(len(x[1]) for x in held[:-1])])
            ends = np.concatenate([x[2] + s for x, s in zip(held, shift, strict=True)])
            matrix = WaveletMatrix.build(tokens)
            row = {
                "shard": number, "n_tokens": len(tokens), "levels": matrix.levels, "planes": matrix.planes.tobytes(),
                "ones": matrix.ones.tobytes(), "doc_ids": [i for x in held for i in x[0]], "ends": ends.tolist(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

        for batch in batches:
            texts = batch.column("text")
            for a, b in pieces(texts):
                held.append((batch.column("doc_id").slice(a, b - a).to_pylist(), *encode(texts.slice(a, b - a))))
                if sum(len(x[1]) for x in held) >= shard_tokens:
                    yield packed()
                    held.clear()
                    number += 1
        if held:
            yield packed()

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = kept.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _arrow_schema() -> pa.Schema:
    long, binary = pa.int64(), pa.binary()
    return pa.schema(
        {"shard": long, "n_tokens": long, "levels": pa.int32(), "planes": binary, "ones": binary, "doc_ids": pa.list_(long), "ends": pa.list_(long)}
    )


def open_shard(row: dict) -> WaveletMatrix:
    planes = np.frombuffer(row["planes"], dtype=np.uint8).reshape(row["levels"], -1)
    return WaveletMatrix(row["n_tokens"], planes, np.frombuffer(row["ones"], dtype=np.uint32).reshape(row["levels"], -1))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the token files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is taken
    over its ids as little-endian 32-bit numbers. Shard lengths, one number for
    millions of tokens, are added up in one place; tokens never are.
    """
    rows = spark.read.schema(SHARD).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                tokens = open_shard(row).decode().astype("<u4")
                ends = np.array(row["ends"])
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(begins, ends, strict=True)]
                columns = [np.full(len(ends), row["shard"]), row["doc_ids"], begins, ends - begins, sums]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    found = rows.mapInArrow(unpack, "shard long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(starts, "shard").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, position) of every occurrence of a token, looked up in the files without unpacking them."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = open_shard(row)
                at = np.array([matrix.find(token, k) for k in range(matrix.count(token))], dtype=np.int64)
                doc = np.searchsorted(row["ends"], at, side="right")
                inside = at - np.array([0, *row["ends"]])[doc]
                yield pa.RecordBatch.from_arrays([pa.array([row["doc_ids"][d] for d in doc], pa.int64()), pa.array(inside)], ["doc_id", "position"])

    return spark.read.schema(SHARD).parquet(path).mapInArrow(look, "doc_id long, position long")


def tokenized(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token files of ``docs`` to shared storage and read every document's extent back."""
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_path, path)
    return read_documents(docs.sparkSession, path)


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Extent and checksum of every document in the corpus's token files.

    The tokenizer is ``word_bpe_49k.json`` in the folder named by the
    environment variable TOKENIZER_DIR unless a path is given.
    """
    return tokenized(read(spark, sf_dir, "documents"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
