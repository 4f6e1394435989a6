import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from changelens.llm import token_files as tf

TEXTS = [
    None, "", " ", "Hello, WORLD! it's 2024\n", "a<|endoftext|>b <|startoftext|>", "é ́x y z\x1cq", "naïve ÇA İstanbul ΣΑΣ",
    "日本語 テスト 🙂🙂", "don't  we'll\t\tthey'd", "x" * 3000, "word " * 5000, "Hello, WORLD! it's 2024\n",
]


@pytest.mark.parametrize("top", [1, 2, 300, 49408])
@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_equals_the_array(n, top):
    tokens = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    matrix = tf.WaveletMatrix.build(tokens)
    assert (matrix.decode() == tokens).all()
    for at in range(0, n, 97):
        token = int(tokens[at])
        assert matrix.access(at) == token
        assert matrix.count(token, at) == (tokens[:at] == token).sum()
        assert matrix.count(token) == (tokens == token).sum()
        assert matrix.find(token, matrix.count(token, at)) == at
    assert matrix.count(99_999) == 0


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i - 3, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n_tokens int").repartition(5)


def whole(text):
    tokenizer = Tokenizer.from_file(tf.default_tokenizer())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, tf.END]


def test_round_trip(spark, docs, scratch_dir):
    tf.write_tokens(docs, tf.default_tokenizer(), scratch_dir + "/tokens", shard_tokens=50)
    got = {r.doc_id: r for r in tf.read_documents(spark, scratch_dir + "/tokens").collect()}
    assert len(got) == len(TEXTS)
    start = 0
    for i, text in enumerate(TEXTS):
        ids = whole(text)
        row = got[7 * i - 3]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    token = whole("hello")[0]
    found = sorted(tuple(r) for r in tf.occurrences(spark, scratch_dir + "/tokens", token).collect())
    assert found == [(7 * i - 3, k) for i, t in enumerate(TEXTS) for k, x in enumerate(whole(t)) if x == token]


def test_every_tokenizer_gives_the_ids_of_the_whole_text():
    import random

    import pyarrow as pa
    from tokenizers import models, pre_tokenizers

    draw = random.Random(5)
    signs = ["a", "B", "'s", "'", ".", "-", "=", "<|endoftext|>", "<|", "|>", " ", "\n", "7", "é", "\u0301", "\u0338", "»", "$", "ß", "_", "x"]
    texts = [None, "", *("".join(draw.choices(signs, k=draw.randrange(1, 40))) for _ in range(3000))]
    joining = Tokenizer(models.BPE({c: i for i, c in enumerate(["a", ".", " ", "a.", "x"])}, [("a", ".")]))
    joining.pre_tokenizer = pre_tokenizers.Split(" ", "isolated")
    for tokenizer in (Tokenizer.from_file(tf.default_tokenizer()), joining):
        ids, ends = tf.encoder(tokenizer.to_str())(pa.array(texts, pa.string()))
        got = [x.tolist() for x in np.split(ids, ends)[:-1]]
        assert got == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, tf.END] for t in texts]


def test_empty_table_and_repeated_rows(docs):
    assert tf.tokenized(docs.limit(0), tf.default_tokenizer()).count() == 0
    twice = tf.tokenized(docs.union(docs), tf.default_tokenizer())
    assert twice.count() == 2 * len(TEXTS)
    assert twice.select("start").distinct().count() == 2 * len(TEXTS)


def test_ids_stay_the_same_when_spellings_are_forgotten(monkeypatch):
    texts = [pa.array([" ".join(f"word{k % 7} new{k}" for k in range(a, a + 9))]) for a in range(0, 90, 9)]
    source = Path(tf.default_tokenizer()).read_text(encoding="utf-8")
    want = [tf.encoder(source)(t)[0].tolist() for t in texts]
    tf.encoder.cache_clear()
    monkeypatch.setattr(tf, "KNOWN_WORDS", 8)
    assert [tf.encoder(source)(t)[0].tolist() for t in texts] == want
