import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from changelens.llm import lookup
from changelens.llm.token_alignment import _byte_letters, aligned_texts, intervals

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = {
    1: "The quick brown fox, naïve and façade-like, jumps over 12345 dogs.",
    2: "",
    3: None,
    4: "  two  spaces\n\nand\ttabs <|endoftext|> </s> <0x41> 日本語 🙂",
    5: "a ▁ sign that one tokenizer reads as a space",
    6: "The quick brown fox, naïve and façade-like, jumps over 12345 dogs.",
    7: "x" * 3000 + " " + "internationalisation " * 500,
    8: " ",
    9: "\u0000 nul and   hard space\r\n",
}


def _plain(texts: dict) -> dict:
    """Every text on its own, token by token in plain Python."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    letters = _byte_letters()
    groups = {}
    for doc_id, text in texts.items():
        want = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        groups[doc_id] = []
        if not text or b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
            continue
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
        i = j = 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            to = ends[0].index(cut) + 1, ends[1].index(cut) + 1
            groups[doc_id].append(([x for x, _ in a[i : to[0]]], [x for x, _ in b[j : to[1]]]))
            i, j = to
    counts = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = {}
    for doc_id, g in groups.items():
        links = [(a[-1], b[-1]) for a, b in g]
        digest = hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g).encode()).hexdigest() if g else ""
        best = sum(counts[x] == most[x[1]] for x in links)
        out[doc_id] = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links), best, sum(counts[x] for x in links), digest)
    return out


@pytest.mark.parametrize("common", [1 << 20, 40, 1])
def test_equals_a_plain_alignment(spark, monkeypatch, common):
    monkeypatch.setattr(lookup.frequent, "__defaults__", (common,))
    docs = spark.createDataFrame([Row(doc_id=k, text=t, row="clash", links=0) for k, t in TEXTS.items()], "doc_id long, text string, row string, links int")
    found = {r[0]: tuple(r)[1:] for r in aligned_texts(docs.repartition(3), BYTES, PIECES).collect()}
    want = _plain(TEXTS)
    assert want[5][0] == want[2][0] == 0 < want[4][2]
    assert found == want


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text")] * 3 + [(None, "other text")], "doc_id long, text string")
    rows = aligned_texts(docs, BYTES, PIECES).collect()
    assert Counter(r.doc_id for r in rows) == {1: 3, None: 1}
    assert {r.count_sum for r in rows if r.doc_id == 1} == {3 + 4}  # "same" three times, "text" four times
    assert aligned_texts(docs.limit(0), BYTES, PIECES).collect() == []


def test_intervals_pair_what_overlaps():
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = int(rng.integers(1, 30))
        a, b = (np.append(np.sort(rng.choice(np.arange(1, n), rng.integers(0, n), replace=False)), n) if n > 1 else np.array([1]) for _ in range(2))
        a_group, b_group, x, y = intervals(a, b)
        a_from, b_from = np.append(0, a[:-1]), np.append(0, b[:-1])
        want = {(i, j) for i in range(len(a)) for j in range(len(b)) if max(a_from[i], b_from[j]) < min(a[i], b[j])}
        assert set(zip(x.tolist(), y.tolist(), strict=True)) == want
        cuts = np.array(sorted(set(a) & set(b)))
        assert (a_group == np.searchsorted(cuts, a)).all() and (b_group == np.searchsorted(cuts, b)).all()
