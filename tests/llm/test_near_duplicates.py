import itertools
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from changelens.llm import near_duplicates as nd

M = (1 << 64) - 1


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, max_bits):
    root = list(range(len(ids)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, j in itertools.combinations(range(len(ids)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= max_bits:
            root[find(i)] = find(j)
    least = {}
    for i, doc in enumerate(ids):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {doc: least[find(i)] for i, doc in enumerate(ids)}


def made_up_texts():
    rng = np.random.default_rng(3)
    words = [f"w{k}é" for k in range(500)]
    texts = [None, "", " \n\t", "One", "one", "a b c", "\x1cx\xa0y z q r", "Ä B c d e"]
    for _ in range(12):
        base = list(rng.choice(words, 300))
        texts.append(" ".join(base))
        for _ in range(4):
            near = list(base)
            near[rng.integers(300)] = "changed"
            texts.append("\n ".join(near))
    return texts


def test_equals_brute_force(spark):
    texts = made_up_texts()
    ids = [3 * i + 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, fp string, component_id int")
    got = {r.doc_id: r for r in nd.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert {i: int(got[i].fingerprint, 16) for i in ids} == dict(zip(ids, prints, strict=True))
    assert {i: got[i].component_id for i in ids} == plain_components(ids, prints, 4)
    assert len({got[i].component_id for i in ids}) < len(ids)


@pytest.mark.parametrize("max_bits", [3, 4])
@pytest.mark.parametrize("dense_bucket", [1, 4096])
def test_links_connect_all_close_numbers(spark, max_bits, dense_bucket):
    rng = np.random.default_rng(max_bits)
    numbers = set()
    for _ in range(6):
        x = int(rng.integers(0, 1 << 63)) * 2 + 1
        for _ in range(8):
            for b in rng.choice(64, rng.integers(0, 4), replace=False):
                x ^= 1 << int(b)
            numbers.add(x)
    numbers = sorted(numbers)
    signed = [x - (1 << 64) if x >> 63 else x for x in numbers]
    df = spark.createDataFrame([(x,) for x in signed], "fp long")
    edges = nd.links(df, max_bits, dense_bucket)
    assert all(((r.a ^ r.b) & M).bit_count() <= max_bits for r in edges.collect())
    roots = {r.node: r.root for r in nd.components(edges).collect()}
    mine = [roots.get(x, x) for x in signed]
    want = plain_components(signed, numbers, max_bits)
    assert mine == [want[x] for x in signed]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(docs).count() == 0


def test_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b")], "doc_id long, text string")
    out = nd.near_duplicates(docs)
    assert out.count() == 3
    assert out.agg(F.countDistinct("component_id")).first()[0] == 1
