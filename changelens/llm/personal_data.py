"""Find personal data: strict forms by rules, and other spellings of them by a trained tagger.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers.
A character tagger learns the same kinds from spans that the rules label in a
bounded sample of the corpus, a third of them rewritten in ways the rules
don't accept (a phone number without its plus, a card number with dots). Texts
are scored in overlapping windows, whose scores are averaged before the tags of
a whole stretch of text are decided together.

All kinds contain a digit or an at sign, so stretches without either can't
hold any and aren't tagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import char_tagger
from changelens.llm.tables import read, sampled_texts
from changelens.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

WINDOW = 64
_STEP = WINDOW // 2
#: Bytes of text searched at once.
_PIECE = 1 << 19
_SYMBOLS = " abcdefghijklmnopqrstuvwxyz0123456789@.+-_()%,:;\"'=/\n"
_SYMBOL_OF = np.full(129, len(_SYMBOLS), dtype=np.int64)
for _k, _c in enumerate(_SYMBOLS):
    _SYMBOL_OF[[ord(_c), ord(_c.upper())]] = 26 + 1 if _c.isdigit() else _k

# A number starts where no digit stands before it, which finds the same spans in one pass over long runs of digits.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        tail = text[done:at][::-1]
        start = at - _LOCAL.match(tail).end()
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield 0, start, domain.end()
            done = domain.end()
        else:
            done = at + 1  # no address can contain this sign
        at = text.find("@", done)


def rule_spans(text: str) -> list[Span]:
    """Spans of the strict forms, by kind and start."""
    if not _HINT.search(text):
        return []
    out = list(_emails(text))
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, form, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in form.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                out.append((kind, *m.span()))
    return out


def _symbols(text: str) -> np.ndarray:
    return _SYMBOL_OF[np.minimum(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), 128)]


def _rewritten(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with its spans in forms that the rules don't know."""
    out, moved, at = "", [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < at:
            continue
        value = text[a:b]
        new = {0: value.replace("@", " @ "), 1: value, 2: ".".join(re.findall(r"[0-9]{1,4}", value)), 3: value.lstrip("+")}[kind]
        new = value if rng.random() < 0.3 else new
        out += text[at:a]
        moved.append((kind, len(out), len(out) + len(new)))
        out, at = out + new, b
    return out + text[at:], moved


def examples(texts: list[str], limit: int = 4000, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and their tags (0 outside, 2k+1 at the start of kind k, 2k+2 inside it), at most ``limit``."""
    rng, rows, tags = np.random.default_rng(seed), [], []
    for text in texts:
        spans = rule_spans(text)
        if rng.random() < 0.35:
            text, spans = _rewritten(text, spans, rng)
        symbols, tag = _symbols(text), np.zeros(len(text), dtype=np.int64)
        for kind, a, b in spans:
            tag[a:b], tag[a] = 2 * kind + 2, 2 * kind + 1
        near = [a for _, a, _ in spans] + [m.start() for m in _HINT.finditer(text)][:: max(1, len(text) // 200)]
        for at in near[:8]:
            a = max(0, min(at - int(rng.integers(0, WINDOW)), len(text) - WINDOW))
            size = min(WINDOW, len(text) - a)
            rows.append(np.pad(symbols[a : a + size], (0, WINDOW - size)))
            tags.append(np.pad(tag[a : a + size], (0, WINDOW - size)))
        if len(rows) >= limit:
            break
    return np.array(rows[:limit], dtype=np.int64).reshape(-1, WINDOW), np.array(tags[:limit], dtype=np.int64).reshape(-1, WINDOW)


def fit(docs: DataFrame, sample: int = 2000, max_chars: int = 20_000) -> char_tagger.Params:
    """Train the tagger on spans that the rules find in at most ``sample`` texts of up to ``max_chars`` characters."""
    hinted = docs.filter((F.length("text") <= max_chars) & F.col("text").rlike(r"[0-9]{2}|@"))
    ids = [r[0] for r in hinted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()]
    texts = sampled_texts(hinted, ids)
    return char_tagger.train(*examples([texts[i] for i in sorted(texts)]), symbols=len(_SYMBOLS) + 1, kinds=2 * len(KINDS) + 1)


def _plausible(kind: int, value: str) -> bool:
    """Whether a tagged span has what its kind can't do without."""
    digits = sum(c in "0123456789" for c in value)
    return (kind == 0 and "@" in value and "." in value) or (kind == 1 and value.count(".") == 3 and digits >= 4) or (kind == 2 and 13 <= digits <= 19) or (kind == 3 and 9 <= digits <= 15)


@dataclass
class _Stretch:
    """Part of a text that windows cover without a gap: ``size`` characters from ``start`` on, scored at ``at``."""

    text: int
    start: int
    size: int
    at: int


def _windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[_Stretch]]:
    """Windows around everything that may hold a span, where their scores go, and the stretches they make up."""
    rows, to, stretches, at = [], [], [], 0
    for k, text in enumerate(texts):
        hints = np.unique(np.fromiter((m.start() // _STEP for m in _HINT.finditer(text)), dtype=np.int64))
        if not len(hints):
            continue
        blocks = np.unique(hints[:, None] + np.arange(-2, 2))
        blocks = blocks[(blocks >= 0) & (blocks * _STEP < len(text))]
        symbols = np.pad(_symbols(text), (0, WINDOW + _STEP))
        rows.append(np.lib.stride_tricks.sliding_window_view(symbols, WINDOW)[blocks * _STEP])
        for run in np.split(blocks, np.flatnonzero(np.diff(blocks) > 1) + 1):
            to.append(at + _STEP * np.arange(len(run)))
            stretches.append(_Stretch(k, int(run[0]) * _STEP, _STEP * (len(run) - 1) + WINDOW, at))
            at += stretches[-1].size
    return np.concatenate([np.zeros((0, WINDOW), dtype=np.int64), *rows]), np.concatenate([np.zeros(0, dtype=np.int64), *to]), stretches


def tagged_spans(model: char_tagger.Params, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    A character's scores are averaged over the windows it lies in, more so the
    nearer it is to their middles; then the likeliest tags are found for whole
    stretches, so no span is torn where windows meet.
    """
    rows, to, stretches = _windows(texts)
    total = np.zeros((sum(s.size for s in stretches), 2 * len(KINDS) + 1), dtype=np.float32)
    weights = np.zeros((len(total), 1), dtype=np.float32)
    near = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    for a in range(0, len(rows), 512):
        found = char_tagger.scores(model, rows[a : a + 512]) * near
        for part in (slice(0, None, 2), slice(1, None, 2)):  # every other window, as those don't overlap
            places = to[a : a + 512][part, None] + np.arange(WINDOW)
            total[places] += found[part]
            weights[places] += near
    total /= np.maximum(weights, 1e-9)

    out: list[list[Span]] = [[] for _ in texts]
    stretches.sort(key=lambda s: s.size)
    while stretches:  # the longest first, together with others while there is room
        size = stretches[-1].size
        group = stretches[-max(1, (1 << 18) // size) :]
        del stretches[-len(group) :]
        scores = np.full((len(group), size, total.shape[1]), -1e9, dtype=np.float32)
        scores[:, :, 0] = 0  # nothing follows the end of a stretch
        for row, s in zip(scores, group, strict=True):
            row[: s.size] = total[s.at : s.at + s.size]
        for tags, s in zip(char_tagger.decode(model, scores), group, strict=True):
            if tags.any():
                out[s.text] += _spans(tags, s.start, texts[s.text])
    return [sorted(spans, key=lambda s: s[1]) for spans in out]


def _spans(tags: np.ndarray, start: int, text: str) -> list[Span]:
    kind = (tags.astype(np.int64) + 1) // 2
    edges = np.flatnonzero(np.append(True, (np.diff(kind) != 0) | (tags[1:] % 2 == 1)))
    spans = [(int(kind[a]) - 1, int(a) + start, min(int(b) + start, len(text))) for a, b in zip(edges, np.append(edges[1:], len(tags)), strict=True) if kind[a]]
    return [s for s in spans if _plausible(s[0], text[s[1] : s[2]])]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, model: char_tagger.Params) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base, spans) for every row of ``docs`` (doc_id, text).

    Spans are kind:start:end in characters, end exclusive, by kind and start,
    joined by commas: ``base`` those of the rules, which the counts refer to,
    ``spans`` also those the tagger adds where no rule applies. A null or empty
    text has none. Repeated rows stay repeated; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column("text"), _PIECE):
                part = batch.slice(a, b - a)
                texts = [t or "" for t in part.column("text").to_pylist()]
                base = [rule_spans(t) for t in texts]
                more = tagged_spans(shared.value, texts)
                every = [b + [m for m in more_ if all(m[2] <= s[1] or s[2] <= m[1] for s in b)] for b, more_ in zip(base, more, strict=True)]
                counts = [pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k in range(len(KINDS))]
                lists = [pa.array(map(_listed, x), pa.string()) for x in (base, every)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, *lists], ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, schema)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document."""
    docs = read(spark, sf_dir, "documents")
    found = find_personal_data(docs, fit(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
