"""Find secrets in text: by known forms, and by the randomness of unknown ones.

Assignments to password-like names, access keys and long hexadecimal strings
are found by patterns. Other long strings are secrets if some window of them
looks random: Shannon entropy over a sliding window, kept up to date from the
counts of the character that enters and the one that leaves, against a limit
for the string's class of characters. Strings of well-known harmless forms are
let pass. Everything is a column expression.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.tables import read

#: (kind, pattern, group that counts, its least length), in the order in which spans at one place are listed.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Classes of characters, first match counts, and the bits per character from which a window is random.
CLASSES = (("^[0-9a-fA-F-]+$", 3.0), ("^[A-Za-z]+$", 4.1), ("^[a-z0-9_-]+$|^[A-Z0-9_-]+$", 3.6), ("", 3.7))
#: Forms that are long and varied but harmless: UUIDs, alphabets, digit sequences, placeholders and path names.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|abcdefghij|0123456789|1234567890|example|placeholder|^/?([a-z_-]+/)+[a-z_-]*$"

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPANS = "array<struct<start:int,rank:int,stop:int>>"


def _locate(matches: str, between: str, rank: int) -> Column:
    """Spans of the matches, from their lengths and those of the text between them."""
    return F.expr(
        f"""aggregate(transform({matches}, (x, i) -> i),
            named_struct('at', 0, 'out', cast(array() as {_SPANS})),
            (s, i) -> named_struct(
                'at', s.at + length({between}[i]) + length({matches}[i]),
                'out', concat(s.out, array(named_struct('start', s.at + length({between}[i]), 'rank', {rank},
                    'stop', s.at + length({between}[i]) + length({matches}[i]))))),
            s -> s.out)"""
    )


def _bits(count: Column) -> Column:
    """count * log2(count), from a table, as counts never exceed the window."""
    return F.element_at(F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 1)]), count + 1)


def window_entropy(text: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any WINDOW consecutive characters."""
    code = lambda at: F.instr(F.lit(_ALPHABET), F.substring(text, at, F.lit(1)))

    def step(state: Column, at: Column) -> Column:
        enters, leaves = code(at), F.when(at > WINDOW, code(at - WINDOW)).otherwise(0)
        less = F.when(leaves > 0, F.element_at(state.counts, F.greatest(leaves, F.lit(1)))).otherwise(0)
        more = F.element_at(state.counts, enters) - (enters == leaves).cast("int")
        total = state.total - _bits(less) + _bits(F.greatest(less - 1, F.lit(0))) - _bits(more) + _bits(more + 1)
        counts = F.transform(state.counts, lambda c, k: c + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int"))
        best = F.when(at >= WINDOW, F.greatest(state.best, log2(WINDOW) - total / WINDOW)).otherwise(state.best)
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda s: s.best)


def _random(text: Column) -> Column:
    limit = F.coalesce(*[F.when(text.rlike(form), F.lit(bits)) for form, bits in CLASSES])
    return ~text.rlike(ALLOWED) & (window_entropy(text) >= limit)


def _outside(span: Column, known: str) -> Column:
    """The parts of a span that no known one covers, if they are as long as a window."""
    place = lambda a, b: F.struct(a.alias("start"), F.lit(len(KINDS)).alias("rank"), b.alias("stop"))
    none = F.expr(f"cast(array() as {_SPANS})")
    cuts = F.concat(F.filter(known, lambda b: (b.start < span.stop) & (span.start < b.stop)), F.array(place(span.stop, span.stop)))

    def cut(state: Column, by: Column) -> Column:
        part = F.when(by.start - state["at"] >= WINDOW, F.array(place(state["at"], by.start))).otherwise(none)
        return F.struct(F.greatest(state["at"], by.stop).alias("at"), F.concat(state.out, part).alias("out"))

    return F.aggregate(cuts, F.struct(span.start.alias("at"), none.alias("out")), cut, lambda state: state.out)


def _listed(spans: str) -> Column:
    names = ", ".join(f"'{k}'" for k in (*(k for k, *_ in KINDS), "entropy"))
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.rank], s.start, s.stop)), ',')")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_entropy, base_sha256, spans) for every row of ``docs`` (doc_id, text).

    Spans are kind:start:end in characters, end exclusive, by start, joined by
    commas; ``base_sha256`` digests those found by patterns alone. What a
    pattern found isn't reported again for its randomness, but the rest of the
    string around it is judged on its own. A null or empty text has none. Repeated rows stay repeated; an empty table stays empty.
    """
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = [*KINDS, ("entropy", CANDIDATE, 0, WINDOW)]
    lists = {}
    for kind, pattern, group, _ in patterns:
        lists[f"{kind}_all"] = F.regexp_extract_all("text", F.lit(pattern), 0)
        lists[f"{kind}_part"] = F.regexp_extract_all("text", F.lit(pattern), group) if group else None
    out = out.withColumns({k: v for k, v in lists.items() if v is not None})
    # Most texts have no match, and needn't be split.
    out = out.withColumns({f"{k}_gap": F.when(F.size(f"{k}_all") > 0, F.split("text", p, -1)) for k, p, *_ in patterns}).drop("text")
    spans = {}
    for rank, (kind, _, group, least) in enumerate(patterns):
        part = f"{kind}_part" if group else f"{kind}_all"
        keep = f"filter(_all, (s, i) -> length({part}[i]) >= {least})"
        spans[kind] = (_locate(f"{kind}_all", f"{kind}_gap", rank), keep)
    out = out.withColumns({f"{k}_at": where for k, (where, _) in spans.items()})
    out = out.withColumns({k: F.expr(keep.replace("_all,", f"{k}_at,", 1)) for k, (_, keep) in spans.items() if k != "entropy"})
    out = out.withColumn("base", F.array_sort(F.concat(*[k for k, *_ in KINDS])))
    inner = lambda s, i: lambda part: _random(F.substring(F.col("entropy_all")[i], part.start - s.start + 1, part.stop - part.start))
    fresh = F.flatten(F.transform("entropy_at", lambda s, i: F.filter(_outside(s, "base"), inner(s, i))))
    out = out.withColumn("entropy", fresh).withColumn("every", F.array_sort(F.concat("base", "entropy")))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in (*(k for k, *_ in KINDS), "entropy")]
    return out.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("every").alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document."""
    found = find_secrets(read(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy")
