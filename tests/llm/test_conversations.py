"""All conversations here are made up for the tests."""

import hashlib
import heapq
import re

import numpy as np

from changelens.llm.conversations import Trail, repaired, repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(rows: list[tuple]) -> tuple:
    """Cheapest edits of one conversation by searching all of them, cheapest and alphabetically first ones first."""
    rows = sorted([(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows], key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, k, out = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break
        if (k, initials) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((k, initials))
        for role in ("user", "assistant"):
            if len(out) < 2 * len(rows) + 3:
                heapq.heappush(queue, (cost + 3, audit + "I", k, (*out, (role, ""))))
        if k < len(rows):
            _, role, text = rows[k]
            heapq.heappush(queue, (cost + 4, audit + "D", k + 1, out))
            if faults[k] not in ("blank", "duplicate"):
                extra = 3 * (faults[k] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", k + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", k + 1, (*out, (new, text))))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), list(out)


def _conversations(n: int, longest: int) -> list[tuple]:
    rng = np.random.default_rng(11)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "", " \t\n", "and then", "Why? ", "é", None]
    rows = []
    for conv in range(n):
        for turn in range(int(rng.integers(1, longest))):
            usual = ("user", "assistant")[turn % 2]
            role = usual if rng.random() < 0.6 else roles[rng.integers(len(roles))]
            text = f"Answer {turn}." if rng.random() < 0.6 else texts[rng.integers(len(texts))]
            rows.append((conv, None if rng.random() < 0.05 else int(turn + (rng.random() < 0.1)), role, text))
    return rows


def test_equals_a_search_of_all_edits(spark):
    rows = _conversations(150, 8)
    want = {c: _plain([r[1:] for r in rows if r[0] == c]) for c in range(150)}
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = repairs(table)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {c: x for c, (x, _) in want.items()}
    turns = {}
    for r in sorted(repaired(table, found).collect()):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {c: out for c, (_, out) in want.items() if out}


def test_state_goes_on_across_batches(spark):
    rows = [(7, k, "assistant" if k % 3 else "user", f"Line {k}.") for k in range(3000)] + [(8, 0, "user", "Hello.")]
    table = spark.createDataFrame(rows, SCHEMA)
    want = {r.conv_id: r for r in repairs(table).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert {r.conv_id: r for r in repairs(table).collect()} == want
        out = repaired(table, repairs(table)).orderBy("conv_id", "turn").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    digest = hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in out if r.conv_id == 7).encode()).hexdigest()
    assert digest == want[7].repaired_sha256 and len(want[7].audit) >= 3000


def test_the_way_back_is_packed():
    trail = Trail(block=10)
    for k in range(95):
        trail.append(k)
    assert len(trail.packed) == 9 and list(trail.backwards()) == list(range(95))[::-1]


def test_missing_ids_extra_columns_and_an_empty_table(spark):
    table = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Ho."), (0, 1, "user", "Hi.")], SCHEMA)
    named = table.selectExpr("*", "1 AS kind", "2 AS seen", "3 AS fault")
    assert {(r.conv_id, r.audit) for r in repairs(named).collect()} == {(None, "KK"), (0, "KI")}
    assert repairs(table.limit(0)).collect() == []
