"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system message, then pairs of a user's and
an assistant's message. Each row of a damaged one can be kept (K), given the
role that is due (R) or deleted (D), and an empty message of the role that is
due can be inserted (I) anywhere. A dynamic program finds the cheapest edits.

Rows stream through it: they are partitioned by conversation and sorted by
turn, and the program's state goes on from one Arrow batch to the next. That
state is small, whatever the length of a conversation: for each role that the
repaired text may end in, the cost so far and a running digest. The way back
takes one number a row, and those numbers are compressed a million at a time.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLANKS = " \t\n\v\f\r"
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)  # what the repaired conversation ends in
_DUE = (_USER, _USER, _ASSISTANT, _USER)  # what may follow each of those
_NAMES = (b"", b"system", b"user", b"assistant")
_REROLE, _DELETE, _INSERT, _TRUNCATED = 3, 4, 3, 3
#: No way that is dearer than the cheapest by more than this can win in the end.
_MARGIN = 8

REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)

Front = tuple[tuple[int, int], ...]  # (end, cost beyond the cheapest) of each way, in the order of their edits' letters
Move = tuple[int, int, str]  # way it goes on from, messages inserted before the row, letter of the row's edit


@cache
def _step(front: Front, initial: str, fault: str) -> tuple[Front, int, tuple[Move, ...]]:
    """Extend every way by one row: the new ways, what the cheapest of them adds to the cost, and how each goes on.

    Ways to different ends differ in a letter that both have, so the order of
    longer strings follows from that of shorter ones.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for way, (end, cost) in enumerate(front):
        for inserted in range(3):
            options = [("D", end, _DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = _TRUNCATED if fault == "truncated" else 0
                options.append(("R", _DUE[end], _REROLE + extra))
                if initial == "sua"[_DUE[end] - 1]:
                    options.append(("K", _DUE[end], extra))
                if initial == "s" and end == _NOTHING:
                    options.append(("K", _SYSTEM, extra))
            for letter, to, price in options:
                found = (cost + _INSERT * inserted + price, way, "I" * inserted + letter)
                best[to] = min(best.get(to, found), found)
            end = _DUE[end]
    least = min(cost for cost, _, _ in best.values())
    ordered = sorted(best, key=lambda end: best[end][1:])
    kept = [end for end in ordered if best[end][0] <= least + _MARGIN]
    moves = tuple((best[end][1], len(best[end][2]) - 1, best[end][2][-1]) for end in kept)
    return tuple((end, best[end][0] - least) for end in kept), least, moves


class Trail:
    """One number a row, read backwards in the end."""

    def __init__(self, block: int = 1 << 20) -> None:
        self.block = block
        self.packed: list[bytes] = []
        self.last = array("H")

    def append(self, step: int) -> None:
        self.last.append(step)
        if len(self.last) >= self.block:
            self.packed.append(zlib.compress(self.last.tobytes(), 1))
            self.last = array("H")

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.last)
        while self.packed:
            block = array("H")
            block.frombytes(zlib.decompress(self.packed.pop()))
            yield from reversed(block)


class _Repair:
    """The state of one conversation's repair."""

    #: Every way of extending ways that was met, by number: only a few hundred exist.
    steps: list[tuple[Move, ...]] = []
    numbers: dict[tuple[Move, ...], int] = {}

    def __init__(self) -> None:
        self.front: Front = ((_NOTHING, 0),)
        self.digests = [hashlib.sha256()]
        self.trail = Trail()
        self.cost = self.illegal = self.turns = 0
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.initial: str | None = None
        self.first_turn = self.last_turn = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        self.faults[fault] += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        before, (self.front, least, moves) = self.front, _step(self.front, initial, fault)
        self.cost += least
        if moves not in self.numbers:
            self.numbers[moves] = len(self.steps)
            self.steps.append(moves)
        self.trail.append(self.numbers[moves])
        self.digests = [self._written(before[way][0], self.digests[way], inserted, letter, role, text) for way, inserted, letter in moves]

    @staticmethod
    def _written(end: int, digest, inserted: int, letter: str, role: str = "", text: str = ""):
        """The digest after the messages that one step adds."""
        if not inserted and letter == "D":
            return digest
        digest = digest.copy()
        for _ in range(inserted):
            digest.update((b"\n" if end else b"") + _NAMES[_DUE[end]] + b":")
            end = _DUE[end]
        if letter != "D":
            name = role.encode() if letter == "K" else _NAMES[_DUE[end]]
            digest.update((b"\n" if end else b"") + name + b":" + text.encode())
        return digest

    def result(self) -> tuple:
        """Everything found out about the conversation, in the order of ``REPAIRS`` after conv_id."""
        missing = {_NOTHING: 0, _ASSISTANT: 0, _USER: 1, _SYSTEM: 2}
        cost, way = min((cost + _INSERT * missing[end], way) for way, (end, cost) in enumerate(self.front))
        end = self.front[way][0]
        digest = self._written(end, self.digests[way], missing[end], "D")
        letters = ["I" * missing[end]]
        for number in self.trail.backwards():
            way, inserted, letter = self.steps[number][way]
            letters.append("I" * inserted + letter if inserted else letter)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        counts = (gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal)
        return (*counts, self.cost + cost, "".join(reversed(letters)), digest.hexdigest())


def _fault(earlier: Column) -> Column:
    """The first fault of a row: no visible character, role and text ``earlier`` in the conversation, or no mark at its end."""
    visible = F.rtrim("text", F.lit(_BLANKS))
    unfinished = ~F.right(visible, F.lit(1)).isin(".", "!", "?")
    return F.when(visible == "", "blank").when(earlier, "duplicate").when(unfinished, "truncated").otherwise("")


def _by_conversation(rows: DataFrame) -> DataFrame:
    """Rows of one conversation in one partition; a missing role or text reads as one space."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text).repartition("conv_id")


def repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation in ``rows`` (conv_id, turn, role, text, ...), with the columns of ``REPAIRS``.

    Rows are taken by turn, missing ones first, then by role and text. ``gaps``
    counts missing turns. ``blank``, ``duplicate`` and ``truncated`` count rows
    by their first fault, ``illegal`` neighbours whose roles can't follow each
    other. ``audit`` has the letters of the cheapest edits in order, of equally
    cheap ones the alphabetically first; ``repaired_sha256`` is taken over the
    repaired messages (role:text), joined by line feeds. Blank and repeated
    rows are always deleted. Rows without a conv_id form one conversation.
    """
    # The window needs no shuffle of its own, as equal rows are in one partition already.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    marked = _by_conversation(rows).withColumn("seen", earlier)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen").select(
        F.coalesce("conv_id", F.lit(0)).alias("conv_id"),
        F.col("conv_id").isNull().alias("no_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("turn").isNull().alias("no_turn"),
        "role",
        "text",
        _fault(F.col("seen") > 1).alias("fault"),
    )
    columns = [c.split()[0] for c in REPAIRS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, repair, done = None, None, []

        def packed() -> pd.DataFrame:
            return pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})

        for batch in batches:
            for conv_id, no_id, turn, no_turn, role, text, fault in zip(*(batch[c].tolist() for c in batch), strict=True):
                if repair is None or current != (conv_id, no_id):
                    if repair is not None:
                        done.append((None if current[1] else current[0], *repair.result()))
                    current, repair = (conv_id, no_id), _Repair()
                repair.add(None if no_turn else turn, role, text, fault)
            if done:
                yield packed()
                done.clear()
        if repair is not None:
            done.append((None if current[1] else current[0], *repair.result()))
            yield packed()

    return ordered.mapInPandas(run, REPAIRS)


def repaired(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations (conv_id, turn, role, text), turns counted from 0, after the edits in ``found`` (see ``repairs``)."""
    edits = found.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    both = edits.unionByName(_by_conversation(rows).withColumn("kind", F.lit(1))).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, audit, at, end, turn = None, "", 0, _NOTHING, 0
        for batch in batches:
            out = []

            def message(role: str, text: str) -> None:
                nonlocal turn
                out.append((conv_id, turn, role, text))
                turn += 1

            def inserted() -> None:
                nonlocal at, end
                while audit[at : at + 1] == "I":
                    at, end = at + 1, _DUE[end]
                    message(_NAMES[end].decode(), "")

            for new_id, role, text, kind in zip(*(batch[c].tolist() for c in ("conv_id", "role", "text", "kind")), strict=True):
                if kind == 0:
                    conv_id, audit, at, end, turn = None if pd.isna(new_id) else int(new_id), text, 0, _NOTHING, 0
                    inserted()
                    continue
                letter, at = audit[at], at + 1
                if letter != "D":
                    end = _SYSTEM if letter == "K" and end == _NOTHING and role[:1] == "s" else _DUE[end]
                    message(role if letter == "K" else _NAMES[end].decode(), text)
                inserted()
            yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text"]).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(run, "conv_id long, turn long, role string, text string")
