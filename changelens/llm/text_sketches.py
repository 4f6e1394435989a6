"""Fingerprints of documents that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table. Each paragraph, with the
number of times it occurs, is hashed to a digest that carries its own check
bits; the digest is added to one cell in each of three rows of cells. Taking
one table from another leaves the digests that differ: a cell with a single
one shows it by its check bits, it is taken out everywhere (peeled), and that
frees others. If peeling gets stuck, the digests are divided over several such
tables, and those of a table that is stuck still over four times as many, until
all are recovered.

Everything is a column expression, evaluated row by row in the executors' JVMs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.llm.tables import read
from changelens.operators.changelog import first_per_key
from changelens.workspace import written

#: Cells in each of the three rows of a table, a power of two.
WIDTH = 16
#: Digests that one table is meant to recover when a larger number is divided over several.
LOAD = 12
ROUNDS = 16
#: How often digests that got stuck are divided over more tables.
RETRIES = 12

_MASK = (1 << 62) - 1  # cells add modulo 2**62, so that sums never overflow
_CHECK = (1 << 20) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digest(*of: Column) -> Column:
    """42 bits of hash followed by 20 check bits."""
    return _let(F.shiftrightunsigned(F.xxhash64(*of), 22), lambda h: F.shiftleft(h, 20).bitwiseOR(F.xxhash64(h).bitwiseAND(F.lit(_CHECK))))


def _is_digest(cell: Column) -> Column:
    return (cell != 0) & (cell.bitwiseAND(F.lit(_CHECK)) == F.xxhash64(F.shiftrightunsigned(cell, 20)).bitwiseAND(F.lit(_CHECK)))


def _cell_of(digest: Column, row: int) -> Column:
    return F.shiftrightunsigned(digest, 20 + 8 * row).bitwiseAND(F.lit(WIDTH - 1)).cast("int") + row * WIDTH


def _cells_of(digest: Column) -> Column:
    return F.array(*[_cell_of(digest, row) for row in range(3)])


def _negative(cell: Column) -> Column:
    return (-cell).bitwiseAND(F.lit(_MASK))


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct lines of a text, each with its number of occurrences, in order."""
    hashed = F.array_sort(F.transform(F.split(text, "\n", -1), lambda p: F.xxhash64(p)))

    def runs(lines: Column) -> Column:
        numbers = F.sequence(F.lit(1), F.size(lines))
        first = F.filter(numbers, lambda i: (i == 1) | (lines[i - 1] != lines[F.greatest(i - 2, F.lit(0))]))
        until = lambda starts, k: F.coalesce(F.get(starts, k + 1), F.size(lines) + 1)
        return _let(first, lambda starts: F.transform(starts, lambda i, k: _digest(lines[i - 1], until(starts, k) - i)))

    return F.array_sort(_let(hashed, runs))


def table(digests: Column) -> Column:
    """The cells of a lookup table that holds the digests."""
    placed = F.transform(digests, lambda d: F.struct(d.alias("d"), _cells_of(d).alias("at")))

    def row_of_cells(placed: Column, row: int) -> Column:
        add = lambda cell: lambda total, x: F.when(x["at"][row] == cell, (total + x.d).bitwiseAND(F.lit(_MASK))).otherwise(total)
        cells = F.sequence(F.lit(row * WIDTH), F.lit(row * WIDTH + WIDTH - 1))
        return F.transform(cells, lambda c: F.aggregate(placed, F.lit(0).cast("long"), add(c)))

    rows = lambda placed: F.concat(*[row_of_cells(placed, row) for row in range(3)])
    return _let(placed, rows)


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(_MASK)))


def peel(cells: Column) -> Column:
    """How many digests a difference of tables holds, or null if they can't all be recovered."""

    def single(cell: Column) -> Column:
        return F.when(_is_digest(cell), cell).when(_is_digest(_negative(cell)), _negative(cell))

    def round_(state: Column, _: Column) -> Column:
        seen = F.filter(F.transform(state.cells, lambda c: F.struct(c.alias("value"), single(c).alias("digest"))), lambda x: x.digest.isNotNull())
        placed = F.transform(F.array_distinct(seen), lambda x: F.struct(x.value.alias("value"), _cells_of(x.digest).alias("at")))

        def remove(out: Column) -> Column:
            less = lambda k: lambda total, x: F.when(F.array_contains(x["at"], k), (total - x.value).bitwiseAND(F.lit(_MASK))).otherwise(total)
            left = F.transform(state.cells, lambda c, k: F.when(c == 0, c).otherwise(F.aggregate(out, c, less(k))))
            return F.struct(left.alias("cells"), (state.found + F.size(out)).alias("found"), (F.size(out) > 0).alias("going"))

        return F.when(state.going, _let(placed, remove)).otherwise(state)

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("going"))
    empty = lambda s: F.when(~F.exists(s.cells, lambda c: c != 0), s.found)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, empty)


def _divided(a: Column, b: Column, parts: Column, salt: Column, one: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``one`` over both lists of digests divided into so many parts; null if it is null for any part."""
    tagged = lambda side: lambda d: F.struct(F.pmod(F.xxhash64(d, salt), parts).alias("part"), F.lit(side).alias("side"), d.alias("d"))

    def slices(both: Column) -> Column:  # both lists in one, in the order of the parts
        first = F.filter(F.sequence(F.lit(1), F.size(both)), lambda i: (i == 1) | (both[i - 1].part != both[F.greatest(i - 2, F.lit(0))].part))
        side = lambda part, k: F.transform(F.filter(part, lambda x: x.side == k), lambda x: x.d)
        length = lambda starts, i, k: F.coalesce(F.get(starts, k + 1), F.size(both) + 1) - i
        found = lambda starts: F.transform(starts, lambda i, k: _let(F.slice(both, i, length(starts, i, k)), lambda part: one(side(part, 0), side(part, 1))))
        return F.aggregate(_let(first, found), F.lit(0), lambda total, n: total + n)

    return _let(F.array_sort(F.concat(F.transform(a, tagged(0)), F.transform(b, tagged(1)))), slices)


def _retried(a: Column, b: Column) -> Column:
    """How many of a few digests differ, from one table, else from four times as many each time."""
    single = lambda a, b: peel(subtract(table(a), table(b)))
    again = lambda found, k: F.coalesce(found, _divided(a, b, F.pow(F.lit(4), k).cast("long"), k, single))
    return F.aggregate(F.sequence(F.lit(0), F.lit(RETRIES)), F.lit(None).cast("int"), again)


def likeness(a: str, b: str) -> Column:
    """Share of common paragraphs, from 0 to 1, of two versions with columns ``a`` and ``b``
    (digests) and ``a_table`` and ``b_table`` (their tables)."""
    x, y = F.col(a), F.col(b)
    parts = F.ceil((F.size(x) + F.size(y)) / LOAD)
    differ = F.coalesce(peel(subtract(F.col(f"{a}_table"), F.col(f"{b}_table"))), _divided(x, y, parts, F.lit(-1), _retried))
    return F.greatest(1 - differ / (F.size(x) + F.size(y)), F.lit(0.0))


def _printed(cells: str) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.lower(F.hex(c))), ".")


def neighbours(texts: DataFrame) -> DataFrame:
    """(id, hash, before, n_before) for every different row: which one is before it in the order of id, and its length.

    The last one precedes the first. Rows are sorted in partitions of about
    equal size, whatever their ids.
    """
    sized = texts.groupBy("id", "hash").agg(F.first("n").alias("n")).repartitionByRange("id", "hash").sortWithinPartitions("id", "hash")
    sized = written(sized.withColumn("place", F.monotonically_increasing_id()), "order_of_documents")
    sized = sized.withColumn("part", F.shiftright("place", 33))
    here = F.struct("id", "hash", "n")
    last = sized.groupBy("part").agg(F.max_by(here, "place").alias("last"))
    # One row for each partition, so these few can be put in order in one place.
    parts = last.select("part", F.coalesce(F.lag("last").over(Window.orderBy("part")), F.max_by("last", "part").over(Window.partitionBy())).alias("earlier"))
    inside = sized.withColumn("b", F.lag(here).over(Window.partitionBy("part").orderBy("place"))).join(parts, "part")
    before = F.coalesce("b", "earlier")
    return inside.select("id", "hash", before.alias("before"), before["n"].alias("n_before"))


def edited_sketches(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edit of it, and how alike they are.

    The edit replaces the last half of the characters by as many from the
    start of the next document in the order of doc_id, or all it has; the first
    follows the last. A null text counts as empty, which is one empty
    paragraph. Rows without a doc_id come last. Rows that share an id follow one
    another in the order of a hash of their texts, and rows that share the text
    too are copies of one document with equal results. An empty table gives an
    empty result.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), key.alias("id"), F.xxhash64(text).alias("hash"))
    placed = texts.join(neighbours(texts.select("id", "hash", F.length("text").alias("n"))), ["id", "hash"])
    after = placed.select(
        F.col("before.id").alias("id"),
        F.col("before.hash").alias("hash"),
        "doc_id",
        F.substring("text", F.lit(1), F.floor(F.col("n_before") / 2).cast("int")).alias("insert"),
        paragraph_digests(F.col("text")).alias("next"),
    )
    # Any copy will do. Ordering by doc_id makes both uses of the texts need the same columns, so that they are shuffled once.
    after = first_per_key(after, ["id", "hash"], ["doc_id"]).drop("doc_id")
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), (n - F.floor(n / 2)).cast("int")), F.col("insert"))
    out = placed.select("id", "hash", "doc_id", "text").join(after, ["id", "hash"]).select("doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edit"), "next")
    out = out.select("doc_id", "n_chars", F.sha2("edit", 256).alias("edited_sha256"), paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edit")).alias("edit"), "next")
    out = out.withColumns({f"{k}_table": table(F.col(k)) for k in ("own", "edit", "next")})
    return out.select(
        "doc_id", "n_chars", "edited_sha256", _printed("own_table").alias("fingerprint"), _printed("edit_table").alias("edited_fingerprint"),
        likeness("own", "edit").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )


def document_sketches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edit."""
    return edited_sketches(read(spark, sf_dir, "documents"))
