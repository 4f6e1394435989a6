"""Upsert table semantics, and the as-of join against a brute-force lookup."""

import random

from pyspark.sql import functions as F

from changelens.operators.asof import asof_lookup
from changelens.operators.ledger import apply_stock_moves
from changelens.sinks.upserts import UpsertTable


EVENTS = "id bigint, v string, ts bigint, seq bigint, op string"


def _table(spark, folder, *order):
    return UpsertTable(spark, f"{folder}/t", ["id"], spark.createDataFrame([], EVENTS).drop("op").schema, order)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_event_wins_whatever_the_order_of_batches(spark, scratch_dir):
    t = _table(spark, scratch_dir, "ts", "seq")
    batches = [
        [(1, "a", 10, 1, "c"), (2, "b", 10, 2, "c"), (3, "c", 10, 3, "c")],
        # a newer update, a late older update that must lose, and a delete
        [(1, "a2", 20, 4, "u"), (2, "old", 5, 0, "u"), (3, "c", 30, 5, "d")],
        # a late event older than the delete cannot bring the key back
        [(3, "zombie", 25, 6, "u")],
    ]
    for k, rows in enumerate(batches):
        for _ in range(2):  # a repeated batch changes nothing
            t.write(spark.createDataFrame(rows, EVENTS), k, gone=F.col("op") == "d")
        if k == 1:
            t.compact(2)
    assert _rows(t.read()) == [(1, "a2", 20, 4), (2, "b", 10, 2)]
    assert _rows(_table(spark, scratch_dir, "ts", "seq").read(of=spark.createDataFrame([(2,), (3,)], "id bigint"))) == [(2, "b", 10, 2)]


def test_earlier_states_can_be_read_and_unchanged_rows_are_not_stored_again(spark, scratch_dir):
    t = _table(spark, scratch_dir)
    assert _rows(t.read()) == []
    first = spark.createDataFrame([(1, "a", None, 1, "c"), (2, "b", 1, 1, "c")], EVENTS)
    for batch in (0, 1):
        t.write_changes(first, batch)
    t.write_changes(spark.createDataFrame([(2, "b2", 1, 1, "u")], EVENTS), 2)
    assert spark.read.parquet(f"{scratch_dir}/t/rows-0").count() == 3
    assert _rows(t.read(before=2)) == [(1, "a", None, 1), (2, "b", 1, 1)]
    assert _rows(t.read()) == [(1, "a", None, 1), (2, "b2", 1, 1)]


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(7)
    dims = []
    for seq in range(300):
        dims.append((rng.choice([1, 2, 3, None]) or 1, rng.randint(0, 5000), seq, rng.choice(["c", "u", "d"]), f"v{seq}"))
    dims += dims[:20]  # redelivered copies
    facts = [(i, rng.choice([1, 2, 3, 4, None]), rng.randint(0, 5000)) for i in range(400)]
    dim_df = spark.createDataFrame(dims, "id bigint, __source_ts_ms bigint, __seq bigint, __op string, val string")
    fact_df = spark.createDataFrame(facts, "fid bigint, key bigint, t bigint")
    for bucket in (50, 700, 10_000):
        got = {
            r.fid: (r.d.val if r.d is not None else None)
            for r in asof_lookup(
                fact_df, dim_df, fact_key="key", fact_time_ms="t", dim_columns=["val", "__op"], out="d", bucket_ms=bucket
            ).collect()
        }
        for fid, key, t in facts:
            cands = [d for d in dims if d[0] == key and d[1] <= t]
            want = max(cands, key=lambda d: (d[1], d[2]))[4] if cands else None
            assert got[fid] == want, (bucket, fid)


def _floored(opening, deltas):
    stock, last = opening, None
    for i, d in enumerate(deltas):
        new = max(0, stock + d)
        if new != stock:
            last = i
        stock = new
    return stock, last


def test_stock_floor_after_every_move(spark):
    import datetime as dt
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    products = spark.createDataFrame(
        [(1, 4, 10, 1, base), (2, None, 10, 2, base), (3, 0, 10, 3, base)],
        "id bigint, stock int, __source_ts_ms bigint, __seq bigint, updated_at timestamp",
    )
    rng = random.Random(3)
    moves, per_product = [], {1: [], 2: [], 3: []}
    # product 1: the documented example; others random, spread over several days
    for i, d in enumerate([-3, -3, 10, -2]):
        moves.append((i, 1, d, base + dt.timedelta(hours=30 * i)))
        per_product[1].append((base + dt.timedelta(hours=30 * i), i, d))
    for i in range(4, 300):
        pid = rng.choice([2, 3])
        t = base + dt.timedelta(minutes=rng.randint(0, 20000))
        d = rng.choice([-1, -2, -3, 10, 20, -80, None])
        moves.append((i, pid, d, t))
        if d is not None:
            per_product[pid].append((t, i, d))
    moves += moves[:5] + [(999, 42, 5, base)]
    move_df = spark.createDataFrame(moves, "move_id bigint, product_id bigint, delta int, moved_at timestamp")
    got = {r.id: r for r in apply_stock_moves(products, move_df, bucket_ms=3_600_000 * 6).collect()}
    assert got[1].stock == 8 and got[1].opening_stock == 4
    for pid, opening in [(1, 4), (2, 100), (3, 0)]:
        ordered = sorted(per_product[pid])
        stock, last = _floored(opening, [d for _, _, d in ordered])
        assert got[pid].stock == stock
        assert got[pid].moves == len(ordered)
        want_updated = ordered[last][0].replace(tzinfo=None) if last is not None else base.replace(tzinfo=None)
        assert got[pid].updated_at == want_updated


def test_align_logs_reads_versions_as_one_table(spark):
    from changelens.operators.changelog import align_logs
    old = spark.createDataFrame([(1, "a")], "id bigint, status string")
    new = spark.createDataFrame([(2, "b", "SPRING")], "id bigint, status string, coupon_code string")
    rows = sorted(tuple(r) for r in align_logs(old, new).collect())
    assert rows == [(1, "a", None), (2, "b", "SPRING")]


def test_bucket_width_narrows_for_a_hot_key(spark):
    from changelens.operators.asof import fitted_bucket_ms
    rows = spark.createDataFrame([(1, i) for i in range(100)] + [(2, 5_000_000)], "k bigint, t bigint")
    assert fitted_bucket_ms(rows, F.col("k"), F.col("t"), base_ms=3_600_000, target=1_000) == 3_600_000
    assert fitted_bucket_ms(rows, F.col("k"), F.col("t"), base_ms=3_600_000, target=10) == 360_000
    assert fitted_bucket_ms(rows.limit(0), F.col("k"), F.col("t")) == 3_600_000
