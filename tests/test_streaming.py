"""Streams over logs split into many files equal the batch jobs, across restarts
and replays of committed batches."""

import glob
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from changelens import jobs, schemas
from changelens.streaming import live, views
from changelens.streaming.runner import await_done, change_stream
from tests.conftest import data_dir


def split_log(source: str, name: str, target: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Write chunks [first, last) of a log, cut in __seq order, as separate files."""
    table = pq.read_table(f"{source}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("__seq", "ascending")]))
    size = -(-table.num_rows // parts)
    for k in range(first, parts if last is None else last):
        pq.write_table(table.slice(k * size, size), f"{target}/{name}-{k:03d}.parquet")


def _stream(spark, folder, name):
    return change_stream(spark, folder, schemas.TABLE_SCHEMAS[name], f"{name}-*.parquet", max_files_per_trigger=1)


def _drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch, so the restart replays it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_current_orders_stream_restart_and_replay(spark, scratch_dir):
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    os.makedirs(src)
    base = data_dir("odd")
    split_log(base, "order_log", src, parts=6, last=3)
    await_done(views.current_table_query(spark, _stream(spark, src, "order_log"), out, schemas.ORDER_COLUMNS))
    split_log(base, "order_log", src, parts=6, first=3)
    _drop_last_commit(f"{out}/checkpoint")
    await_done(views.current_table_query(spark, _stream(spark, src, "order_log"), out, schemas.ORDER_COLUMNS))
    got = sorted(tuple(r) for r in views.read_current_table(spark, out, schemas.ORDER_LOG, schemas.ORDER_COLUMNS).collect())
    want = sorted(tuple(r) for r in jobs.current_orders(spark, base).collect())
    assert got == want


BATCH_VIEWS = {live.ENRICHED: jobs.enriched_orders, live.REVENUE: jobs.revenue_by_window_booked, live.CUSTOMERS: jobs.customer_360_booked}


def _sorted(df) -> list[str]:
    """Rows as text, money rounded, as partial sums may differ in the last digit."""
    rows = df.drop("computed_at").collect()
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in rows)


@pytest.mark.parametrize("parts", [(3, 2, 1)])
def test_live_views_equal_batch_views_whatever_the_batches(spark, scratch_dir, parts):
    """Half of the customers and products arrive after their orders; the query is stopped, and its last batch repeated."""
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    os.makedirs(src)
    base = data_dir("odd")
    counts = dict(zip(views.LOGS, parts, strict=True))

    def run():
        await_done(views.live_views_query(spark, {n: _stream(spark, src, n) for n in views.LOGS}, out))

    split_log(base, "order_log", src, counts["order_log"])
    for half in (0, 1):
        for name in ("customer_log", "product_log"):
            n = 2 * counts[name]
            split_log(base, name, src, n, first=half * n // 2, last=(half + 1) * n // 2)
        run()
        _drop_last_commit(f"{out}/checkpoint")
    run()
    kept = live.LiveViews(spark, out)
    for name, job in BATCH_VIEWS.items():
        assert _sorted(kept.read(name)) == _sorted(job(spark, base)), name


def test_landing_stream_equals_decode(spark, scratch_dir):
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    os.makedirs(src)
    base = data_dir("odd")
    table = pq.read_table(f"{base}/topic_records.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/topic_records-000.parquet")
    for q in views.landing_queries(spark, change_stream(spark, src, schemas.TOPIC_RECORDS, "topic_records-*.parquet"), out):
        await_done(q)
    pq.write_table(table.slice(half), f"{src}/topic_records-001.parquet")
    for q in views.landing_queries(spark, change_stream(spark, src, schemas.TOPIC_RECORDS, "topic_records-*.parquet"), out):
        await_done(q)
    landed = spark.read.parquet(f"{out}/log").select(*schemas.DECODED_CHANGE_LOG.fieldNames())
    decoded = jobs.change_topic_decode(spark, base)
    assert sorted(tuple(r) for r in landed.collect()) == sorted(tuple(r) for r in decoded.collect())
    rejected = spark.read.parquet(f"{out}/dead_letter").select("topic", "partition", "offset", "value", "reason")
    assert sorted(tuple(r) for r in rejected.collect()) == sorted(tuple(r) for r in jobs.dead_letter_records(spark, base).collect())


@pytest.mark.parametrize("name", ["revenue_by_window_stream"])
def test_revenue_stream_windows_are_booked_windows(spark, name):
    """Windows a watermark has closed hold the same totals as the batch view."""
    from changelens.streaming import jobs as stream_jobs
    base = data_dir("sf0.001")
    streamed = {(r.window_start, r.category): (r.order_count, r.total_revenue) for r in getattr(stream_jobs, name)(spark, base).collect()}
    batch = {(r.window_start, r.category): (r.order_count, r.total_revenue) for r in jobs.revenue_by_window_booked(spark, base).collect()}
    assert streamed
    for k, v in streamed.items():
        assert batch[k][0] == v[0]
        if v[1] is None:
            assert batch[k][1] is None
        else:
            assert abs(batch[k][1] - v[1]) < 1e-6
