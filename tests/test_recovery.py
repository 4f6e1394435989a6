"""Jobs over tables in several files, after interrupted writes, and on a grown log."""

import os

import pytest

from changelens import jobs, workspace
from changelens.sources import topics
from changelens.streaming import jobs as stream_jobs
from tests import builders as b


def _tables(spark, folder, files=1, late=()):
    """A few made-up logs; order 2 later changes its customer and product."""
    customers = [b.customer_event(k, "08:00:00", "c", k, "GOLD") for k in (1, 2)]
    products = [b.product_event(k, "08:00:00", "c", k, c, 5) for k, c in ((1, "HOME"), (2, "TRAVEL"))]
    orders = [b.order_event(k, f"09:0{k}:00", "c", k, 1, 1, "10.00", "PLACED", "WEB", f"09:0{k}:00") for k in range(1, 5)]
    return b.write_tables(spark, folder, customer_log=customers, product_log=products, order_log=[*orders, *late])


def _in_parts(spark, source, target):
    for name in ("customer_log", "product_log", "order_log"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", ["current_orders_stream", "enriched_orders_stream", "customer_360_stream", "revenue_by_window_stream"])
def test_streams_read_tables_of_several_files(spark, scratch_dir, job):
    whole = _tables(spark, f"{scratch_dir}/whole")
    parts = _in_parts(spark, whole, f"{scratch_dir}/parts")
    run = getattr(stream_jobs, job)
    one, many = (sorted(map(str, run(spark, d).drop("computed_at").collect())) for d in (whole, parts))
    assert one == many
    assert one or job == "revenue_by_window_stream"  # whose last window stays open


def test_half_written_batch_loses_no_booking(spark, scratch_dir):
    tables = _tables(spark, f"{scratch_dir}/t")
    folder = workspace.job_dir(spark, "revenue_by_window_stream", tables)
    os.makedirs(f"{folder}/booked/batch=0/_temporary")
    stream_jobs.revenue_by_window_stream(spark, tables)
    booked = spark.read.parquet(f"{folder}/booked/batch=0")
    assert sorted(r.id for r in booked.collect()) == [1, 2, 3, 4]


def test_recomputed_views_drop_what_is_no_longer_true(spark, scratch_dir):
    folder = f"{scratch_dir}/t"
    _tables(spark, folder)
    jobs.customer_360_booked(spark, folder).count()
    jobs.revenue_by_window_booked(spark, folder).count()
    late = [b.order_event(9, "08:59:00", "c", k, 2, 2, "10.00", "PLACED", "WEB", f"09:0{k}:00", __seq=20 + k) for k in range(1, 5)]
    _tables(spark, folder, late=late)
    assert [r.customer_id for r in jobs.customer_360_booked(spark, folder).collect()] == [2]
    assert {r.category for r in jobs.revenue_by_window_booked(spark, folder).collect()} == {"TRAVEL"}


def test_values_that_are_not_one_json_object_are_dead_letters(spark):
    bad = ['{"id": 1} xyz', '{"id":3}{"id":4}', '{"id":3},{"id":4}', "{'id': 2}", "[1]", "7", '{"id": 1', ""]
    rows = [("cdc.ecommerce.orders", 0, i, v) for i, v in enumerate([*bad, ' {"id": 5} '])]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    found = {r.offset: r.reason for r in topics.dead_letters(records).collect()}
    assert found == dict.fromkeys(range(len(bad)), "unparseable")
