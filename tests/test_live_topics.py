"""Views kept straight from raw topic records equal the batch views over the decoded logs."""

import os

import pyarrow.parquet as pq

from changelens import schemas
from changelens.plans import customer360, enriched, revenue
from changelens.sources import topics
from changelens.streaming import jobs as stream_jobs
from changelens.streaming import live, views
from changelens.streaming.runner import change_stream
from tests.conftest import data_dir
from tests.test_streaming import _sorted


def _expected(spark, base):
    records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(f"{base}/topic_records.parquet")
    logs = topics.change_logs(topics.decode_change_records(records, keep=("ts",)))
    orders, customers, products = (logs[n] for n in views.LOGS)
    return {
        live.ENRICHED: enriched.enriched_orders(orders, customers),
        live.REVENUE: revenue.revenue_by_window_booked(orders, products),
        live.CUSTOMERS: customer360.customer_360_booked(orders, customers),
    }


def test_views_follow_the_topics_until_stopped(spark, scratch_dir):
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    os.makedirs(src)
    base = data_dir("odd")
    table = pq.read_table(f"{base}/topic_records.parquet")
    size = -(-table.num_rows // 5)

    def add(k: int) -> None:
        pq.write_table(table.slice(k * size, size), f"{src}/topic_records-{k}.parquet")

    def start():
        return views.live_topics_query(spark, change_stream(spark, src, schemas.TOPIC_RECORDS, max_files_per_trigger=1), out)

    add(3)  # the newest records of some keys come first
    query = start()
    query.processAllAvailable()
    add(0)
    add(1)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    add(4)
    add(2)
    query = start()
    query.processAllAvailable()
    query.stop()
    kept = live.LiveViews(spark, out)
    for name, want in _expected(spark, base).items():
        assert _sorted(kept.read(name)) == _sorted(want), name
    records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(f"{base}/topic_records.parquet")
    assert _sorted(views.dead_letters(spark, out).read()) == _sorted(topics.dead_letters(records).select(*views.DEAD_LETTER.names).distinct())


def test_job_returns_all_views_as_one_table(spark):
    base = data_dir("sf0.001")
    rows = stream_jobs.live_views_from_topics(spark, base)
    for name, want in _expected(spark, base).items():
        assert _sorted(rows.filter(rows.view_name == name).select(*want.columns)) == _sorted(want), name
