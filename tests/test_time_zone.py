"""Results do not depend on the session time zone: windows, UTC days and
minutes are computed on epoch values."""

import pytest

from changelens import jobs
from tests.conftest import data_dir

JOBS = [
    "revenue_by_window_booked_view",
    "approx_distinct_buyers_by_day",
    "change_rate_by_minute",
    "customer_360_daily_as_of",
    "late_order_events",
    "initial_snapshot_events",
    "order_status_funnel",
    "product_stock_daily",
]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_in_another_zone(spark, name):
    folder = data_dir("odd")
    utc = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
