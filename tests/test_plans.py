"""Physical plans of the batch jobs: no Python evaluation, no cartesian or
nested-loop joins, and single-partition exchanges only where the rows are
bounded: partial results of a global aggregate (one row per partition), a
top-k of k rows, one row per offset block, one row per dump date."""

import contextlib
import io

import pytest

from changelens import jobs
from tests.conftest import data_dir

BATCH_JOBS = [
    "booked_orders", "customer_versions", "product_versions", "enriched_orders_view", "enriched_order_events",
    "orders_by_tier", "orders_in_time_range", "revenue_by_window_booked_view", "revenue_by_window_literal",
    "revenue_by_category", "revenue_by_channel_window", "top_products_by_revenue", "cancellation_rate_by_category",
    "customer_360_booked_view", "customer_360_literal", "customer_360_literal_collapsed", "top_customers_by_spend",
    "customer_running_totals", "change_rate_by_minute", "conform_orders", "constraint_violations", "orphan_orders",
    "duplicate_keys", "late_order_events", "approx_distinct_buyers_by_day", "customer_tier_changes",
    "order_fulfilment_times", "stockout_periods", "price_order_requests", "sample_orders_per_status",
    "advance_order_status", "apply_stock_moves", "initial_snapshot_events", "snapshot_diff_capture",
    "envelope_unwrap", "order_schema_union", "topic_compaction", "capture_lag_percentiles", "change_log_encode",
    "customer_360_daily_as_of", "order_status_funnel", "revenue_by_tier_daily", "product_stock_daily", "view_row_counts",
]
BOUNDED_SINGLE_PARTITION = {"top_products_by_revenue", "top_customers_by_spend", "late_order_events", "snapshot_diff_capture"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op
    if name not in BOUNDED_SINGLE_PARTITION:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "keys=[]" in lines[i + 1], "single-partition exchange outside a global aggregate"


def test_booking_filter_reaches_the_scan(spark):
    plan = _plan(jobs.booked_orders(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(__op), Not(EqualTo(__op,d)), IsNotNull(status), Not(EqualTo(status,CANCELLED))]" in plan


def test_literal_revenue_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(jobs.revenue_by_window_literal(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,total_amount:decimal(12,2),status:string,created_at:timestamp,__op:string>" in plan
