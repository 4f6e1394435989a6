"""The hand-sized scenario, checked against totals worked out by hand."""

import pytest

from changelens import jobs
from tests.builders import at, scenario_logs, write_tables


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("scenario"))
    return write_tables(spark, folder, **scenario_logs())


def test_enriched_orders_final_view(spark, scenario):
    rows = {r.order_id: r for r in jobs.enriched_orders(spark, scenario).collect()}
    assert {k: r.status for k, r in rows.items()} == {
        1: "CONFIRMED", 2: "CONFIRMED", 3: "PLACED", 4: "CANCELLED", 5: "PLACED", 6: "PLACED",
    }
    assert {k: r.customer_tier for k, r in rows.items()} == {
        1: "GOLD", 2: "SILVER", 3: None, 4: "GOLD", 5: None, 6: "SILVER",
    }
    assert rows[1].customer_name == "F1 L1"


def test_enriched_order_events_first_document_of_order_2(spark, scenario):
    docs = {r.seq: r for r in jobs.enriched_order_events(spark, scenario).collect()}
    assert docs[2].customer_tier == "STANDARD"
    assert docs[10].customer_tier == "SILVER"
    assert 9 not in docs


def _windows(df):
    return {
        (r.window_start.strftime("%H:%M"), r.category): (r.order_count, round(r.total_revenue, 2))
        for r in df.collect()
    }


def test_revenue_booked(spark, scenario):
    assert _windows(jobs.revenue_by_window_booked(spark, scenario)) == {
        ("10:00", "ELECTRONICS"): (1, 200.0),
        ("10:00", "GROCERY"): (1, 30.0),
        ("10:00", "UNKNOWN"): (1, 50.0),
        ("10:05", "ELECTRONICS"): (2, 200.0),
        ("10:05", "GROCERY"): (1, 10.0),
    }


def test_revenue_literal(spark, scenario):
    assert _windows(jobs.revenue_by_window_literal(spark, scenario)) == {
        ("10:00", "ELECTRONICS"): (4, 800.0),
        ("10:00", "GROCERY"): (2, 60.0),
        ("10:00", "UNKNOWN"): (1, 50.0),
        ("10:05", "ELECTRONICS"): (4, 400.0),
        ("10:05", "GROCERY"): (1, 10.0),
    }


def test_customer_360_booked(spark, scenario):
    got = {
        r.customer_id: (r.tier, r.total_spend, r.order_count, r.last_order_time, r.preferred_channel)
        for r in jobs.customer_360_booked(spark, scenario).collect()
    }
    assert got == {
        1: ("GOLD", 210.0, 2, at("10:05:00").replace(tzinfo=None), "MOBILE"),
        2: ("SILVER", 130.0, 2, at("10:08:00").replace(tzinfo=None), "STORE"),
        3: ("STANDARD", 50.0, 1, at("10:04:59").replace(tzinfo=None), "STORE"),
        4: ("GOLD", 100.0, 1, at("10:07:00").replace(tzinfo=None), "WEB"),
    }


def test_customer_360_literal(spark, scenario):
    got = sorted(
        (r.customer_id, r.tier, r.total_spend, r.order_count, r.preferred_channel)
        for r in jobs.customer_360_literal(spark, scenario).collect()
    )
    assert got == [
        (1, "GOLD", 410.0, 3, "MOBILE"),
        (2, "SILVER", 160.0, 3, "MOBILE"),
        (2, "STANDARD", 160.0, 3, "MOBILE"),
        (3, "STANDARD", 50.0, 1, "STORE"),
        (4, "GOLD", 200.0, 2, "WEB"),
    ]
    collapsed = {r.customer_id: r.tier for r in jobs.customer_360_literal_collapsed(spark, scenario).collect()}
    assert collapsed == {1: "GOLD", 2: "SILVER", 3: "STANDARD", 4: "GOLD"}


def test_incremental_equals_full_rebuild(spark, scenario):
    full = {r.customer_id: r[:-1] for r in jobs.customer_360_booked(spark, scenario).collect()}
    for cutoff in ["10:01:00", "10:05:00", "10:08:30"]:
        inc = jobs.customer_360_incremental(spark, scenario, cutoff=at(cutoff))
        assert {r.customer_id: r[:-1] for r in inc.collect()} == full


def test_rerun_leaves_view_unchanged(spark, scenario):
    first = sorted(jobs.enriched_orders(spark, scenario).collect())
    again = sorted(jobs.enriched_orders(spark, scenario).collect())
    assert first == again
