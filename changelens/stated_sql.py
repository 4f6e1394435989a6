"""DuckDB SQL stating the result of each fully determined job.

Each statement lives in a ``.sql`` file beside the code of its job and reads
the tables as views under their own names. They are independent formulations
(ASOF joins, direct many-to-many joins, recursive replays) used to test the
Spark jobs; computed_at, whose value is the run time, is left out.
"""

from __future__ import annotations

from importlib import resources

_FILES = {
    "booked_orders": "operators/booked_orders.sql",
    "current_orders": "operators/current_orders.sql",
    "current_customers": "operators/current_customers.sql",
    "current_products": "operators/current_products.sql",
    "customer_versions": "operators/customer_versions.sql",
    "product_versions": "operators/product_versions.sql",
    "change_log_dedupe": "operators/change_log_dedupe.sql",
    "change_rate_by_minute": "operators/change_rate_by_minute.sql",
    "conform_orders": "operators/conform_orders.sql",
    "constraint_violations": "operators/constraint_violations.sql",
    "orphan_orders": "operators/orphan_orders.sql",
    "duplicate_keys": "operators/duplicate_keys.sql",
    "late_order_events": "operators/late_order_events.sql",
    "customer_tier_changes": "operators/customer_tier_changes.sql",
    "order_fulfilment_times": "operators/order_fulfilment_times.sql",
    "stockout_periods": "operators/stockout_periods.sql",
    "customer_running_totals": "operators/customer_running_totals.sql",
    "price_order_requests": "operators/price_order_requests.sql",
    "advance_order_status": "operators/advance_order_status.sql",
    "apply_stock_moves": "operators/apply_stock_moves.sql",
    "merge_customer_accounts": "operators/merge_customer_accounts.sql",
    "erase_deleted_customers": "operators/erase_deleted_customers.sql",
    "hold_early_orders_stream": "streaming/hold_early_orders.sql",
    "enriched_orders": "plans/enriched_orders.sql",
    "enriched_order_events": "plans/enriched_order_events.sql",
    "revenue_by_window_booked": "plans/revenue_by_window_booked.sql",
    "revenue_by_window_literal": "plans/revenue_by_window_literal.sql",
    "revenue_by_channel_window": "plans/revenue_by_channel_window.sql",
    "top_products_by_revenue": "plans/top_products_by_revenue.sql",
    "cancellation_rate_by_category": "plans/cancellation_rate_by_category.sql",
    "customer_360_booked": "plans/customer_360_booked.sql",
    "customer_360_literal": "plans/customer_360_literal.sql",
    "customer_360_literal_collapsed": "plans/customer_360_literal_collapsed.sql",
    "top_customers_by_spend": "plans/top_customers_by_spend.sql",
    "customer_360_daily_as_of": "plans/customer_360_daily_as_of.sql",
    "order_status_funnel": "plans/order_status_funnel.sql",
    "revenue_by_tier_daily": "plans/revenue_by_tier_daily.sql",
    "product_stock_daily": "plans/product_stock_daily.sql",
    "initial_snapshot_events": "sources/initial_snapshot_events.sql",
    "customers_from_dump_and_log": "sources/customers_from_dump_and_log.sql",
    "reconcile_log_with_dumps": "sources/reconcile_log_with_dumps.sql",
    "topic_compaction": "sources/topic_compaction.sql",
    "topic_route": "sources/topic_route.sql",
}

# Statements that filter or roll up another job's result: (file, the job they read).
_OVER = {
    "orders_by_tier": ("plans/orders_by_tier.sql", "enriched_orders"),
    "orders_in_time_range": ("plans/orders_in_time_range.sql", "enriched_orders"),
    "order_index_sync": ("plans/order_index_sync.sql", "enriched_orders"),
    "revenue_by_category": ("plans/revenue_by_category.sql", "revenue_by_window_booked"),
}

# Jobs whose final table equals another job's result.
_SAME_AS = {
    "current_orders_stream": "current_orders",
    "customer_360_incremental": "customer_360_booked",
    "customer_360_stream": "customer_360_booked",
}


def _read(rel: str) -> str:
    return resources.files("changelens").joinpath(rel).read_text(encoding="utf-8")


def sql_for(name: str) -> str | None:
    if name in _FILES:
        return _read(_FILES[name])
    if name in _OVER:
        rel, inner = _OVER[name]
        return _read(rel).format(sql_for(inner))
    if name in _SAME_AS:
        return sql_for(_SAME_AS[name])
    return None


def all_queries() -> dict[str, str]:
    names = list(_FILES) + list(_OVER) + list(_SAME_AS)
    return {n: sql_for(n) for n in names}
