"""Orders held until their customer or product appears, in any batches and across restarts."""

import os

import pyarrow.parquet as pq

from changelens import schemas, stated_sql
from changelens.streaming.early_orders import EarlyOrders, early_orders_query
from changelens.streaming.runner import await_done, change_stream
from tests import builders as b
from tests.compare import assert_same_rows
from tests.test_streaming import _drop_last_commit, split_log

LOGS = ("order_log", "customer_log", "product_log")


def _tables(spark, folder):
    """Made-up logs in which customers appear late or never, and some events arrive long after others."""
    day = 86_400_000
    orders, customers = [], []
    for k in range(40):
        over = {"customer_id": None} if k == 3 else {}
        orders.append(b.order_event(2 * k, f"10:{k:02d}:00", "c", k, k % 12, k % 3, 5, "PLACED", "WEB", f"10:{k:02d}:00", **over))
        orders.append(b.order_event(2 * k + 1, f"11:{k:02d}:00", "u", k, k % 11, 1, 5, "CONFIRMED", "WEB", f"10:{k:02d}:00"))
    for k in range(10):
        customers.append(b.customer_event(k, f"10:{5 * k:02d}:30", "c", k, "GOLD"))
    late = orders[20]["__source_ts_ms"]
    customers[7]["__source_ts_ms"] += 2 * day
    customers.append(b.customer_event(10, "10:01:00", "u", 8, "GOLD"))  # older than the customer's first event to arrive
    orders.append({**orders[30], "__seq": 90, "__source_ts_ms": late - 3_600_000, "customer_id": 9})  # likewise
    orders.append({**orders[0], "id": 77, "__seq": 91, "__source_ts_ms": late + day, "customer_id": 500})
    products = [b.product_event(1, "09:00:00", "r", 1, "HOME", 5), b.product_event(2, "10:30:00", "c", 2, "HOME", 5)]
    return b.write_tables(spark, folder, order_log=orders, customer_log=customers, product_log=products)


def test_batches_and_restarts_do_not_change_the_result(spark, scratch_dir):
    base, src = f"{scratch_dir}/base", f"{scratch_dir}/src"
    os.makedirs(src)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        _tables(spark, base)
    finally:
        spark.conf.unset("spark.sql.parquet.outputTimestampType")
    for name in LOGS:  # one plain file each, as SQL reads them
        table = pq.read_table(f"{base}/{name}.parquet")
        os.makedirs(f"{scratch_dir}/plain", exist_ok=True)
        pq.write_table(table, f"{scratch_dir}/plain/{name}.parquet")
    plain = f"{scratch_dir}/plain"

    def run(folder):
        streams = [change_stream(spark, src, schemas.TABLE_SCHEMAS[n], f"{n}-*.parquet", max_files_per_trigger=2) for n in LOGS]
        await_done(early_orders_query(spark, *streams, folder))

    split_log(plain, "order_log", src, 3, last=2)
    split_log(plain, "customer_log", src, 2, last=1)
    run(f"{scratch_dir}/out")
    _drop_last_commit(f"{scratch_dir}/out/checkpoint")
    split_log(plain, "order_log", src, 3, first=2)
    split_log(plain, "customer_log", src, 2, first=1)
    split_log(plain, "product_log", src, 1)
    run(f"{scratch_dir}/out")
    got = EarlyOrders(spark, f"{scratch_dir}/out").read()
    assert {r.outcome for r in got.select("outcome").distinct().collect()} == {"released", "expired", "waiting"}
    assert_same_rows(got, stated_sql.sql_for("hold_early_orders_stream"), plain, LOGS)
