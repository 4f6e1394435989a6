"""State that Spark keeps by key: documents as emitted, and running totals. All events are made up."""

import os

from changelens import schemas
from changelens.operators.changelog import booked_orders
from changelens.plans import customer360, enriched
from changelens.streaming import stateful
from changelens.streaming.runner import await_done, change_stream
from tests import builders as b
from tests.test_streaming import _drop_last_commit, _sorted, split_log


def _tables(spark, folder):
    customers = [b.customer_event(k, f"08:0{k}:00", "c", k % 3, "GOLD", city=f"City {k}") for k in range(6)]
    customers.append(b.customer_event(9, "10:20:00", "d", 1, "GOLD"))
    orders = []
    for k in range(60):
        oid, status = k // 2, "CONFIRMED" if k % 2 else "PLACED"
        over = {"total_amount": None} if oid == 7 else {}
        orders.append(b.order_event(k, f"10:{k:02d}:00", "u" if k % 2 else "c", oid, None if oid == 5 else oid % 4, 1, k + 1, status, "WEB", f"10:{k:02d}:00", **over))
    return b.write_tables(spark, folder, customer_log=customers, order_log=orders + orders[10:14])


def test_state_survives_restarts(spark, scratch_dir):
    base, src, out = (f"{scratch_dir}/{n}" for n in ("base", "src", "out"))
    os.makedirs(src)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        _tables(spark, base)
    finally:
        spark.conf.unset("spark.sql.parquet.outputTimestampType")
    orders, customers = (spark.read.schema(schemas.TABLE_SCHEMAS[n]).parquet(f"{base}/{n}.parquet") for n in ("order_log", "customer_log"))

    def stream(name):
        return change_stream(spark, src, schemas.TABLE_SCHEMAS[name], f"{name}-*.parquet", max_files_per_trigger=1)

    def run():
        await_done(stateful.enriched_events_query(spark, stream("order_log"), stream("customer_log"), f"{out}/events"))
        await_done(stateful.customer_totals_query(spark, stream("order_log"), f"{out}/totals"))

    split_log(base, "customer_log", src, 1)
    run()
    split_log(base, "order_log", src, 3, last=2)
    run()
    for name in ("events", "totals"):
        _drop_last_commit(f"{out}/{name}/checkpoint")
    split_log(base, "order_log", src, 3, first=2)
    run()
    assert _sorted(stateful.emitted_documents(spark, f"{out}/events").read()) == _sorted(enriched.enriched_order_events(orders, customers))
    totals = stateful.running_totals(spark, f"{out}/totals")
    want = customer360.order_totals(booked_orders(orders).filter("customer_id IS NOT NULL"))
    assert _sorted(totals.read()) == _sorted(want.select(*totals.schema.names))
    written = spark.read.parquet(f"{out}/totals/totals/rows-0").groupBy("__batch").count().count()
    assert written > 1
