"""Index changes: applying them to the old index gives the new one."""

import json

from changelens import jobs
from changelens.plans import enriched
from changelens.sinks import documents
from changelens.sources import tables
from tests.conftest import data_dir


def test_actions_turn_the_old_index_into_the_new_one(spark):
    orders, customers = (tables.read_table(spark, data_dir("odd"), t) for t in ("order_log", "customer_log"))
    since = 1_709_856_000_000

    def index(before):
        past = [log.filter(f"__source_ts_ms < {before}") for log in (orders, customers)]
        ops = past[0].selectExpr("id", "coalesce(__op, 'u') AS op", "struct(__source_ts_ms, __seq) AS at")
        gone = {r.id for r in ops.groupBy("id").agg({"at": "max"}).withColumnRenamed("max(at)", "at").join(ops, ["id", "at"]).filter("op = 'd'").collect()}
        return {r.order_id: r for r in enriched.enriched_orders(*past).collect() if r.order_id not in gone}

    held, wanted = index(since), index(1 << 60)
    changes = enriched.index_changes(orders, customers, since).collect()
    assert {r.action for r in changes} == {"index", "delete"}
    for r in changes:
        assert held.get(r.order_id) != wanted.get(r.order_id)
        if r.action == "delete":
            del held[r.order_id]
        else:
            held[r.order_id] = r[1:]
    assert {k: tuple(v) for k, v in held.items()} == {k: tuple(v) for k, v in wanted.items()}


def test_bulk_bodies(spark):
    changes = jobs.order_index_sync(spark, data_dir("odd"))
    for row, action in ((r.value, a) for a in ("index", "delete") for r in documents.bulk_actions(changes.filter(changes.action == a)).take(5)):
        first, *rest = [json.loads(line) for line in row.split("\n")]
        assert list(first) == [action] and first[action]["_index"] == "enriched-orders"
        assert [str(x["order_id"]) for x in rest] == ([first[action]["_id"]] if action == "index" else [])
