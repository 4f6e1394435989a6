"""Jobs whose result is not stated in SQL, checked against brute-force versions,
round trips and laws on the small tables and their odd copy."""

import base64
import datetime as dt
import json
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from changelens import jobs, schemas
from tests.conftest import data_dir

DATA_TOPICS = {"cdc.ecommerce.orders", "cdc.ecommerce.customers", "cdc.ecommerce.products"}
DECIMAL_FIELDS = {"unit_price": 12, "total_amount": 14, "price": 12}


def _as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.lstrip("-").isdigit() and v.strip() == v:
        return int(v)
    return None


def _decimal(v):
    if not isinstance(v, str) or not v:
        return None
    try:
        raw = base64.b64decode(v, validate=True)
    except ValueError:
        return None
    if not raw:
        return None
    return Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-2)


def _timestamp(v):
    if not isinstance(v, str):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def python_decode(folder):
    """An independent decoder of raw records written from the decoding rules."""
    out, rejects = {}, {}
    for r in pq.read_table(f"{folder}/topic_records.parquet").to_pylist():
        if r["topic"] not in DATA_TOPICS or r["value"] is None:
            continue
        key = (r["topic"], r["partition"], r["offset"])
        try:
            obj = json.loads(r["value"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejects[key] = "unparseable"
            continue
        if "after" in obj:
            image = obj["after"] if obj["after"] is not None else obj.get("before")
            src = obj.get("source") if isinstance(obj.get("source"), dict) else {}
            op, table, ts = obj.get("op"), src.get("table"), src.get("ts_ms")
        else:
            image, op, table, ts = obj, obj.get("__op"), obj.get("__table"), obj.get("__source_ts_ms")
        if not isinstance(image, dict) or _as_int(image.get("id")) is None:
            rejects[key] = "missing_id"
            continue
        row = {"source_table": table, "op": op, "source_ts_ms": _as_int(ts), "id": _as_int(image["id"])}
        for f in schemas.DECODED_CHANGE_LOG.fields[7:]:
            v = image.get(f.name)
            if f.name in DECIMAL_FIELDS:
                row[f.name] = _decimal(v)
            elif f.name in ("created_at", "updated_at"):
                row[f.name] = _timestamp(v)
            elif f.name in ("customer_id", "product_id", "quantity", "stock"):
                row[f.name] = _as_int(v)
            else:
                row[f.name] = v if isinstance(v, str) or v is None else json.dumps(v)
        out[key] = row
    return out, rejects


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_decode_and_dead_letters_match_python(spark, dataset):
    folder = data_dir(dataset)
    want, want_rejects = python_decode(folder)
    got = {(r.topic, r.partition, r.offset): r.asDict() for r in jobs.change_topic_decode(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert got[key][col] == value, (key, col)
    rejects = {(r.topic, r.partition, r.offset): r.reason for r in jobs.dead_letter_records(spark, folder).collect()}
    assert rejects == want_rejects


def test_capture_lag_percentiles_are_close_to_exact(spark):
    folder = data_dir("sf0.01")
    want, _ = python_decode(folder)
    broker = {(r["topic"], r["partition"], r["offset"]): r["ts"] for r in pq.read_table(f"{folder}/topic_records.parquet").to_pylist()}
    lags = {}
    for key, row in want.items():
        if row["source_ts_ms"] is not None:
            ms = int(broker[key].timestamp() * 1000)
            lags.setdefault(key[0], []).append(ms - row["source_ts_ms"])
    got = {r.topic: r for r in jobs.capture_lag_percentiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for topic, values in lags.items():
        values.sort()
        n = len(values)
        assert got[topic].records == n and got[topic].max_lag_ms == values[-1]
        for p, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            exact = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[topic][col]]
            assert positions and min(abs(pos - exact) for pos in positions) <= max(1, 0.01 * n)


def test_approx_buyers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    from tests.compare import duckdb_rows
    from changelens.stated_sql import sql_for
    cols, rows = duckdb_rows(f"SELECT CAST(created_at AS DATE) d, count(*) n, count(DISTINCT customer_id) b FROM ({sql_for('booked_orders')}) WHERE created_at IS NOT NULL GROUP BY 1", folder)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r.order_date: (r.orders, r.buyers_estimate) for r in jobs.approx_distinct_buyers_by_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (n, b) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - b) <= 0.05 * b


def test_sample_per_status_is_repeatable_and_valid(spark):
    folder = data_dir("odd")
    current = {r.id: r.status for r in jobs.current_orders(spark, folder).collect()}
    first = {r.status: r.id for r in jobs.sample_orders_per_status(spark, folder).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {r.status: r.id for r in jobs.sample_orders_per_status(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second
    assert set(first) == {s for s in current.values() if s is not None}
    for status, oid in first.items():
        assert current[oid] == status
    other = {r.status: r.id for r in jobs.sample_orders_per_status(spark, folder, seed=7).collect()}
    assert set(other) == set(first)


def test_documents_hold_the_view(spark):
    folder = data_dir("odd")
    view = {r.order_id: r for r in jobs.enriched_orders(spark, folder).collect()}
    docs = jobs.order_documents(spark, folder).collect()
    assert len(docs) == len(view)
    for d in docs:
        assert d.index_name == "enriched-orders"
        doc = json.loads(d.doc)
        row = view[int(d.doc_id)]
        assert doc["order_id"] == row.order_id and math.isclose(doc["total_amount"], row.total_amount)
        assert doc["event_time"].endswith("Z") and _timestamp(doc["event_time"]) == row.event_time
        for c in ["customer_email", "customer_name", "customer_city", "customer_country", "customer_tier"]:
            assert doc.get(c) == row[c]
    c360 = {r.customer_id: r for r in jobs.customer_360_booked(spark, folder).collect()}
    for d in jobs.customer_documents(spark, folder).collect():
        doc = json.loads(d.doc)
        row = c360[int(d.doc_id)]
        assert set(doc) == set(row.asDict())
        assert doc["full_name"] == row.full_name and doc["order_count"] == row.order_count


def test_snapshot_diff_law(spark):
    folder = data_dir("odd")
    dumps = pq.read_table(f"{folder}/customer_dumps.parquet").to_pylist()
    def naive(v):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v

    by_date = {}
    for r in dumps:
        by_date.setdefault(r["dump_date"], {})[r["id"]] = {
            k: naive(v) for k, v in r.items() if k not in ("dump_date", "id")
        }
    events = jobs.snapshot_diff_capture(spark, folder).collect()
    dates = sorted(by_date)
    for prev, cur in zip(dates, dates[1:]):
        state = {k: dict(v) for k, v in by_date[prev].items()}
        for e in (e for e in events if e.dump_date == cur):
            if e.op == "d":
                state.pop(e.id)
            else:
                state[e.id] = e.after.asDict()
        assert state == by_date[cur]


def test_view_row_counts(spark):
    folder = data_dir("odd")
    got = {r.view_name: r.row_count for r in jobs.view_row_counts(spark, folder).collect()}
    assert got == {
        "enriched-orders": jobs.enriched_orders_view(spark, folder).count(),
        "revenue-5m": jobs.revenue_by_window_booked_view(spark, folder).count(),
        "customer-360": jobs.customer_360_booked_view(spark, folder).count(),
    }


def test_bulk_bodies_pair_actions_with_documents(spark):
    from changelens.sinks.documents import bulk_lines
    docs = spark.createDataFrame([("enriched-orders", "7", '{"order_id":7}')], "index_name string, doc_id string, doc string")
    (line,) = [r.value for r in bulk_lines(docs).collect()]
    action, doc = line.split("\n")
    assert json.loads(action) == {"index": {"_index": "enriched-orders", "_id": "7"}}
    assert json.loads(doc) == {"order_id": 7}
