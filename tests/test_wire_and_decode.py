"""Wire encodings and decoding of raw topic records."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changelens import schemas
from changelens.functions.columns import iso_utc
from changelens.functions.wire import decode_base64_decimal, encode_base64_decimal
from changelens.sources import topics

BASE64_CASES = [
    ("AkmM", Decimal("1499.00")),
    ("Opc=", Decimal("149.99")),
    ("AA==", Decimal("0.00")),
    ("AIA=", Decimal("1.28")),
    ("/w==", Decimal("-0.01")),
    ("xWk=", Decimal("-149.99")),
    ("AOjUpQ//", Decimal("9999999999.99")),
]


def test_base64_decimal_both_ways(spark):
    df = spark.createDataFrame([(w, v) for w, v in BASE64_CASES], "wire string, value decimal(12,2)")
    rows = df.select(
        decode_base64_decimal("wire", 12).alias("decoded"), encode_base64_decimal("value").alias("encoded"), "wire", "value"
    ).collect()
    for r in rows:
        assert r.decoded == r.value
        assert r.encoded == r.wire


def test_bad_base64_is_null(spark):
    df = spark.createDataFrame([("n/a",), ("",), (None,), ("@@@@",)], "wire string")
    assert [r.d for r in df.select(decode_base64_decimal("wire", 10).alias("d")).collect()] == [None] * 4


def test_iso_text_is_utc_whatever_the_session_zone(spark):
    ts = [dt.datetime(2024, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, 10, 0, 0, 120000, tzinfo=dt.timezone.utc),
          dt.datetime(2024, 3, 1, 23, 59, 59, 123456, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r.s for r in df.select(iso_utc("t").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-03-01T10:00:00Z", "2024-03-01T10:00:00.120Z", "2024-03-01T23:59:59.123456Z"]


# Raw topic values below are made up for the test; they mimic the capture connector's shapes.
RECORDS = [
    ("cdc.ecommerce.orders", 0, 1, '{"id": 7, "status": "PLACED", "unit_price": "AkmM", "total_amount": "n/a", '
     '"created_at": "2024-03-01T10:00:00Z", "__op": "c", "__table": "orders", "__source_ts_ms": 1709287200000, "extra": 1}'),
    ("cdc.ecommerce.orders", 0, 2, '{"id": "8", "status": "PLACED", "__table": "orders", "__source_ts_ms": 1709287200001}'),
    ("cdc.ecommerce.orders", 0, 3, None),
    ("cdc.ecommerce.orders", 0, 4, "{bad"),
    ("cdc.ecommerce.orders", 0, 5, '{"status": "PLACED", "__op": "c"}'),
    ("cdc.ecommerce.orders", 0, 6, '{"id": 7.5, "__op": "c"}'),
    ("cdc.ecommerce.customers", 1, 1, '{"before": {"id": 3, "email": "a\\"b@shop.test", "first_name": "Zo\\u00eb"}, '
     '"after": null, "op": "d", "source": {"table": "customers", "ts_ms": 1709287200002}}'),
    ("cdc.ecommerce.orders", 0, 7, '{"id": 9, "coupon_code": "SPRING", "__op": "c", "__source_ts_ms": 1709287200003}'),
    ("cdc.ecommerce.orders", 0, 8, '{"id": 10, "coupon_code": null, "__op": "u"}'),
    ("__heartbeat.cdc", 0, 1, '{"ts_ms": 1}'),
    ("cdc.ecommerce.products", 2, 1, '[1, 2]'),
    ("cdc.ecommerce.products", 2, 2, '{"before": null, "after": {"id": 5, "price": "Opc=", "stock": 3}, "op": "c", '
     '"source": {"table": "products", "ts_ms": 5}}'),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(t, p, o, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), '{"id": 1}', v) for t, p, o, v in RECORDS]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def test_decode(records):
    got = {(r.topic, r.offset): r for r in topics.decode_change_records(records).collect()}
    assert set(got) == {
        ("cdc.ecommerce.orders", 1), ("cdc.ecommerce.orders", 2), ("cdc.ecommerce.customers", 1),
        ("cdc.ecommerce.orders", 7), ("cdc.ecommerce.orders", 8), ("cdc.ecommerce.products", 2),
    }
    first = got[("cdc.ecommerce.orders", 1)]
    assert (first.id, first.unit_price, first.total_amount, first.op) == (7, Decimal("1499.00"), None, "c")
    assert first.created_at == dt.datetime(2024, 3, 1, 10, 0)
    assert got[("cdc.ecommerce.orders", 2)].id == 8
    assert got[("cdc.ecommerce.orders", 2)].op is None
    deleted = got[("cdc.ecommerce.customers", 1)]
    assert (deleted.op, deleted.source_table, deleted.email, deleted.first_name) == ("d", "customers", 'a"b@shop.test', "Zoë")
    product = got[("cdc.ecommerce.products", 2)]
    assert (product.price, product.stock, product.source_ts_ms) == (Decimal("149.99"), 3, 5)


def test_dead_letters(records):
    got = {(r.offset, r.reason) for r in topics.dead_letters(records).filter(F.col("topic") != "x").collect()}
    assert got == {(4, "unparseable"), (5, "missing_id"), (6, "missing_id"), (1, "unparseable")}


def test_envelope_unwrap(records):
    rows = topics.unwrap_envelopes(records).collect()
    assert {(r["topic"], r["id"], r["__op"], r["__deleted"]) for r in rows} == {
        ("cdc.ecommerce.customers", 3, "d", "true"), ("cdc.ecommerce.products", 5, "c", "false"),
    }
    deleted = next(r for r in rows if r.id == 3)
    assert json.loads(deleted.image) == {"id": 3, "email": 'a"b@shop.test', "first_name": "Zoë"}


def test_schema_union(records):
    got = {r.offset: r.coupon_code for r in topics.order_records_all_versions(records).collect()}
    assert got == {1: None, 2: None, 7: "SPRING", 8: None}


def test_encode_then_decode_round_trip(spark):
    from tests.builders import order_event, write_tables
    rows = [order_event(1, "10:00:00", "c", 1, 2, 3, "-149.99", "PLACED", "WEB", "10:00:00", order_ref='q"uöte'),
            order_event(2, "10:00:01", None, 2, None, None, "0", None, None, "10:00:01", total_amount=None)]
    data = [tuple(r.get(f.name) for f in schemas.ORDER_LOG.fields) for r in rows]
    log = spark.createDataFrame(data, schemas.ORDER_LOG)
    encoded = topics.encode_change_log(log)
    as_records = encoded.select(
        F.lit("cdc.ecommerce.orders").alias("topic"), F.lit(0).alias("partition"), F.col("__seq").alias("offset"),
        F.current_timestamp().alias("ts"), "key", "value",
    )
    decoded = {r.id: r for r in topics.decode_change_records(as_records).collect()}
    for original in log.collect():
        back = decoded[original.id]
        for c in schemas.ORDER_COLUMNS:
            assert back[c] == original[c], c
        assert back.op == original["__op"]
        assert back.source_ts_ms == original["__source_ts_ms"]
    value = json.loads(encoded.filter("__seq = 2").first().value)
    assert value["status"] is None and "total_amount" in value


def test_field_history_equals_a_count_over_parsed_json(spark):
    # Made-up records: an envelope with nulls, nested values, a field no reader declares, and ones that can't be decoded.
    values = [
        '{"id": 7, "status": "PLACED", "extra": 1.5, "flag": true, "__op": "c", "Extra": [1], "o": {"a": null}}',
        '{"id": "8", "status": null, "extra": "1.5"}',
        '{"before": null, "after": {"id": 9, "status": null, "note": {"x": 1}, "n": 1e3}, "op": "c", "source": {"table": "orders"}}',
        '{"before": {"id": 9, "flag": false}, "after": null, "op": "d", "source": {"table": "orders"}}',
        '{"status": "PLACED"}', "{bad", None,
    ]
    at = [dt.datetime(2024, 3, 1, 10, k, tzinfo=dt.timezone.utc) for k in range(len(values))]
    rows = [("cdc.ecommerce.orders", 0, k, t, v) for k, (t, v) in enumerate(zip(at, values))]
    got = topics.field_history(spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp, value string"))
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    expected = {}
    for t, value in zip(at[:4], values[:4]):
        image = json.loads(value)
        if "after" in image:
            image = image["after"] or image["before"]
        for field, x in image.items():
            if not field.startswith("__"):
                n, first, _ = expected.get((field, kinds[type(x)]), (0, t, t))
                expected[field, kinds[type(x)]] = (n + 1, first, t)
    seen = got.withColumn("a", F.unix_seconds("first_seen")).withColumn("b", F.unix_seconds("last_seen")).collect()
    assert {(r.field, r.json_type): (r.records, r.a, r.b) for r in seen} == {
        k: (n, int(a.timestamp()), int(b.timestamp())) for k, (n, a, b) in expected.items()
    }
