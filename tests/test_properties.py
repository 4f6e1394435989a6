"""Properties: duplicate delivery and row order do not change booked results,
and decoding inverts encoding, on generated small logs."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changelens import schemas
from changelens.plans.customer360 import customer_360_booked
from changelens.plans.revenue import revenue_by_window_booked
from changelens.sources import topics

BASE_MS = 1_709_251_200_000  # 2024-03-01 00:00 UTC

order_events = st.lists(
    st.tuples(
        st.integers(1, 6),  # order id
        st.integers(1, 3),  # customer id
        st.integers(1, 3),  # product id
        st.sampled_from(["c", "u", "d", "r", None]),
        st.sampled_from(["PLACED", "CONFIRMED", "CANCELLED", None]),
        st.integers(0, 3_600_000),  # commit offset in ms
        st.one_of(st.none(), st.integers(0, 50_000)),  # amount in cents
        st.sampled_from(["WEB", "MOBILE", None]),
    ),
    min_size=1,
    max_size=25,
)


def _order_rows(events):
    rows = []
    for seq, (oid, cust, prod, op, status, off, cents, channel) in enumerate(events):
        ts = BASE_MS + off
        amount = None if cents is None else Decimal(cents).scaleb(-2)
        created = dt.datetime.fromtimestamp((BASE_MS + oid * 1000) / 1000, dt.timezone.utc)
        rows.append((oid, f"r{oid}", cust, prod, 1, amount, amount, "AED", status, channel, created, created,
                     op, "orders", ts, "false", seq))
    return rows


def _dims(spark):
    customers = [(c, f"c{c}@x", "F", "L", "Dubai", "AE", "GOLD", None, None, "r", "customers", BASE_MS, "false", c) for c in (1, 2)]
    products = [(p, f"s{p}", "n", "HOME", Decimal("1.00"), 1, None, None, "r", "products", BASE_MS, "false", p) for p in (1, 2)]
    return spark.createDataFrame(customers, schemas.CUSTOMER_LOG), spark.createDataFrame(products, schemas.PRODUCT_LOG)


def _canon(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=order_events, copies=st.lists(st.integers(0, 24), max_size=5))
def test_redelivery_and_row_order_do_not_change_booked_results(spark, events, copies):
    rows = _order_rows(events)
    redelivered = list(reversed(rows)) + [rows[i % len(rows)] for i in copies]
    customers, products = _dims(spark)
    a = spark.createDataFrame(rows, schemas.ORDER_LOG)
    b = spark.createDataFrame(redelivered, schemas.ORDER_LOG).repartition(3)
    assert _canon(revenue_by_window_booked(a, products)) == _canon(revenue_by_window_booked(b, products))
    assert _canon(customer_360_booked(a, customers), ["computed_at"]) == _canon(customer_360_booked(b, customers), ["computed_at"])


texts = st.one_of(st.none(), st.text(max_size=12))
money = st.one_of(st.none(), st.integers(-10**11, 10**11).map(lambda c: Decimal(c).scaleb(-2)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 10**12), texts, money, money, texts, st.one_of(st.none(), st.integers(0, 10**6))), min_size=1, max_size=8))
def test_decode_inverts_encode(spark, rows):
    data = []
    for seq, (oid, ref, price, total, status, micros) in enumerate(rows):
        created = None if micros is None else dt.datetime.fromtimestamp(BASE_MS / 1000 + micros / 1e6, dt.timezone.utc)
        unit = None if price is None or abs(price) >= Decimal("1e8") else price
        data.append((oid, ref, 1, 2, 3, unit, total, "AED", status, "WEB", created, created, "u", "orders", BASE_MS, "false", seq))
    log = spark.createDataFrame(data, schemas.ORDER_LOG)
    records = topics.encode_change_log(log).select(
        F.lit("cdc.ecommerce.orders").alias("topic"), F.lit(0).alias("partition"), F.col("__seq").alias("offset"),
        F.current_timestamp().alias("ts"), "key", "value",
    )
    decoded = {r.offset: r for r in topics.decode_change_records(records).collect()}
    for original in log.collect():
        back = decoded[original["__seq"]]
        for c in schemas.ORDER_COLUMNS:
            assert back[c] == original[c], (c, back[c], original[c])
