"""Builders of small change logs written as Parquet table folders for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from changelens import schemas

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hms: str, day: dt.datetime = DAY) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return day.replace(hour=h, minute=m, second=s)


def ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def customer_event(seq, hms, op, cid, tier, **over):
    t = at(hms)
    row = dict(
        id=cid, email=f"c{cid}@shop.test", first_name=f"F{cid}", last_name=f"L{cid}", city="Dubai", country="AE",
        tier=tier, created_at=DAY, updated_at=t, __op=op, __table="customers", __source_ts_ms=ms(t),
        __deleted="true" if op == "d" else "false", __seq=seq,
    )
    row.update(over)
    return row


def product_event(seq, hms, op, pid, category, stock, **over):
    t = at(hms)
    row = dict(
        id=pid, sku=f"SKU-{pid}", name=f"Product {pid}", category=category, price=Decimal("10.00"), stock=stock,
        created_at=DAY, updated_at=t, __op=op, __table="products", __source_ts_ms=ms(t),
        __deleted="true" if op == "d" else "false", __seq=seq,
    )
    row.update(over)
    return row


def order_event(seq, hms, op, oid, cust, prod, amount, status, channel, created, **over):
    t = at(hms)
    row = dict(
        id=oid, order_ref=f"ref-{oid}", customer_id=cust, product_id=prod, quantity=1,
        unit_price=Decimal(str(amount)).quantize(Decimal("0.01")), total_amount=Decimal(str(amount)).quantize(Decimal("0.01")),
        currency="AED", status=status, channel=channel, created_at=at(created), updated_at=t, __op=op,
        __table="orders", __source_ts_ms=ms(t), __deleted="true" if op == "d" else "false", __seq=seq,
    )
    row.update(over)
    return row


def write_tables(spark, folder: str, **tables) -> str:
    """Write each named list of row dicts as <folder>/<name>.parquet with the declared schema."""
    for name, rows in tables.items():
        schema = schemas.TABLE_SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def scenario_logs():
    """The hand-sized scenario: tier change, customer delete, late customer, unknown
    product, two product versions, cancellation, order delete and a late update."""
    customers = [
        customer_event(1, "09:00:00", "r", 1, "GOLD"),
        customer_event(2, "09:00:00", "r", 2, "STANDARD"),
        customer_event(3, "09:00:00", "r", 4, "GOLD"),
        customer_event(4, "10:03:00", "u", 2, "SILVER"),
        customer_event(5, "10:04:30", "d", 4, "GOLD"),
        customer_event(6, "10:06:00", "c", 3, "STANDARD"),
    ]
    products = [
        product_event(1, "09:00:00", "r", 1, "ELECTRONICS", 100),
        product_event(2, "09:00:00", "r", 2, "GROCERY", 100),
        product_event(3, "10:02:00", "u", 1, "ELECTRONICS", 97),
    ]
    orders = [
        order_event(1, "10:00:10", "c", 1, 1, 1, 200, "PLACED", "WEB", "10:00:10"),
        order_event(2, "10:01:00", "c", 2, 2, 2, 30, "PLACED", "MOBILE", "10:01:00"),
        order_event(3, "10:01:30", "u", 1, 1, 1, 200, "CONFIRMED", "WEB", "10:00:10"),
        order_event(4, "10:04:59", "c", 3, 3, 99, 50, "PLACED", "STORE", "10:04:59"),
        order_event(5, "10:05:00", "c", 4, 1, 2, 10, "PLACED", "MOBILE", "10:05:00"),
        order_event(6, "10:05:30", "u", 4, 1, 2, 10, "CANCELLED", "MOBILE", "10:05:00"),
        order_event(7, "10:07:00", "c", 5, 4, 1, 100, "PLACED", "WEB", "10:07:00"),
        order_event(8, "10:08:00", "c", 6, 2, 1, 100, "PLACED", "STORE", "10:08:00"),
        order_event(9, "10:09:00", "d", 6, 2, 1, 100, "PLACED", "STORE", "10:08:00"),
        order_event(10, "10:20:00", "u", 2, 2, 2, 30, "CONFIRMED", "MOBILE", "10:01:00"),
    ]
    return dict(customer_log=customers, product_log=products, order_log=orders)
