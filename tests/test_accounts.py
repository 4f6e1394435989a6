"""Linked customer accounts and erased customers. All customers are made up for the test."""

import pyarrow.parquet as pq

from changelens import jobs, schemas
from changelens.operators import accounts
from tests import builders as b


def _log(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.CUSTOMER_LOG.names) for r in rows], schemas.CUSTOMER_LOG)


def test_accounts_are_linked_through_any_number_of_addresses(spark):
    chain = [b.customer_event(k, "09:00:00", "c", 100 - k, "GOLD", email=f"step{k}@x.test") for k in range(30)]
    chain += [b.customer_event(100 + k, "10:00:00", "u", 100 - k, "GOLD", email=f"\t STEP{k + 1}@X.test ") for k in range(29)]
    blank = [b.customer_event(200 + k, "09:00:00", "c", 200 + k, "GOLD", email=e) for k, e in enumerate(["", " ", None, "a b@x.test", "ab@x.test"])]
    shared = [b.customer_event(300 + k, "09:00:00", "d" if k % 2 else "c", 300 + k, "GOLD", email="family@x.test") for k in range(20)]
    got = {r.customer_id: (r.person_id, r.accounts) for r in accounts.merged_accounts(_log(spark, chain + blank + shared + shared)).collect()}
    want = {100 - k: (71, 30) for k in range(30)} | {200 + k: (200 + k, 1) for k in range(5)} | {300 + k: (300, 20) for k in range(20)}
    assert got == want
    assert accounts.merged_accounts(_log(spark, [])).count() == 0


def test_erasure_leaves_no_value_behind_and_changes_nobody_else(spark, scratch_dir):
    log = [
        b.customer_event(1, "09:00:00", "c", 1, "GOLD", email="gone@x.test"),
        b.customer_event(2, "10:00:00", "d", 1, "GOLD", email="gone@x.test"),
        b.customer_event(3, "09:00:00", "c", 2, "GOLD", email="back@x.test"),
        b.customer_event(4, "10:00:00", "d", 2, "GOLD", email="back@x.test"),
        b.customer_event(5, "11:00:00", None, 2, "GOLD", email="back@x.test"),
    ]
    log.append(log[0])
    dumps = [{**log[0], "dump_date": b.DAY.date()}, {**log[2], "id": 9, "email": "unlogged@x.test", "dump_date": b.DAY.date()}]
    base = b.write_tables(spark, f"{scratch_dir}/first", customer_log=log, customer_dumps=dumps)
    once = jobs.erase_deleted_customers(spark, base)
    assert once.count() == 8
    assert once.filter("id = 1 AND coalesce(email, first_name, last_name, city, country) IS NULL AND tier = 'GOLD'").count() == 4
    assert {r.email for r in once.filter("id <> 1").collect()} == {"back@x.test", "unlogged@x.test"}

    files = [f.removeprefix("file://") for f in once.inputFiles()]
    assert files and not any("gone@x.test" in pq.read_table(f, columns=["email"]).column(0).to_pylist() for f in files)

    again = f"{scratch_dir}/second"
    for store in ("customer_log", "customer_dumps"):
        names = schemas.TABLE_SCHEMAS[store].names
        once.filter(f"store = '{store}'").select(*names).write.parquet(f"{again}/{store}.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(jobs.erase_deleted_customers(spark, again)) == rows(once)
    assert rows(jobs.current_customers(spark, again)) == rows(jobs.current_customers(spark, base))
