"""The bucketed neighbour scan equals a plain per-key scan for any bucket size."""

import random

from pyspark.sql import functions as F

from changelens.operators.scans import with_neighbours


def test_neighbours_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice([1, 2, 3]), rng.randint(0, 10_000), seq, rng.choice([0, 0, 1, 5, None])) for seq in range(400)]
    rows += rows[:30]  # redelivered copies
    df = spark.createDataFrame(rows, "id bigint, __source_ts_ms bigint, __seq bigint, stock int")
    for bucket in (97, 1_000, 100_000):
        got = {
            r["__seq"]: (r["__prev"]["stock"] if r["__prev"] else "none", r["__next_ts"], r["__next_match_ts"])
            for r in with_neighbours(df, "id", ["stock"], bucket, next_where=F.col("stock") > 0).collect()
        }
        distinct = sorted(set(rows), key=lambda r: (r[0], r[1], r[2]))
        assert len(got) == len(distinct)
        for key in {r[0] for r in distinct}:
            seq_rows = [r for r in distinct if r[0] == key]
            for i, r in enumerate(seq_rows):
                prev = seq_rows[i - 1][3] if i > 0 else "none"
                nxt = seq_rows[i + 1][1] if i + 1 < len(seq_rows) else None
                later = [x[1] for x in seq_rows[i + 1:] if x[3] is not None and x[3] > 0]
                assert got[r[2]] == (prev, nxt, min(later) if later else None), (bucket, r)
