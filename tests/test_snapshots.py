"""A chunked snapshot together with the log gives the whole table, and resumes where it stopped. All orders are made up."""

import random

import pytest

from changelens import schemas
from changelens.operators.changelog import current_table
from changelens.sources import snapshots
from tests import builders as b


def _log(spark):
    """300 events of 40 orders, one every 10 seconds: created, changed, deleted and created again."""
    rng = random.Random(5)
    rows = []
    for k in range(300):
        time = f"10:{k // 6:02d}:{k % 6 * 10:02d}"
        rows.append(b.order_event(k, time, rng.choice("ccuuud"), rng.randrange(40), 1, 1, k + 1, "PLACED", "WEB", time))
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.ORDER_LOG.names) for r in rows], schemas.ORDER_LOG).persist()


class Source:
    """The orders table as its log leaves it by a clock that moves on whenever someone looks."""

    def __init__(self, log, start, step):
        self.log, self.now, self.step, self.reads, self.fails_at = log, start, step, [], None

    def clock(self):
        self.now += self.step
        return self.now

    def read(self, first, last):
        if len(self.reads) == self.fails_at:
            raise ConnectionError("the source went away")
        self.reads.append((first, last))
        return current_table(self.log.filter(f"__source_ts_ms <= {self.now} AND id BETWEEN {first} AND {last}"), schemas.ORDER_COLUMNS)


@pytest.mark.parametrize(("chunks", "step_s"), [(1, 600), (3, 200), (5, 7)])
def test_snapshot_and_log_give_the_whole_table(spark, scratch_dir, chunks, step_s):
    log, start = _log(spark), b.ms(b.at("10:10:00"))
    source, ranges = Source(log, start, step_s * 1000), snapshots.id_ranges(0, 39, chunks)
    if chunks > 1:
        source.fails_at = 2
        with pytest.raises(ConnectionError):
            snapshots.read_chunks(spark, scratch_dir, ranges, source.read, source.clock)
        source.fails_at = None
    rows = snapshots.read_chunks(spark, scratch_dir, ranges, source.read, source.clock)
    assert source.reads == ranges
    events = snapshots.snapshot_events(rows, log, "orders")
    assert events.count() <= rows.count()
    held = current_table(log.filter(f"__source_ts_ms > {start}").unionByName(events), schemas.ORDER_COLUMNS)
    assert sorted(map(str, held.collect())) == sorted(map(str, current_table(log, schemas.ORDER_COLUMNS).collect()))


def test_ranges_cover_every_id_once():
    assert snapshots.id_ranges(3, 5, 8) == [(3, 3), (4, 4), (5, 5)]
    assert [i for a, z in snapshots.id_ranges(-7, 90, 6) for i in range(a, z + 1)] == list(range(-7, 91))
