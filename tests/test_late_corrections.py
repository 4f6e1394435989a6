from changelens import jobs
from changelens.streaming import jobs as stream_jobs
from tests import builders as b


def _windows(df):
    return {(r.window_start, r.category): (r.order_count, r.total_revenue, r.avg_order_value) for r in df.collect()}


def test_corrections_turn_the_stream_into_the_booked_windows(spark, scratch_dir):
    """Made-up orders: after the first run, one arrives late for a closed window and one was booked earlier than seen."""
    folder, more = f"{scratch_dir}/t", f"{scratch_dir}/more"
    orders = [b.order_event(k, f"09:{k:02d}:00", "c", k, 1, 1, 10 * k, "PLACED", "WEB", f"09:{k:02d}:00") for k in range(1, 30, 3)]
    products = [b.product_event(1, "08:00:00", "c", 1, "HOME", 5)]
    b.write_tables(spark, folder, order_log=orders, product_log=products)
    stream_jobs.revenue_by_window_stream(spark, folder)
    late = [
        b.order_event(50, "09:02:00", "c", 90, 1, 1, 7, "PLACED", "WEB", "09:02:00"),
        b.order_event(51, "08:30:00", "c", 4, 1, 1, 40, "PLACED", "WEB", "08:30:00"),
        b.order_event(52, "10:30:00", "c", 91, 1, 1, 5, "PLACED", "WEB", "10:30:00"),
    ]
    b.write_tables(spark, more, order_log=late)
    spark.read.parquet(f"{more}/order_log.parquet").write.mode("append").parquet(f"{folder}/order_log.parquet")

    rows = stream_jobs.revenue_late_corrections(spark, folder).collect()
    assert len(rows) >= 2
    corrected = _windows(stream_jobs.revenue_by_window_stream(spark, folder))
    assert {(r.window_start, r.category) for r in rows if r.streamed_count} <= set(corrected)
    for r in rows:
        corrected.pop((r.window_start, r.category), None)
        if r.action == "upsert":
            corrected[r.window_start, r.category] = (r.order_count, r.total_revenue, r.avg_order_value)
    booked = _windows(jobs.revenue_by_window_booked(spark, folder))
    last = max(start for start, _ in booked)
    assert corrected == {key: v for key, v in booked.items() if key[0] != last}  # the last window is still open
