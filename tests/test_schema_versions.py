"""A stored log whose table gained a column reads as one table, also by a stream that started before. All orders are made up."""

from changelens.sources.tables import stored_versions_schema
from changelens.streaming.runner import await_done, change_stream


def test_stream_goes_on_with_an_added_column(spark, scratch_dir):
    log, copy = f"{scratch_dir}/log", f"{scratch_dir}/copy"

    def run():
        rows = change_stream(spark, log, stored_versions_schema(spark, log))
        sink = rows.writeStream.format("parquet").option("path", copy).option("checkpointLocation", f"{scratch_dir}/checkpoint")
        await_done(sink.trigger(availableNow=True).start())
        return spark.read.schema(stored_versions_schema(spark, log)).parquet(copy)

    spark.createDataFrame([(1, "PLACED")], "id bigint, status string").write.mode("append").parquet(log)
    assert run().columns == ["id", "status"]
    spark.createDataFrame([(2, "SPRING", "PLACED")], "id bigint, coupon string, status string").write.mode("append").parquet(log)
    spark.createDataFrame([(3, "PLACED")], "id bigint, status string").write.mode("append").parquet(log)  # an old writer goes on for a while
    got = run()
    assert sorted(got.columns) == ["coupon", "id", "status"]
    assert {(r.id, r.coupon, r.status) for r in got.collect()} == {(1, None, "PLACED"), (2, "SPRING", "PLACED"), (3, None, "PLACED")}
