"""Structured Streaming plumbing shared by the continuous jobs.

Sources are folders of change files read with a declared schema (the same
code reads a Kafka topic once its ``value`` is decoded); sinks are
``foreachBatch`` functions that append each micro-batch to upsert tables under
its batch id, so a replay after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def change_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet change files of a folder."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def tagged_union(streams: dict[str, DataFrame], tag: str = "__side") -> DataFrame:
    """Union streams of different shapes into one, tagging each row with its source."""
    tagged = [s.withColumn(tag, F.lit(name)) for name, s in streams.items()]
    out = tagged[0]
    for s in tagged[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    output_mode: str = "append",
    reused: bool = True,
) -> StreamingQuery:
    """Start a foreachBatch query; with the default trigger it processes all
    available input and stops (``availableNow``). ``reused`` tells whether
    ``handle`` reads a batch more than once, so that it is worth keeping."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not reused:
            return handle(batch, batch_id)
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def await_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
