"""Raw capture-topic records: decoding to a typed change log, dead letters,
envelope unwrapping, schema evolution, compaction, routing and encoding.

A record value is either a flat row image with ``__op``, ``__table``,
``__source_ts_ms`` and ``__deleted`` fields, or an envelope
``{"before", "after", "op", "source": {"table", "ts_ms"}}``. Values are parsed
once with a declared schema whose leaves are all text (so a quoted number
such as ``"7"`` survives), then cast with ``try_*`` functions; anything that
cannot be read becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions.columns import iso_utc, utc_date_of_ms
from changelens.functions.wire import (
    decode_base64_decimal,
    decode_iso_timestamp,
    decode_number_decimal,
    encode_base64_decimal,
)
from changelens.schemas import DECODED_CHANGE_LOG, IMAGE_COLUMNS, TABLE_SCHEMAS

DATA_TOPICS = ["cdc.ecommerce.orders", "cdc.ecommerce.customers", "cdc.ecommerce.products"]
TOPIC_PREFIX = "cdc.ecommerce."

# Image fields read from the wire: every column of the three tables plus fields added later.
WIRE_IMAGE_FIELDS = IMAGE_COLUMNS + ["coupon_code"]
_IMAGE_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ["id"] + WIRE_IMAGE_FIELDS])
_RECORD_TEXT = T.StructType(
    list(_IMAGE_TEXT.fields)
    + [
        T.StructField("__op", T.StringType()),
        T.StructField("__table", T.StringType()),
        T.StructField("__source_ts_ms", T.StringType()),
        T.StructField("__deleted", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
        T.StructField("source", T.StructType([T.StructField("table", T.StringType()), T.StructField("ts_ms", T.StringType())])),
    ]
)

_TYPES = {f.name: f.dataType for f in DECODED_CHANGE_LOG.fields}


def _typed(text: Column, name: str, decimals: str) -> Column:
    dtype = _TYPES.get(name, T.StringType())
    if isinstance(dtype, T.DecimalType):
        if decimals == "base64":
            return decode_base64_decimal(text, dtype.precision, dtype.scale)
        return decode_number_decimal(text, dtype.precision, dtype.scale)
    if isinstance(dtype, T.TimestampType):
        return decode_iso_timestamp(text)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(dtype))
    return text


def parse_records(records: DataFrame, topics: list[str] | None = DATA_TOPICS) -> DataFrame:
    """Parse values once; add the chosen image, its shape and validity flags.

    Adds: ``__keys`` (top-level keys, null when the value is not a JSON
    object), ``__envelope``, ``__rec`` (root fields as text) and ``__img``
    (image fields as text), ``__image_json`` (the chosen envelope image as
    JSON text) and ``__id`` (the integer id, null when missing or invalid).
    Tombstones (null values) are dropped here.
    """
    df = records
    if topics is not None:
        df = df.filter(F.col("topic").isin(*topics))
    df = df.filter(F.col("value").isNotNull())
    # The lenient readers below stop at the end of the first object, so first
    # make sure that the value is exactly one strict JSON value.
    listed = F.concat(F.lit("["), F.col("value"), F.lit("]"))
    single = F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1)
    keys = F.when(single, F.json_object_keys("value"))
    df = df.withColumn("__keys", keys).withColumn("__rec", F.from_json("value", _RECORD_TEXT))
    envelope = F.coalesce(F.array_contains(F.col("__keys"), F.lit("after")), F.lit(False))
    image_json = F.when(envelope, F.coalesce(F.col("__rec.after"), F.col("__rec.before")))
    df = df.withColumn("__envelope", envelope).withColumn("__image_json", image_json)
    df = df.withColumn(
        "__img",
        F.when(F.col("__envelope"), F.from_json(F.col("__image_json"), _IMAGE_TEXT)).otherwise(
            F.struct(*[F.col(f"__rec.{f.name}").alias(f.name) for f in _IMAGE_TEXT.fields])
        ),
    )
    raw_id = F.col("__img.id")
    return df.withColumn("__id", F.when(raw_id.rlike(r"^-?[0-9]+$"), raw_id.try_cast("long")))


def decode_change_records(records: DataFrame, decimals: str = "base64", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, flat change log: one row per data-topic record that is a JSON
    object with an integer id. Columns follow ``schemas.DECODED_CHANGE_LOG``,
    followed by the raw record columns named in ``keep`` (such as ``ts``)."""
    p = parse_records(records).filter(F.col("__keys").isNotNull() & F.col("__id").isNotNull())
    return _typed_log(p, decimals, keep=keep)


def _typed_log(p: DataFrame, decimals: str, extra: list[str] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    env = F.col("__envelope")
    out = [
        "topic",
        "partition",
        "offset",
        F.when(env, F.col("__rec.source.table")).otherwise(F.col("__rec.__table")).alias("source_table"),
        F.when(env, F.col("__rec.op")).otherwise(F.col("__rec.__op")).alias("op"),
        _typed(F.when(env, F.col("__rec.source.ts_ms")).otherwise(F.col("__rec.__source_ts_ms")), "source_ts_ms", decimals).alias("source_ts_ms"),
        F.col("__id").alias("id"),
    ]
    out += [_typed(F.col(f"__img.{c}"), c, decimals).alias(c) for c in IMAGE_COLUMNS]
    out += [F.col(f"__img.{c}").alias(c) for c in extra]
    out += [F.col(c) for c in keep]
    return p.select(*out)


def _reject_reason() -> Column:
    return F.when(F.col("__keys").isNull(), F.lit("unparseable")).when(F.col("__id").isNull(), F.lit("missing_id"))


def classified_records(records: DataFrame, decimals: str = "base64", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every data-topic record parsed once: the columns of the typed log, then
    ``reason`` and the raw ``value``, which are null unless the record can't be
    decoded, and the raw record columns named in ``keep``."""
    p = parse_records(records).withColumn("reason", _reject_reason())
    raw = F.when(F.col("reason").isNotNull(), F.col("value"))
    return _typed_log(p.withColumn("value", raw), decimals, keep=("reason", "value", *keep))


def change_logs(decoded: DataFrame) -> dict[str, DataFrame]:
    """The typed log (with the broker time ``ts``) as the change logs of its topics, one for each source table.

    ``__seq`` follows the offset, then the partition. An event without a commit
    time takes the broker's, and an order without a reference an empty one.
    """
    events = decoded.withColumns(
        {
            "__op": F.col("op"),
            "__table": F.col("source_table"),
            "__source_ts_ms": F.coalesce("source_ts_ms", F.unix_millis("ts")),
            "__deleted": F.when(F.col("op").isNotNull(), (F.col("op") == "d").cast("string")),
            "__seq": F.col("offset") * 65_536 + F.col("partition"),
            "order_ref": F.coalesce("order_ref", F.lit("")),
        }
    )
    tables = {"order_log": "orders", "customer_log": "customers", "product_log": "products"}
    return {log: events.filter(F.col("topic") == TOPIC_PREFIX + t).select(*TABLE_SCHEMAS[log].names) for log, t in tables.items()}


def field_history(records: DataFrame) -> DataFrame:
    """Which top-level image fields the decodable records hold, with which JSON
    types, and when each was first and last seen. Change metadata (``__`` names) is left out."""
    p = parse_records(records).filter(F.col("__keys").isNotNull() & F.col("__id").isNotNull())
    image = F.try_parse_json(F.when(F.col("__envelope"), F.col("__image_json")).otherwise(F.col("value")))
    fields = p.select("topic", "ts", F.explode(image.cast("map<string,variant>")).alias("field", "__value"))
    kind = F.regexp_extract(F.schema_of_variant("__value"), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    json_type = F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in names.items()], F.when(F.col("__value").isNull(), F.lit("null")), F.lit("number"))
    return (
        fields.filter(~F.col("field").startswith("__"))
        .groupBy("topic", "field", json_type.alias("json_type"))
        .agg(F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """Data-topic records with a value that cannot be decoded, with the reason."""
    return parse_records(records).withColumn("reason", _reject_reason()).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reason"
    )


def unwrap_envelopes(records: DataFrame) -> DataFrame:
    """Flatten envelope records: the chosen image as JSON text plus op, table and source time.

    A delete's after image is null, so it carries its before image.
    """
    p = parse_records(records).filter(F.col("__envelope") & F.col("__id").isNotNull())
    op = F.col("__rec.op")
    return p.select(
        "topic",
        "partition",
        "offset",
        F.col("__id").alias("id"),
        op.alias("__op"),
        F.col("__rec.source.table").alias("__table"),
        _typed(F.col("__rec.source.ts_ms"), "source_ts_ms", "base64").alias("__source_ts_ms"),
        F.when(op.isNotNull(), F.when(op == "d", F.lit("true")).otherwise(F.lit("false"))).alias("__deleted"),
        F.col("__image_json").alias("image"),
    )


def order_records_all_versions(records: DataFrame, decimals: str = "base64") -> DataFrame:
    """Order records across schema versions; ``coupon_code`` exists only in later ones."""
    p = parse_records(records, ["cdc.ecommerce.orders"]).filter(F.col("__keys").isNotNull() & F.col("__id").isNotNull())
    typed = _typed_log(p, decimals, extra=["coupon_code"])
    return typed.select("partition", "offset", "id", "op", "status", F.col("source_ts_ms"), "coupon_code")


def compact_topics(records: DataFrame) -> DataFrame:
    """Latest record per (topic, partition, key); a tombstone removes the key.

    ``max_by`` aggregates partially before the shuffle, so a hot key ships one
    row per input partition.
    """
    latest = records.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value"), F.col("offset")).alias("__r")
    )
    return latest.filter(F.col("__r.value").isNotNull()).select(
        "topic", "partition", "key", F.col("__r.offset").alias("offset"), F.col("__r.value").alias("value")
    )


def route_events(logs: list[DataFrame], allowed: list[str], prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Events of allow-listed tables (exact match) with their topic name.

    Copies of an event are removed per source log, keyed by (table, offset).
    """
    parts = []
    for i, log in enumerate(logs):
        parts.append(
            log.filter(F.col("__table").isin(*allowed)).select(
                F.lit(i).alias("__log"),
                F.concat(F.lit(prefix), F.col("__table")).alias("topic"),
                "id",
                "__op",
                "__source_ts_ms",
                "__seq",
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.dropDuplicates(["__log", "__seq"]).drop("__log")


def encode_change_log(log: DataFrame, key: str = "id", exclude: tuple[str, ...] = ("__seq",)) -> DataFrame:
    """Encode a typed change log as schemaless JSON key and value, as the connector publishes it.

    Nulls are written as JSON null, decimals as base64 unscaled bytes and
    timestamps as ISO-8601 UTC text.
    """
    fields = []
    for f in log.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.DecimalType):
            fields.append(encode_base64_decimal(f.name, f.dataType.scale).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            fields.append(iso_utc(f.name).alias(f.name))
        else:
            fields.append(F.col(f.name))
    keep_nulls = {"ignoreNullFields": "false"}
    return log.select(
        "__seq",
        F.to_json(F.struct(F.col(key).alias(key)), keep_nulls).alias("key"),
        F.to_json(F.struct(*fields), keep_nulls).alias("value"),
    )


def with_source_date(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("source_date", utc_date_of_ms("source_ts_ms"))


def kafka_records(
    spark,
    bootstrap_servers: str,
    topic_names: list[str],
    streaming: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Raw capture-topic records read from Kafka, in the shape the decoders take.

    Needs the Spark Kafka connector on the classpath. Values and keys are read
    as text; (topic, partition, offset) identifies a record.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topic_names))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
