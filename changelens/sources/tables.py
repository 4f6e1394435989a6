"""Typed readers for the shop tables stored as Parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelens import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The declared schema is handed to the Parquet reader, so Catalyst prunes
    columns and pushes filters into the scan, and the column order and types
    never depend on the files.
    """
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def order_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_log")


def customer_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_log")


def product_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_log")


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def stored_versions_schema(spark: SparkSession, folder: str) -> StructType:
    """All columns that any Parquet file of a folder has, whichever version of the table wrote it.

    A column must keep its type. Give this schema to a batch reader, or to a
    stream that starts again after columns were added: files from before read
    as null in them.
    """
    return spark.read.option("mergeSchema", True).parquet(folder).schema
