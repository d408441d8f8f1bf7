"""Batch readers of the raw inputs, shaped as the bronze tables.

``tables_dir`` holds one Parquet dataset per input, ``<name>.parquet``:
``event_records`` (stream records with their envelope), ``property_changes``
(lines of the item-property CSV files, with ``file_name``) and
``category_edges`` (lines of the category tree CSV files, with
``file_name``).  Reading them as bronze rows lets every batch job run over
all delivered data at once, with Parquet column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.parsing import decode_payload


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def event_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream records: data, partitionKey, sequenceNumber,
    approximateArrivalTimestamp, shardId."""
    return read_table(spark, tables_dir, "event_records")


def bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records as bronze event rows (payload decoded to text)."""
    return to_bronze_events(event_records(spark, tables_dir))


def to_bronze_events(records: DataFrame) -> DataFrame:
    """Envelope projection of stream records: the body as text, the producer's
    key, the record position and arrival time, and the load time."""
    return records.select(
        decode_payload("data").alias("raw_payload"),
        "partitionKey",
        "sequenceNumber",
        "approximateArrivalTimestamp",
        F.current_timestamp().alias("ingestion_time"),
    )


def bronze_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property change lines as bronze rows: timestamp, itemid, property,
    value, source_file, ingestion_time."""
    df = read_table(spark, tables_dir, "property_changes")
    return df.select(
        F.col("timestamp").cast("long").alias("timestamp"),
        F.col("itemid").cast("int").alias("itemid"),
        "property",
        "value",
        F.col("file_name").alias("source_file"),
        F.current_timestamp().alias("ingestion_time"),
    )


def bronze_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category tree lines as bronze rows: categoryid, parentid, source_file,
    ingestion_time."""
    df = read_table(spark, tables_dir, "category_edges")
    return df.select(
        F.col("categoryid").cast("int").alias("categoryid"),
        F.col("parentid").cast("int").alias("parentid"),
        F.col("file_name").alias("source_file"),
        F.current_timestamp().alias("ingestion_time"),
    )
