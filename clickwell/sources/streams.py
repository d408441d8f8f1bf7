"""Streaming sources: delivered CSV files and the event record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.sources import fs

# Fixed schemas of the delivered CSV files; columns bind by position.
PROPERTY_CSV_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("property", T.StringType()),
    T.StructField("value", T.StringType()),
])
CATEGORY_CSV_SCHEMA = T.StructType([
    T.StructField("categoryid", T.IntegerType()),
    T.StructField("parentid", T.IntegerType()),
])

# Envelope of a stream record.
RECORD_SCHEMA = T.StructType([
    T.StructField("data", T.BinaryType()),
    T.StructField("partitionKey", T.StringType()),
    T.StructField("sequenceNumber", T.StringType()),
    T.StructField("approximateArrivalTimestamp", T.TimestampType()),
    T.StructField("shardId", T.StringType()),
])


# Stand-in the CSV reader gives a quoted empty field, told apart from NULL
# (an unquoted empty field) and turned back into the empty string.
_EMPTY_MARK = "\u001f"


def csv_files(spark: SparkSession, landing: str, schema: T.StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files of a landing folder as a stream, each file once.

    Headed RFC 4180 CSV (quoted fields may hold commas, doubled quotes and
    line breaks; an unquoted empty field is NULL, a quoted one the empty
    string).  Adds ``source_file`` (the
    file's base name) and ``ingestion_time``.  Which files were read is kept in
    the query's checkpoint, so restarts never load a file twice.
    """
    reader = (spark.readStream.schema(schema)
              .option("header", "true").option("multiLine", "true")
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
              .option("nullValue", "").option("emptyValue", _EMPTY_MARK))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(landing)
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return df.select(*cols, F.col("_metadata.file_name").alias("source_file"),
                     F.current_timestamp().alias("ingestion_time"))


def record_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Stream records with the envelope schema.

    Any streaming source with the envelope columns fits; here a folder of
    record files (or one file) in ``fmt``, read in file arrival order.
    """
    reader = spark.readStream.format(fmt).schema(RECORD_SCHEMA).options(**(options or {}))
    if fs.is_dir(spark, path):
        return reader.load(path)
    parent, name = fs.parent_and_name(path)
    return reader.option("pathGlobFilter", name).load(parent)


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """New rows of an append table written by a streaming file sink.

    The folder is created if missing, so a downstream job can start before its
    upstream job has written anything.
    """
    fs.mkdirs(spark, path)
    return spark.readStream.schema(schema).parquet(path)
