"""Small hand-built inputs for tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = dt.datetime(2024, 1, 1)
BASE_MS = 1704067200000  # 2024-01-01 00:00 UTC in epoch milliseconds


def payload(ts=None, visitor="1", event="view", item="10", txn=None, **extra) -> str:
    body = {"timestamp": ts, "visitorid": visitor, "event": event, "itemid": item, "transactionid": txn}
    body.update(extra)
    return json.dumps(body)


def bronze(spark: SparkSession, bodies: list[str], arrivals: list[int] | None = None) -> DataFrame:
    """Bronze event rows from payload texts; arrival i seconds after BASE."""
    arrivals = arrivals or list(range(len(bodies)))
    rows = [(b, "k", str(i), BASE + dt.timedelta(seconds=a)) for i, (b, a) in enumerate(zip(bodies, arrivals))]
    df = spark.createDataFrame(rows, "raw_payload string, partitionKey string, sequenceNumber string, "
                                     "approximateArrivalTimestamp timestamp")
    return df.withColumn("ingestion_time", F.current_timestamp())


def records(spark: SparkSession, bodies: list[str], start_seq: int = 0, shard: str = "s-0",
            arrival_minutes: list[float] | None = None) -> DataFrame:
    """Stream records (envelope schema) from payload texts."""
    arrival_minutes = arrival_minutes or [i / 60 for i in range(len(bodies))]
    rows = [(b.encode(), "k", f"{start_seq + i:012d}", BASE + dt.timedelta(minutes=m), shard)
            for i, (b, m) in enumerate(zip(bodies, arrival_minutes))]
    return spark.createDataFrame(rows, "data binary, partitionKey string, sequenceNumber string, "
                                       "approximateArrivalTimestamp timestamp, shardId string")


def property_lines(spark: SparkSession, rows: list[tuple], file: str = "f1.csv") -> DataFrame:
    """Bronze property lines from (timestamp, itemid, property, value)."""
    df = spark.createDataFrame(rows, "timestamp bigint, itemid int, property string, value string")
    return df.withColumn("source_file", F.lit(file)).withColumn("ingestion_time", F.current_timestamp())


def category_lines(spark: SparkSession, rows: list[tuple], file: str = "c1.csv") -> DataFrame:
    df = spark.createDataFrame(rows, "categoryid int, parentid int")
    return df.withColumn("source_file", F.lit(file)).withColumn("ingestion_time", F.current_timestamp())
