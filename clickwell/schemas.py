"""Schemas of the stored tables, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE_EVENT_SCHEMA = T.StructType([
    T.StructField("raw_payload", T.StringType()),
    T.StructField("partitionKey", T.StringType()),
    T.StructField("sequenceNumber", T.StringType()),
    T.StructField("approximateArrivalTimestamp", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

CLEAN_EVENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("visitorid", T.IntegerType()),
    T.StructField("event", T.StringType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("transactionid", T.IntegerType()),
    T.StructField("approximateArrivalTimestamp", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("raw_payload", T.StringType()),
    T.StructField("partitionKey", T.StringType()),
    T.StructField("sequenceNumber", T.StringType()),
    T.StructField("approximateArrivalTimestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

BRONZE_PROPERTY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("property", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

BRONZE_CATEGORY_SCHEMA = T.StructType([
    T.StructField("categoryid", T.IntegerType()),
    T.StructField("parentid", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

CURRENT_PROPERTY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("property", T.StringType()),
    T.StructField("value", T.StringType()),
])

ITEM_PERFORMANCE_SCHEMA = T.StructType([
    T.StructField("window", T.StructType([
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
    ])),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("realtime_interactions", T.LongType()),
    T.StructField("realtime_purchases", T.LongType()),
])

SLIDING_TRAFFIC_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("purchases", T.LongType()),
])

RATE_ALERT_SCHEMA = T.StructType([
    T.StructField("visitorid", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("items", T.LongType()),
])

STREAM_SESSION_SCHEMA = T.StructType([
    T.StructField("visitorid", T.IntegerType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("carts", T.LongType()),
    T.StructField("purchases", T.LongType()),
])

ENRICHED_EVENT_SCHEMA = T.StructType([
    T.StructField("visitorid", T.IntegerType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("event", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("transactionid", T.IntegerType()),
    T.StructField("categoryid", T.IntegerType()),
    T.StructField("parentid", T.IntegerType()),
])

CART_PAIR_SCHEMA = T.StructType([
    T.StructField("visitorid", T.IntegerType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("cart_time", T.TimestampType()),
    T.StructField("purchase_time", T.TimestampType()),
    T.StructField("transactionid", T.IntegerType()),
])

TOP_ITEMS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("realtime_interactions", T.LongType()),
    T.StructField("realtime_purchases", T.LongType()),
])
