"""Shopper events: parsing, typing, validation, deduplication, and the
data-quality reports of the event feed.

The clean event table is the input of every report.  One function,
``clean_events``, serves batch and streaming input alike: on a stream it
deduplicates within a watermark (bounded state), on a batch it deduplicates
the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.functions.parsing import (
    epoch_ms_to_timestamp,
    only_element,
    payload_elements,
    strict_int,
    wrapped_payload_elements,
)
from clickwell.operators.dedup import dealt_by_key, dedup_by_key
from clickwell.operators.ordered import with_row_number, with_running_max
from clickwell.operators.quality import passes, passes_all
from clickwell.plans import sql_common
from clickwell.settings import DEDUP_DELAY, EVENT_KEY, EVENT_RULES

CLEAN_COLUMNS = ["timestamp", "visitorid", "event", "itemid", "transactionid",
                 "approximateArrivalTimestamp", "ingestion_time", "event_time"]


def typed_events(bronze: DataFrame, keep: tuple[str, ...] = (), fenced: bool = False) -> DataFrame:
    """Parse and type every bronze row (nothing dropped).

    Adds the payload fields with their final types and ``event_time``; with
    ``keep``, also passes the named bronze columns through.  With ``fenced``
    the result keeps a ``_fence`` column; a filter that references it stays
    above the parse (see ``valid_events``).
    """
    # Parse once into a column; later expressions read its fields (Spark
    # keeps the projections apart because the parse is not a cheap expression).
    fence = [F.spark_partition_id().alias("_fence")] if fenced else []
    parsed = bronze.select(*keep, "approximateArrivalTimestamp", "ingestion_time",
                           payload_elements("raw_payload").alias("_e"), *fence)
    kept = [*(["_fence"] if fenced else []), *keep, "approximateArrivalTimestamp", "ingestion_time"]
    return _typed(parsed.select(*kept, only_element("_e").alias("_p")), kept[:-2])


def _typed(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Typed columns from the payload struct ``_p``."""
    return parsed.select(
        *keep,
        F.col("_p.timestamp").alias("timestamp"),
        strict_int(F.col("_p.visitorid")).alias("visitorid"),
        F.col("_p.event").alias("event"),
        strict_int(F.col("_p.itemid")).alias("itemid"),
        strict_int(F.col("_p.transactionid")).alias("transactionid"),
        "approximateArrivalTimestamp",
        "ingestion_time",
        epoch_ms_to_timestamp(F.col("_p.timestamp")).alias("event_time"),
    )


def valid_events(bronze: DataFrame, rules: dict[str, str] = EVENT_RULES,
                 observe_as: str | None = None) -> DataFrame:
    """Typed events that pass every rule (failures per rule are published as
    observed metrics when ``observe_as`` names them).

    The filter also reads ``_fence``, a non-deterministic column of the parse
    projection, so Spark cannot push the rules below the parse; pushed there,
    every rule would parse the JSON text again.
    """
    typed = typed_events(bronze, fenced=True)
    if observe_as:
        typed = typed.observe(observe_as, F.count(F.lit(1)).alias("rows"),
                              *[F.count_if(~passes(sql)).alias(name) for name, sql in rules.items()])
    return typed.where(passes_all(rules) & (F.col("_fence") >= 0)).drop("_fence")


def clean_events(bronze: DataFrame, rules: dict[str, str] = EVENT_RULES,
                 delay: str = DEDUP_DELAY) -> DataFrame:
    """Clean events from bronze event rows (batch or stream).

    The rules run before deduplication, so an invalid record can neither
    advance the watermark nor hide a valid copy.  One row per
    (visitorid, itemid, event, event_time), NULL times equal.  On a stream,
    copies are dropped within ``delay`` of event time and rows at or behind the
    watermark are discarded; on a batch every copy is collapsed and the
    earliest-arriving copy survives.
    """
    valid = valid_events(bronze, rules, observe_as="event_rules")
    if valid.isStreaming:
        return valid.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(list(EVENT_KEY))
    return dedup_by_key(dealt_by_key(valid, EVENT_KEY), EVENT_KEY, prefer=("approximateArrivalTimestamp", "ingestion_time"))


# --- feed quality ---------------------------------------------------------

def _checked(bronze: DataFrame) -> DataFrame:
    """Typed records with ``_object``: whether the body is one JSON object."""
    keep = ["raw_payload", "partitionKey", "sequenceNumber"]
    parsed = bronze.select(*keep, "approximateArrivalTimestamp", "ingestion_time",
                           payload_elements("raw_payload").alias("_e"),
                           F.json_object_keys("raw_payload").isNotNull().alias("_keys"),
                           F.spark_partition_id().alias("_fence"))
    whole = F.coalesce(F.col("_keys") & only_element("_e").isNotNull(), F.lit(False)).alias("_object")
    kept = [*keep, "approximateArrivalTimestamp", "ingestion_time", "_fence"]
    return _typed(parsed.select(*kept, whole, only_element("_e").alias("_p")), [*keep, "_object", "_fence"])


def event_rule_counts(bronze: DataFrame) -> DataFrame:
    """Failures per UTC arrival day and rule: `unparsed`, the two event rules
    and `null_event_time`; every day gets all four rules, zeros included."""
    t = _checked(bronze).withColumn("arrival_date", F.to_date("approximateArrivalTimestamp"))
    wide = t.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col("_object")).alias("unparsed"),
        F.count_if(~passes(EVENT_RULES["valid_visitor_and_item"])).alias("valid_visitor_and_item"),
        F.count_if(~passes(EVENT_RULES["valid_event_type"])).alias("valid_event_type"),
        F.count_if(F.col("timestamp").isNull()).alias("null_event_time"),
    )
    return wide.select(
        "arrival_date",
        F.expr("stack(4, 'unparsed', unparsed, 'valid_visitor_and_item', valid_visitor_and_item, "
               "'valid_event_type', valid_event_type, 'null_event_time', null_event_time) "
               "as (rule, failed_records)"),
        "total_records",
    )


def payload_fields(bronze: DataFrame) -> DataFrame:
    """Fields that event bodies carry on each UTC arrival day, with their JSON types and share of the day's objects.

    Names are not known in advance, so each body is read as a variant and its
    members become rows; they are counted map-side before the shuffle."""
    objects = _checked(bronze).where(F.col("_object") & (F.col("_fence") >= 0)).select(
        F.to_date("approximateArrivalTimestamp").alias("arrival_date"), F.try_parse_json("raw_payload").alias("body"))
    members = objects.lateralJoin(bronze.sparkSession.tvf.variant_explode(F.col("body").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null") \
        .when(kind == "OBJECT", "object").when(kind == "ARRAY", "array").otherwise("number")
    counts = members.groupBy("arrival_date", F.col("key").alias("field"), json_type.alias("json_type")) \
        .agg(F.count(F.lit(1)).alias("records"))
    days = objects.groupBy(F.col("arrival_date").alias("_day")).agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(days, F.col("arrival_date") == F.col("_day")).select(
        "arrival_date", "field", "json_type", "records", (F.col("records") / F.col("_all")).alias("share"))


def rejection_reason() -> F.Column:
    """First failing check of a typed record, NULL when it is accepted."""
    return (F.when(~F.col("_object"), F.lit("unparsed"))
            .when(F.col("visitorid").isNull(), F.lit("missing_visitor"))
            .when(F.col("itemid").isNull(), F.lit("missing_item"))
            .when(~passes(EVENT_RULES["valid_event_type"]), F.lit("bad_event_type")))


def quarantine_events(bronze: DataFrame) -> DataFrame:
    """Every record the event rules reject, with the first reason (works on
    batch and stream input)."""
    t = _checked(bronze).withColumn("reason", rejection_reason())
    # reading ``_fence`` keeps the filter above the parse (see ``valid_events``)
    return t.where(F.col("reason").isNotNull() & (F.col("_fence") >= 0)).select(
        "raw_payload", "partitionKey", "sequenceNumber", "approximateArrivalTimestamp", "reason")


#: Letters that a repaired event name may differ in: case, and underscores.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ_", "abcdefghijklmnopqrstuvwxyz"


def repaired_events(quarantined: DataFrame) -> DataFrame:
    """Clean-event rows from rejected records whose fault has one obvious correction.

    A body that is an array of exactly one object counts as that object; an id
    may end in a point and zeros (``12.0`` is 12); event names may differ in
    case and underscores.  Everything else is typed as in ``clean_events``, and
    a record counts when it then passes the event rules.  One row per event,
    the earliest-arriving copy; ``ingestion_time`` is the time of the repair.
    """
    parsed = quarantined.select(
        "approximateArrivalTimestamp", F.current_timestamp().alias("ingestion_time"),
        payload_elements("raw_payload").alias("_e"), wrapped_payload_elements("raw_payload").alias("_w"),
        F.json_object_keys("raw_payload").isNotNull().alias("_keys"), F.spark_partition_id().alias("_fence"))
    payload = F.when(F.col("_keys"), only_element("_e")).otherwise(only_element(only_element("_w")))
    parsed = parsed.select("approximateArrivalTimestamp", "ingestion_time", "_fence", payload.alias("_p"))

    def whole(name: str) -> F.Column:
        return F.regexp_replace(f"_p.{name}", r"^(\s*[+-]?[0-9]+)\.0+(\s*)$", "$1$2").alias(name)

    ids = [whole(name) for name in ("visitorid", "itemid", "transactionid")]
    fields = F.struct("_p.timestamp", F.translate("_p.event", _UPPER, _LOWER).alias("event"), *ids)
    typed = _typed(parsed.select("approximateArrivalTimestamp", "ingestion_time", "_fence", fields.alias("_p")), ["_fence"])
    valid = typed.where(passes_all(EVENT_RULES) & (F.col("_fence") >= 0)).drop("_fence")
    return dedup_by_key(valid, EVENT_KEY, prefer=("approximateArrivalTimestamp",))


def not_among(rows: DataFrame, clean: DataFrame) -> DataFrame:
    """``rows`` whose event key ``clean`` does not hold, NULL times equal."""
    known = clean.select(*[F.col(c).alias(f"_{c}") for c in EVENT_KEY])
    same = [F.col(c) == F.col(f"_{c}") for c in EVENT_KEY if c != "event_time"]
    return rows.join(known, [*same, F.col("event_time").eqNullSafe(F.col("_event_time"))], "left_anti")


def late_events(bronze: DataFrame, delay_minutes: int = 10, partitions: int | None = None) -> DataFrame:
    """Valid events at or behind the watermark implied by arrival order.

    The watermark of a record is the greatest event time among valid records
    that arrived strictly earlier, minus the delay.  That is a running maximum
    over the whole feed in arrival order, computed as a range-partitioned scan
    so no single task sees the whole feed.
    """
    # range partitioning reads its input twice; parse the bodies only once
    valid = valid_events(bronze).where(F.col("event_time").isNotNull()).select(
        "visitorid", "itemid", "event", "event_time", "approximateArrivalTimestamp").checkpoint()
    scanned = with_running_max(valid, [], "approximateArrivalTimestamp", "event_time", "_seen",
                               strictly_before=True, partitions=partitions)
    wm = F.col("_seen") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    out = scanned.withColumn("watermark", wm).where(F.col("event_time") <= F.col("watermark"))
    return out.select(
        "visitorid", "itemid", "event", "event_time", "approximateArrivalTimestamp", "watermark",
        F.floor((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1000)
        .cast("long").alias("lateness_ms"),
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Repeated delivery per shard and UTC arrival day.

    ``redelivered``: rows beyond the first per (shardId, sequenceNumber).
    ``retried``: distinct records whose exact body already arrived earlier in
    another distinct record (any shard; ties in arrival broken by sequence
    number).  ``distinct_bodies``: bodies first seen that day in that shard.
    Record and body firsts come from grouped minima, not sorts, so a hot body
    or shard costs one partial aggregate.
    """
    r = records.withColumn("arrival_date", F.to_date("approximateArrivalTimestamp"))
    base = r.groupBy("shardId", "arrival_date").agg(F.count(F.lit(1)).alias("records"))
    # one row per distinct record (its earliest copy)
    distinct = records.groupBy("shardId", "sequenceNumber").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct("approximateArrivalTimestamp", "data")).alias("_first"))
    distinct = distinct.select(
        "shardId", "sequenceNumber", "_copies",
        F.col("_first.approximateArrivalTimestamp").alias("arrival"),
        F.col("_first.data").alias("data"))
    redelivered = r.groupBy("shardId", "sequenceNumber", "arrival_date").agg(F.count(F.lit(1)).alias("_n")) \
        .join(distinct.select("shardId", "sequenceNumber",
                              F.to_date("arrival").alias("_first_date")), ["shardId", "sequenceNumber"]) \
        .groupBy("shardId", "arrival_date").agg(
            F.sum(F.when(F.col("arrival_date") == F.col("_first_date"), F.col("_n") - 1)
                  .otherwise(F.col("_n"))).alias("redelivered"))
    # first distinct record per body, by (arrival, sequenceNumber); a digest stands for the body
    distinct = distinct.withColumn("data", F.sha2("data", 256))
    first_of_body = distinct.groupBy("data").agg(
        F.min(F.struct("arrival", "sequenceNumber", "shardId")).alias("_b"))
    tagged = distinct.join(first_of_body, "data").withColumn(
        "_is_first", (F.col("_b.arrival") == F.col("arrival"))
        & (F.col("_b.sequenceNumber") == F.col("sequenceNumber")) & (F.col("_b.shardId") == F.col("shardId")))
    per_day = tagged.withColumn("arrival_date", F.to_date("arrival")).groupBy("shardId", "arrival_date").agg(
        F.count_if(~F.col("_is_first")).alias("retried"),
        F.count_if(F.col("_is_first")).alias("distinct_bodies"))
    out = base.join(redelivered, ["shardId", "arrival_date"], "left") \
        .join(per_day, ["shardId", "arrival_date"], "left")
    return out.select(
        "shardId", "arrival_date", "records",
        F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"),
        F.coalesce("retried", F.lit(0)).cast("long").alias("retried"),
        F.coalesce("distinct_bodies", F.lit(0)).cast("long").alias("distinct_bodies"))


def arrival_lag(clean: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact delivery-delay percentiles per UTC event hour (nearest rank: the
    smallest lag with at least p% of the hour's lags at or below it).

    Lags are numbered within each hour by a balanced ordered scan, so a busy
    hour is spread over many tasks instead of being buffered in one; the
    percentiles are then the lags at ranks ceil(p * n / 100).
    """
    lags = clean.where(F.col("event_time").isNotNull()).select(
        F.date_trunc("hour", "event_time").alias("event_hour"),
        F.floor((F.unix_micros("approximateArrivalTimestamp") - F.unix_micros("event_time")) / 1000)
        .cast("long").alias("lag_ms"))
    ranked = with_row_number(lags, ["event_hour"], ["lag_ms"], "_rk", partitions=partitions)
    totals = lags.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > 600000).alias("_late"))

    def at(pct: int) -> F.Column:
        rank = F.floor((F.col("events") * pct + 99) / 100)
        return F.max(F.when(F.col("_rk") == rank, F.col("lag_ms"))).alias(f"p{pct}_lag_ms")

    picked = ranked.select("event_hour", "lag_ms", "_rk").join(totals.select("event_hour", "events"), "event_hour") \
        .groupBy("event_hour").agg(at(50), at(95), at(99))
    return totals.join(picked, "event_hour").select(
        "event_hour", "events", "p50_lag_ms", "p95_lag_ms", "p99_lag_ms", "max_lag_ms",
        (F.col("_late") / F.col("events")).cast("double").alias("late_share"))


def shard_load(records: DataFrame) -> DataFrame:
    """Records, bytes, distinct keys and the hottest key's records per shard and
    UTC arrival hour.  Key counts are combined map-side first, so a hot key is
    one row per partition before the shuffle."""
    r = records.select("shardId", F.date_trunc("hour", "approximateArrivalTimestamp").alias("arrival_hour"),
                       "partitionKey", F.octet_length("data").alias("_bytes"))
    per_key = r.groupBy("shardId", "arrival_hour", "partitionKey").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_b"))
    return per_key.groupBy("shardId", "arrival_hour").agg(
        F.sum("_n").cast("long").alias("records"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("bytes"),
        F.count("partitionKey").alias("keys"),
        F.max("_n").cast("long").alias("top_key_records"))


# --- reference SQL (DuckDB) over the raw tables ------------------------------------

CLEAN_EVENTS_SQL = sql_common.CLEAN_EVENTS_SQL

EVENT_RULE_COUNTS_SQL = f"""
SELECT arrival_date, rule, failed_records, total_records FROM (
  SELECT CAST(approximateArrivalTimestamp AS DATE) AS arrival_date,
         count(*) AS total_records,
         count(*) FILTER (WHERE j IS NULL) AS unparsed,
         count(*) FILTER (WHERE visitorid IS NULL OR itemid IS NULL) AS valid_visitor_and_item,
         count(*) FILTER (WHERE event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction'))
           AS valid_event_type,
         count(*) FILTER (WHERE timestamp IS NULL) AS null_event_time
  FROM ({sql_common.TYPED_EVENTS_SQL}) GROUP BY 1)
UNPIVOT (failed_records FOR rule IN (unparsed, valid_visitor_and_item, valid_event_type, null_event_time))
"""

QUARANTINE_EVENTS_SQL = f"""
SELECT raw_payload, partitionKey, sequenceNumber, approximateArrivalTimestamp,
       CASE WHEN j IS NULL THEN 'unparsed' WHEN visitorid IS NULL THEN 'missing_visitor'
            WHEN itemid IS NULL THEN 'missing_item' ELSE 'bad_event_type' END AS reason
FROM ({sql_common.TYPED_EVENTS_SQL})
WHERE j IS NULL OR visitorid IS NULL OR itemid IS NULL OR event IS NULL
   OR event NOT IN ('view', 'addtocart', 'transaction')
"""

PAYLOAD_FIELDS_SQL = f"""
WITH o AS (SELECT CAST(approximateArrivalTimestamp AS DATE) AS arrival_date, j FROM ({sql_common.TYPED_EVENTS_SQL})
           WHERE j IS NOT NULL),
n AS (SELECT arrival_date, count(*) AS total FROM o GROUP BY 1),
m AS (SELECT arrival_date, field, json_type(j, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS t
      FROM (SELECT arrival_date, j, unnest(json_keys(j)) AS field FROM o))
SELECT arrival_date, field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS records, CAST(count(*) AS DOUBLE) / max(total) AS share
FROM m JOIN n USING (arrival_date) GROUP BY 1, 2, 3
"""

LATE_EVENTS_SQL = f"""
SELECT visitorid, itemid, event, event_time, approximateArrivalTimestamp, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) // 1000 AS lateness_ms
FROM (
  SELECT *, seen - INTERVAL 10 MINUTE AS watermark FROM (
    SELECT *, max(event_time) OVER (ORDER BY epoch_us(approximateArrivalTimestamp)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM ({sql_common.TYPED_EVENTS_SQL})
    WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND event IN ('view', 'addtocart', 'transaction')
      AND event_time IS NOT NULL))
WHERE event_time <= watermark
"""

DUPLICATE_RECORDS_SQL = """
WITH r AS (SELECT shardId, sequenceNumber, data, timezone('UTC', approximateArrivalTimestamp) AS arrival
           FROM event_records),
recs AS (SELECT shardId, sequenceNumber, min(arrival) AS arrival, min(data) AS data, count(*) AS copies
         FROM r GROUP BY shardId, sequenceNumber),
ranked AS (SELECT *, row_number() OVER (PARTITION BY data ORDER BY arrival, sequenceNumber, shardId) AS k
           FROM recs),
base AS (SELECT shardId, CAST(arrival AS DATE) AS arrival_date, count(*) AS records,
                count(*) - count(DISTINCT sequenceNumber) AS redelivered FROM r GROUP BY ALL),
firsts AS (SELECT shardId, CAST(arrival AS DATE) AS arrival_date,
                  count(*) FILTER (WHERE k > 1) AS retried, count(*) FILTER (WHERE k = 1) AS distinct_bodies
           FROM ranked GROUP BY ALL)
SELECT b.shardId, b.arrival_date, b.records, CAST(b.redelivered AS BIGINT) AS redelivered,
       CAST(coalesce(f.retried, 0) AS BIGINT) AS retried, CAST(coalesce(f.distinct_bodies, 0) AS BIGINT)
         AS distinct_bodies
FROM base b LEFT JOIN firsts f ON b.shardId = f.shardId AND b.arrival_date = f.arrival_date
"""

ARRIVAL_LAG_SQL = f"""
WITH lags AS (
  SELECT date_trunc('hour', event_time) AS event_hour,
         (epoch_us(approximateArrivalTimestamp) - epoch_us(event_time)) // 1000 AS lag_ms
  FROM ({sql_common.CLEAN_EVENTS_SQL}) WHERE event_time IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_hour ORDER BY lag_ms) AS rk,
                  count(*) OVER (PARTITION BY event_hour) AS n FROM lags)
SELECT event_hour, max(n) AS events,
       min(lag_ms) FILTER (WHERE rk * 100 >= n * 50) AS p50_lag_ms,
       min(lag_ms) FILTER (WHERE rk * 100 >= n * 95) AS p95_lag_ms,
       min(lag_ms) FILTER (WHERE rk * 100 >= n * 99) AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms,
       CAST(count(*) FILTER (WHERE lag_ms > 600000) AS DOUBLE) / count(*) AS late_share
FROM ranked GROUP BY event_hour
"""

SHARD_LOAD_SQL = """
SELECT shardId, arrival_hour, CAST(sum(n) AS BIGINT) AS records, CAST(coalesce(sum(b), 0) AS BIGINT) AS bytes,
       count(partitionKey) AS keys, max(n) AS top_key_records
FROM (SELECT shardId, date_trunc('hour', timezone('UTC', approximateArrivalTimestamp)) AS arrival_hour,
             partitionKey, count(*) AS n, sum(octet_length(data)) AS b
      FROM event_records GROUP BY ALL)
GROUP BY shardId, arrival_hour
"""

STREAM_SHARD_LOAD_SQL = f"""
SELECT shardId, arrival_hour, records, bytes FROM ({SHARD_LOAD_SQL})
WHERE arrival_hour + INTERVAL 1 HOUR
      <= (SELECT timezone('UTC', max(approximateArrivalTimestamp)) - INTERVAL 10 MINUTE FROM event_records)
"""

INGEST_EVENTS_SQL = """
SELECT decode(data) AS raw_payload, partitionKey, sequenceNumber,
       timezone('UTC', approximateArrivalTimestamp) AS approximateArrivalTimestamp,
       CAST(NULL AS TIMESTAMP) AS ingestion_time
FROM event_records
"""
