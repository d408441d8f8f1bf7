"""Shared pieces of the reference SQL (DuckDB dialect) that state what the
jobs return.  Each job module keeps its own query beside its code; these are
the common steps, written over the raw tables ``event_records``,
``property_changes`` and ``category_edges``.
"""

from __future__ import annotations


def strict_int_sql(text: str) -> str:
    """SQL for the strict 32-bit integer reading of a text value."""
    return (f"(CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(regexp_extract({text}, '[+-]?[0-9]+') AS INTEGER) END)")


def percent_sql(num: str, den: str, zero: str = "0.0") -> str:
    """SQL for num / den * 100 rounded half up to two decimals, exactly."""
    return (f"(CASE WHEN {den} > 0 THEN CAST((({num}) * 20000 + ({den})) // (2 * ({den})) AS DOUBLE) / 100.0 "
            f"ELSE {zero} END)")


# Every record, parsed and typed; j is NULL when the body is not one JSON object.
TYPED_EVENTS_SQL = f"""
SELECT raw_payload, partitionKey, sequenceNumber, approximateArrivalTimestamp, j,
       ts AS timestamp,
       {strict_int_sql("json_extract_string(j, '$.visitorid')")} AS visitorid,
       json_extract_string(j, '$.event') AS event,
       {strict_int_sql("json_extract_string(j, '$.itemid')")} AS itemid,
       {strict_int_sql("json_extract_string(j, '$.transactionid')")} AS transactionid,
       make_timestamp(ts * 1000) AS event_time
FROM (
  SELECT *, CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ts
  FROM (
    SELECT decode(data) AS raw_payload, partitionKey, sequenceNumber,
           timezone('UTC', approximateArrivalTimestamp) AS approximateArrivalTimestamp,
           CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT'
                THEN decode(data) END AS j
    FROM event_records))
"""

# Clean events: the two rules, then one row per key (earliest arrival survives).
CLEAN_EVENTS_SQL = f"""
SELECT timestamp, visitorid, event, itemid, transactionid, approximateArrivalTimestamp,
       CAST(NULL AS TIMESTAMP) AS ingestion_time, event_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY visitorid, itemid, event, event_time
                               ORDER BY approximateArrivalTimestamp, timestamp NULLS FIRST,
                                        transactionid NULLS FIRST) AS rn
  FROM ({TYPED_EVENTS_SQL})
  WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND event IN ('view', 'addtocart', 'transaction'))
WHERE rn = 1
"""

# Latest valid change per (itemid, property).
CURRENT_PROPERTIES_SQL = """
SELECT timestamp, itemid, property, value
FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid, property
                               ORDER BY timestamp DESC, value DESC NULLS LAST) AS rn
  FROM property_changes
  WHERE itemid IS NOT NULL AND property IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1
"""

# Clean category pairs (all lines loaded together: least file name survives).
CLEAN_CATEGORIES_SQL = """
SELECT categoryid, parentid, min(file_name) AS source_file, CAST(NULL AS TIMESTAMP) AS ingestion_time
FROM category_edges WHERE categoryid IS NOT NULL
GROUP BY categoryid, parentid
"""

# Each item's current categoryid property, parsed.
ITEM_CATEGORIES_SQL = f"""
SELECT itemid, {strict_int_sql("value")} AS categoryid, value AS raw_value
FROM ({CURRENT_PROPERTIES_SQL}) WHERE property = 'categoryid'
"""

# Property history versions.
PROPERTY_HISTORY_SQL = """
SELECT itemid, property, value,
       make_timestamp(timestamp * 1000) AS valid_from,
       make_timestamp(lead(timestamp) OVER (PARTITION BY itemid, property ORDER BY timestamp) * 1000) AS valid_to,
       lead(timestamp) OVER (PARTITION BY itemid, property ORDER BY timestamp) IS NULL AS is_current
FROM (
  SELECT itemid, property, timestamp, max(value) AS value FROM property_changes
  WHERE itemid IS NOT NULL AND property IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY itemid, property, timestamp)
"""

# Category ancestry by bounded breadth-first search.
CATEGORY_ANCESTRY_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT categoryid, parentid FROM category_edges
  WHERE categoryid IS NOT NULL AND parentid IS NOT NULL),
walk(categoryid, ancestorid, distance) AS (
  SELECT categoryid, parentid, 1 FROM edges
  UNION
  SELECT w.categoryid, e.parentid, w.distance + 1 FROM walk w JOIN edges e ON w.ancestorid = e.categoryid
  WHERE w.distance < (SELECT count(*) FROM edges))
SELECT categoryid, ancestorid, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY categoryid, ancestorid
"""
