"""The batch catalog: category tree, current item properties, the product
dimension, property history and the catalog's quality reports.

Inputs are bronze-shaped rows (see ``clickwell.sources.raw``): property lines
``timestamp, itemid, property, value, source_file, ingestion_time`` and
category lines ``categoryid, parentid, source_file, ingestion_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.parsing import epoch_ms_to_timestamp, strict_int
from clickwell.operators.dedup import dedup_by_key, latest_per_key
from clickwell.operators.graph import ancestor_pairs
from clickwell.operators.quality import expect_all, passes_all, rule_failures
from clickwell.plans import sql_common
from clickwell.settings import CATEGORY_RULES, PROPERTY_RULES

PROPERTY_COLUMNS = ["timestamp", "itemid", "property", "value"]


def clean_categories(bronze_categories: DataFrame) -> DataFrame:
    """One row per (categoryid, parentid); lines without a category dropped.

    A NULL parent marks a top-level category and stays; a category with two
    parents keeps both rows; loops are kept as given.  The lineage of a pair
    is that of its earliest-loaded line (least load time, then file name).
    """
    valid = expect_all(bronze_categories, CATEGORY_RULES, observe_as="category_rules")
    return dedup_by_key(valid.select("categoryid", "parentid", "source_file", "ingestion_time"),
                        ["categoryid", "parentid"], prefer=["ingestion_time", "source_file"])


def current_properties(bronze_properties: DataFrame, observe_as: str | None = None) -> DataFrame:
    """Latest valid change per (itemid, property): a type-1 dimension.

    The greatest timestamp wins whatever the arrival order; among equal
    timestamps the greatest value wins (code-point order, a value beats NULL);
    a strictly newer NULL value replaces an older value.

    ``observe_as`` publishes per-rule failure counts as observed metrics; it
    is off by default because Spark never pushes a filter through an
    observation, and readers that want one property (``product_dimension``)
    rely on that filter reaching the scan.
    """
    valid = expect_all(bronze_properties, PROPERTY_RULES, observe_as=observe_as).select(*PROPERTY_COLUMNS)
    return latest_per_key(valid, ["itemid", "property"], ["timestamp", "value"])


def item_categories(current: DataFrame) -> DataFrame:
    """Each item's current ``categoryid`` property: itemid, categoryid (the
    value as a strict 32-bit integer, NULL when unusable) and raw_value."""
    return current.where(F.col("property") == "categoryid").select(
        "itemid", strict_int("value").alias("categoryid"), F.col("value").alias("raw_value"))


def product_dimension(current: DataFrame, categories: DataFrame) -> DataFrame:
    """Items with their current category and that category's parent.

    One row per parent of the category; an unknown or unusable category gives
    one row with NULL parent and lineage.  Items without a ``categoryid``
    property are absent.  The category side is small and its size is measured
    at run time, so adaptive execution broadcasts it when it fits.
    """
    items = item_categories(current).select("categoryid", "itemid")
    return items.join(categories.select("categoryid", "parentid", "source_file", "ingestion_time"),
                      "categoryid", "left")


#: A coded number: `n`, an optional minus sign, digits, and optionally a point with more digits.
_CODED_NUMBER = r"\An-?[0-9]+(\.[0-9]+)?\z"


def item_profiles(current: DataFrame) -> DataFrame:
    """One wide row per item with current properties.

    ``categoryid`` and ``available`` get columns of their own (NULL when absent
    or unusable); coded numbers go into the map ``numbers`` and all other
    values into ``texts``, both keyed by property name.  Emptied values are
    left out.  One aggregation builds the row; an item's properties are few.
    """
    name, value = F.col("property"), F.col("value")
    coded = ~name.isin("categoryid", "available") & value.isNotNull()
    number = value.rlike(_CODED_NUMBER)

    def entries(condition: F.Column, content: F.Column) -> F.Column:
        return F.map_from_entries(F.collect_list(F.when(coded & condition, F.struct(name, content))))

    available = F.max(F.when(name == "available", value))
    return current.groupBy("itemid").agg(
        F.max(F.when(name == "categoryid", strict_int("value"))).alias("categoryid"),
        F.when(available == "1", True).when(available == "0", False).alias("available"),
        entries(number, F.when(number, F.substr(value, F.lit(2)).try_cast("double"))).alias("numbers"),
        entries(~number, value).alias("texts"))


def property_rule_counts(bronze_properties: DataFrame, bronze_categories: DataFrame) -> DataFrame:
    """Lines failing each named rule, per input table, zeros included."""
    props = rule_failures(bronze_properties, PROPERTY_RULES).withColumn("table_name", F.lit("property_changes"))
    cats = rule_failures(bronze_categories, CATEGORY_RULES).withColumn("table_name", F.lit("category_edges"))
    return props.unionByName(cats).select(
        "table_name", "rule", F.col("failed_rows").cast("long"), F.col("total_rows").cast("long"))


def property_history(bronze_properties: DataFrame) -> DataFrame:
    """Validity intervals of every property value.

    Distinct timestamps of a key are its versions (the greatest value wins a
    timestamp); each version is valid until the next one.  The window per
    (itemid, property) holds one key's change history, which is small.
    """
    valid = expect_all(bronze_properties, PROPERTY_RULES)
    versions = valid.groupBy("itemid", "property", "timestamp").agg(F.max("value").alias("value"))
    w = Window.partitionBy("itemid", "property").orderBy("timestamp")
    nxt = F.lead("timestamp").over(w)
    return versions.select(
        "itemid", "property", "value",
        epoch_ms_to_timestamp("timestamp").alias("valid_from"),
        epoch_ms_to_timestamp(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def category_value_issues(current: DataFrame, categories: DataFrame) -> DataFrame:
    """Items whose current category value is unparsable or names a category
    missing from the clean tree."""
    items = item_categories(current)
    known = categories.select("categoryid").where(F.col("categoryid").isNotNull()).distinct()
    unparsable = items.where(F.col("categoryid").isNull()) \
        .select("itemid", "raw_value", F.lit("unparsable").alias("issue"))
    unknown = items.where(F.col("categoryid").isNotNull()).join(known, "categoryid", "left_anti") \
        .select("itemid", "raw_value", F.lit("unknown_category").alias("issue"))
    return unparsable.unionByName(unknown)


def category_edges_of(categories: DataFrame) -> DataFrame:
    """Distinct child-to-parent edges of the clean tree."""
    return categories.where(F.col("parentid").isNotNull()).select("categoryid", "parentid").distinct()


def category_ancestry(categories: DataFrame) -> DataFrame:
    """Every (category, ancestor) pair with its shortest distance in edges."""
    return ancestor_pairs(category_edges_of(categories))


def category_depth(categories: DataFrame, ancestry: DataFrame | None = None) -> DataFrame:
    """Depth below the nearest top-level category, that category, and whether
    the category lies on a loop.  Depth and root are NULL when no top-level
    category is reachable."""
    ancestry = ancestry if ancestry is not None else category_ancestry(categories)
    cats = categories.where(F.col("categoryid").isNotNull())
    ids = cats.select("categoryid").distinct()
    tops = cats.where(F.col("parentid").isNull()).select(F.col("categoryid").alias("ancestorid")).distinct()
    reach = ancestry.join(tops, "ancestorid") \
        .groupBy("categoryid").agg(F.min(F.struct("distance", "ancestorid")).alias("_best"))
    own_top = tops.select(F.col("ancestorid").alias("categoryid"), F.lit(True).alias("_top"))
    loops = ancestry.where(F.col("categoryid") == F.col("ancestorid")).select("categoryid", F.lit(True).alias("_loop"))
    out = ids.join(own_top, "categoryid", "left").join(reach, "categoryid", "left").join(loops, "categoryid", "left")
    top = F.coalesce(F.col("_top"), F.lit(False))
    return out.select(
        "categoryid",
        F.when(top, F.lit(0)).otherwise(F.col("_best.distance")).cast("int").alias("depth"),
        F.when(top, F.col("categoryid")).otherwise(F.col("_best.ancestorid")).cast("int").alias("root_id"),
        F.coalesce(F.col("_loop"), F.lit(False)).alias("in_loop"),
    )


def category_sizes(current: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Items placed directly in each category and in it or any descendant."""
    items = item_categories(current).where(F.col("categoryid").isNotNull()).select("itemid", "categoryid")
    direct = items.groupBy("categoryid").agg(F.count(F.lit(1)).alias("direct_items"))
    up = items.join(ancestry.select("categoryid", "ancestorid"), "categoryid") \
        .select("itemid", F.col("ancestorid").alias("categoryid"))
    total = items.unionByName(up).distinct().groupBy("categoryid").agg(F.count(F.lit(1)).alias("total_items"))
    return total.join(direct, "categoryid", "left").select(
        "categoryid", F.coalesce("direct_items", F.lit(0)).cast("long").alias("direct_items"),
        F.col("total_items").cast("long"))


def property_change_counts(bronze_properties: DataFrame) -> DataFrame:
    """Distinct valid change lines, items and emptied values per property and
    UTC day of the change."""
    lines = expect_all(bronze_properties, PROPERTY_RULES).select(*PROPERTY_COLUMNS).distinct()
    return lines.groupBy("property", F.to_date(epoch_ms_to_timestamp("timestamp")).alias("change_date")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("itemid").alias("items"),
        F.count_if(F.col("value").isNull()).alias("emptied"))


def _file_summary(lines: DataFrame, columns: list[str], rules: dict[str, str], table: str,
                  time_col: str | None) -> DataFrame:
    grouped = lines.groupBy("source_file", *columns).agg(F.count(F.lit(1)).alias("_n"))
    bad = ~passes_all(rules)
    aggs = [F.sum("_n").alias("lines"),
            F.sum(F.when(bad, F.col("_n")).otherwise(0)).alias("invalid"),
            F.sum(F.col("_n") - 1).alias("repeated")]
    if time_col:
        aggs += [epoch_ms_to_timestamp(F.min(time_col)).alias("min_time"),
                 epoch_ms_to_timestamp(F.max(time_col)).alias("max_time")]
    else:
        aggs += [F.lit(None).cast("timestamp").alias("min_time"), F.lit(None).cast("timestamp").alias("max_time")]
    out = grouped.groupBy("source_file").agg(*aggs)
    return out.select(F.lit(table).alias("table_name"), F.col("source_file").alias("file_name"),
                      F.col("lines").cast("long"), F.col("invalid").cast("long"),
                      F.col("repeated").cast("long"), "min_time", "max_time")


def catalog_file_summary(bronze_properties: DataFrame, bronze_categories: DataFrame) -> DataFrame:
    """Per delivered catalog file: lines, invalid lines, repeated lines and the
    time range of its changes."""
    props = _file_summary(bronze_properties, PROPERTY_COLUMNS, PROPERTY_RULES, "property_changes", "timestamp")
    cats = _file_summary(bronze_categories, ["categoryid", "parentid"], CATEGORY_RULES, "category_edges", None)
    return props.unionByName(cats)


# --- reference SQL (DuckDB) over the raw tables ------------------------------------

CLEAN_CATEGORIES_SQL = sql_common.CLEAN_CATEGORIES_SQL
CURRENT_PROPERTIES_SQL = sql_common.CURRENT_PROPERTIES_SQL
PROPERTY_HISTORY_SQL = sql_common.PROPERTY_HISTORY_SQL
CATEGORY_ANCESTRY_SQL = sql_common.CATEGORY_ANCESTRY_SQL

PRODUCT_DIMENSION_SQL = f"""
SELECT i.categoryid, i.itemid, c.parentid, c.source_file, c.ingestion_time
FROM ({sql_common.ITEM_CATEGORIES_SQL}) i
LEFT JOIN ({sql_common.CLEAN_CATEGORIES_SQL}) c ON i.categoryid = c.categoryid
"""

_NUMBER = "regexp_full_match(value, 'n-?[0-9]+(\\.[0-9]+)?')"
_CODED = "property NOT IN ('categoryid', 'available') AND value IS NOT NULL"

ITEM_PROFILES_SQL = f"""
SELECT itemid, max({sql_common.strict_int_sql("value")}) FILTER (WHERE property = 'categoryid') AS categoryid,
       max(CASE value WHEN '1' THEN true WHEN '0' THEN false END) FILTER (WHERE property = 'available') AS available,
       map_from_entries(coalesce(list((property, TRY_CAST(value[2:] AS DOUBLE))) FILTER (WHERE {_CODED} AND {_NUMBER}), []))
         AS numbers,
       map_from_entries(coalesce(list((property, value)) FILTER (WHERE {_CODED} AND NOT {_NUMBER}), [])) AS texts
FROM ({sql_common.CURRENT_PROPERTIES_SQL}) GROUP BY itemid
"""

PROPERTY_RULE_COUNTS_SQL = """
SELECT 'property_changes' AS table_name, rule, failed_rows, total_rows FROM (
  SELECT count(*) FILTER (WHERE itemid IS NULL) AS valid_itemid,
         count(*) FILTER (WHERE property IS NULL) AS valid_property,
         count(*) FILTER (WHERE timestamp IS NULL) AS valid_timestamp,
         count(*) AS total_rows FROM property_changes)
UNPIVOT (failed_rows FOR rule IN (valid_itemid, valid_property, valid_timestamp))
UNION ALL
SELECT 'category_edges', 'valid_category', count(*) FILTER (WHERE categoryid IS NULL), count(*) FROM category_edges
"""

CATEGORY_VALUE_ISSUES_SQL = f"""
SELECT itemid, raw_value,
       CASE WHEN categoryid IS NULL THEN 'unparsable' ELSE 'unknown_category' END AS issue
FROM ({sql_common.ITEM_CATEGORIES_SQL}) i
WHERE categoryid IS NULL
   OR NOT EXISTS (SELECT 1 FROM category_edges c WHERE c.categoryid = i.categoryid)
"""

CATEGORY_DEPTH_SQL = f"""
WITH anc AS ({sql_common.CATEGORY_ANCESTRY_SQL}),
ids AS (SELECT DISTINCT categoryid FROM category_edges WHERE categoryid IS NOT NULL),
tops AS (SELECT DISTINCT categoryid FROM category_edges WHERE categoryid IS NOT NULL AND parentid IS NULL),
best AS (
  SELECT categoryid, min(distance) AS d FROM anc WHERE ancestorid IN (SELECT categoryid FROM tops)
  GROUP BY categoryid),
root AS (
  SELECT a.categoryid, b.d, min(a.ancestorid) AS r FROM anc a JOIN best b
    ON a.categoryid = b.categoryid AND a.distance = b.d
  WHERE a.ancestorid IN (SELECT categoryid FROM tops) GROUP BY a.categoryid, b.d)
SELECT ids.categoryid,
       CAST(CASE WHEN t.categoryid IS NOT NULL THEN 0 ELSE root.d END AS INTEGER) AS depth,
       CAST(CASE WHEN t.categoryid IS NOT NULL THEN ids.categoryid ELSE root.r END AS INTEGER) AS root_id,
       EXISTS (SELECT 1 FROM anc WHERE anc.categoryid = ids.categoryid AND anc.ancestorid = ids.categoryid)
         AS in_loop
FROM ids LEFT JOIN tops t ON ids.categoryid = t.categoryid LEFT JOIN root ON ids.categoryid = root.categoryid
"""

CATEGORY_SIZES_SQL = f"""
WITH items AS (SELECT itemid, categoryid FROM ({sql_common.ITEM_CATEGORIES_SQL}) WHERE categoryid IS NOT NULL),
anc AS ({sql_common.CATEGORY_ANCESTRY_SQL}),
expanded AS (
  SELECT itemid, categoryid FROM items
  UNION
  SELECT i.itemid, a.ancestorid FROM items i JOIN anc a ON i.categoryid = a.categoryid)
SELECT e.categoryid,
       CAST((SELECT count(*) FROM items i WHERE i.categoryid = e.categoryid) AS BIGINT) AS direct_items,
       CAST(count(DISTINCT e.itemid) AS BIGINT) AS total_items
FROM expanded e GROUP BY e.categoryid
"""

PROPERTY_CHANGE_COUNTS_SQL = """
SELECT property, CAST(make_timestamp(timestamp * 1000) AS DATE) AS change_date,
       count(*) AS changes, count(DISTINCT itemid) AS items, count(*) FILTER (WHERE value IS NULL) AS emptied
FROM (SELECT DISTINCT timestamp, itemid, property, value FROM property_changes
      WHERE itemid IS NOT NULL AND property IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY ALL
"""

CATALOG_FILE_SUMMARY_SQL = """
SELECT 'property_changes' AS table_name, file_name, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN itemid IS NULL OR property IS NULL OR timestamp IS NULL THEN n ELSE 0 END) AS BIGINT)
         AS invalid,
       CAST(sum(n - 1) AS BIGINT) AS repeated,
       make_timestamp(min(timestamp) * 1000) AS min_time, make_timestamp(max(timestamp) * 1000) AS max_time
FROM (SELECT file_name, timestamp, itemid, property, value, count(*) AS n FROM property_changes GROUP BY ALL)
GROUP BY file_name
UNION ALL
SELECT 'category_edges', file_name, CAST(sum(n) AS BIGINT),
       CAST(sum(CASE WHEN categoryid IS NULL THEN n ELSE 0 END) AS BIGINT), CAST(sum(n - 1) AS BIGINT),
       CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP)
FROM (SELECT file_name, categoryid, parentid, count(*) AS n FROM category_edges GROUP BY ALL)
GROUP BY file_name
"""

INGEST_PROPERTIES_SQL = """
SELECT timestamp, itemid, property, value, file_name AS source_file, CAST(NULL AS TIMESTAMP) AS ingestion_time
FROM property_changes
"""

INGEST_CATEGORIES_SQL = """
SELECT categoryid, parentid, file_name AS source_file, CAST(NULL AS TIMESTAMP) AS ingestion_time
FROM category_edges
"""
