"""Reports that need the catalog as it was when an event happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.parsing import strict_int
from clickwell.operators.asof import as_of
from clickwell.plans import sql_common
from clickwell.plans.catalog import item_categories


def _versions_of(history: DataFrame, prop: str) -> DataFrame:
    return history.where(F.col("property") == prop).select("itemid", "valid_from", "valid_to", "value")


def events_category_as_of(clean: DataFrame, history: DataFrame, current: DataFrame) -> DataFrame:
    """Every clean event with its item's category at the event time and now."""
    ev = clean.select("visitorid", "itemid", "event", "event_time")
    j = as_of(ev, _versions_of(history, "categoryid"), "itemid", "event_time", ["value"])
    now = item_categories(current).select("itemid", F.col("categoryid").alias("category_now"))
    return j.select("visitorid", "itemid", "event", "event_time", strict_int("value").alias("category_as_of")) \
        .join(now, "itemid", "left") \
        .select("visitorid", "itemid", "event", "event_time", "category_as_of", "category_now")


def unavailable_item_views(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Views and cart additions made while the item was marked unavailable
    (its `available` value valid at the event time was exactly `0`)."""
    ev = clean.where(F.col("event_time").isNotNull() & F.col("event").isin("view", "addtocart")) \
        .select("visitorid", "itemid", "event", "event_time")
    j = as_of(ev, _versions_of(history, "available"), "itemid", "event_time", ["value"])
    off = j.where(F.col("value") == "0")
    return off.groupBy("itemid").agg(
        F.count_if(F.col("event") == "view").alias("views"),
        F.count_if(F.col("event") == "addtocart").alias("carts"),
        F.count_distinct("visitorid").alias("visitors"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))


def restock_reminders(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Visitors who wanted an item while it was unavailable, have not bought it since, and can buy it now.

    ``back_since`` is when the item's unbroken run of available versions began.
    An item has few versions, so a window per item is small."""
    timed = clean.where(F.col("event_time").isNotNull())
    looks = timed.where(F.col("event").isin("view", "addtocart")).select("visitorid", "itemid", "event_time")
    wanted = as_of(looks, _versions_of(history, "available"), "itemid", "event_time", ["value"]) \
        .where(F.col("value") == "0").groupBy("visitorid", "itemid").agg(F.max("event_time").alias("wanted_at"))
    is_on = F.coalesce(F.col("value") == "1", F.lit(False))
    last_off = F.max(F.when(~is_on, F.col("valid_from"))).over(Window.partitionBy("itemid"))
    back = _versions_of(history, "available").withColumn("_off", last_off) \
        .where(F.col("_off").isNull() | (F.col("valid_from") > F.col("_off"))) \
        .groupBy("itemid").agg(F.min("valid_from").alias("back_since"))
    bought = timed.where(F.col("event") == "transaction").groupBy("visitorid", "itemid") \
        .agg(F.max("event_time").alias("_bought"))
    return wanted.join(back, "itemid").join(bought, ["visitorid", "itemid"], "left") \
        .where(F.col("_bought").isNull() | (F.col("_bought") < F.col("wanted_at"))) \
        .select("visitorid", "itemid", "wanted_at", "back_since")


# --- reference SQL (DuckDB) over the raw tables ------------------------------------

EVENTS_CATEGORY_AS_OF_SQL = f"""
WITH c AS ({sql_common.CLEAN_EVENTS_SQL}),
h AS (SELECT * FROM ({sql_common.PROPERTY_HISTORY_SQL}) WHERE property = 'categoryid'),
now AS ({sql_common.ITEM_CATEGORIES_SQL})
SELECT c.visitorid, c.itemid, c.event, c.event_time, {sql_common.strict_int_sql("h.value")} AS category_as_of,
       now.categoryid AS category_now
FROM c LEFT JOIN h ON c.itemid = h.itemid AND h.valid_from <= c.event_time
                   AND (h.valid_to IS NULL OR c.event_time < h.valid_to)
LEFT JOIN now ON c.itemid = now.itemid
"""

UNAVAILABLE_ITEM_VIEWS_SQL = f"""
WITH c AS (SELECT * FROM ({sql_common.CLEAN_EVENTS_SQL})
           WHERE event_time IS NOT NULL AND event IN ('view', 'addtocart')),
h AS (SELECT * FROM ({sql_common.PROPERTY_HISTORY_SQL}) WHERE property = 'available')
SELECT c.itemid, count(*) FILTER (WHERE event = 'view') AS views, count(*) FILTER (WHERE event = 'addtocart') AS carts,
       count(DISTINCT visitorid) AS visitors, min(event_time) AS first_time, max(event_time) AS last_time
FROM c JOIN h ON c.itemid = h.itemid AND h.valid_from <= c.event_time
              AND (h.valid_to IS NULL OR c.event_time < h.valid_to)
WHERE h.value = '0' GROUP BY c.itemid
"""

RESTOCK_REMINDERS_SQL = f"""
WITH c AS (SELECT * FROM ({sql_common.CLEAN_EVENTS_SQL}) WHERE event_time IS NOT NULL),
h AS (SELECT * FROM ({sql_common.PROPERTY_HISTORY_SQL}) WHERE property = 'available'),
w AS (SELECT c.visitorid, c.itemid, max(c.event_time) AS wanted_at
      FROM c JOIN h ON c.itemid = h.itemid AND h.valid_from <= c.event_time
                    AND (h.valid_to IS NULL OR c.event_time < h.valid_to)
      WHERE c.event IN ('view', 'addtocart') AND h.value = '0' GROUP BY ALL),
b AS (SELECT itemid, min(valid_from) AS back_since FROM h
      WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.itemid = h.itemid AND o.valid_from >= h.valid_from
                                            AND o.value IS DISTINCT FROM '1')
      GROUP BY itemid)
SELECT visitorid, itemid, wanted_at, back_since FROM w JOIN b USING (itemid)
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.event = 'transaction' AND c.visitorid = w.visitorid
                                    AND c.itemid = w.itemid AND c.event_time >= wanted_at)
"""
