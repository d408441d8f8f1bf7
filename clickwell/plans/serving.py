"""Serving tables and dashboard reports built on clean events and the catalog.

Aggregations are written so Spark can combine them map-side; rankings over
few huge groups (three event types) use the balanced ``with_row_number`` scan
instead of a window per event type; top-k cuts use ``row_number() <= k``,
which Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.funnel import percent_half_up, stage_label, stage_number
from clickwell.functions.sketches import distinct_estimate
from clickwell.operators.ordered import with_row_number
from clickwell.plans import sql_common
from clickwell.plans.catalog import CATEGORY_DEPTH_SQL, item_categories
from clickwell.settings import ITEM_DELAY, ITEM_WINDOW, TRAFFIC_DELAY, TRAFFIC_WINDOW

LEADERBOARD_COLUMNS = ["categoryid", "itemid", "event", "interaction_count", "unique_visitors",
                       "first_interaction", "last_interaction", "parentid", "source_file",
                       "ingestion_time", "parent_categoryid", "rank"]


def _is(event: str) -> Column:
    return F.col("event") == event


def _views_in_group(group: list[str]) -> Column:
    """The group's view count, read from its (at most three) aggregated rows."""
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return F.coalesce(F.max(F.when(_is("view"), F.col("event_count"))).over(w), F.lit(0))


def _event_stats(clean: DataFrame, group: list[str]) -> DataFrame:
    return clean.groupBy(*group, "event").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("visitorid").alias("unique_visitors"),
        F.count_distinct("itemid").alias("unique_items"))


def sales_funnel(clean: DataFrame) -> DataFrame:
    """Per event type: count, exact distinct visitors and items, funnel stage
    and label, and the count as a percentage of views; sorted by stage.

    The view count comes from the grouped rows in the same plan (at most three
    rows, one per valid event type), not from a separate query.
    """
    g = _event_stats(clean, [])
    return g.select(
        "event", "event_count", "unique_visitors", "unique_items",
        stage_number(F.col("event")).alias("funnel_stage"),
        stage_label(F.col("event")).alias("stage_label"),
        percent_half_up(F.col("event_count"), _views_in_group([])).alias("conversion_rate_from_view"),
    ).orderBy("funnel_stage")


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Step and drop-off rates between consecutive funnel stages, from the
    funnel table (0 counts for absent stages, NULL rates without a base)."""
    c = {e: F.coalesce(F.max(F.when(_is(e), F.col("event_count"))), F.lit(0)).cast("long")
         for e in ("view", "addtocart", "transaction")}
    wide = funnel.agg(*[v.alias(k) for k, v in c.items()])
    steps = wide.select(F.explode(F.array(
        F.struct(F.lit(1).alias("from_stage"), F.lit("view").alias("from_event"),
                 F.lit("addtocart").alias("to_event"), F.col("view").alias("from_count"),
                 F.col("addtocart").alias("to_count")),
        F.struct(F.lit(2).alias("from_stage"), F.lit("addtocart").alias("from_event"),
                 F.lit("transaction").alias("to_event"), F.col("addtocart").alias("from_count"),
                 F.col("transaction").alias("to_count")))).alias("s")).select("s.*")
    rate = percent_half_up(F.col("to_count"), F.col("from_count"), zero=None)
    return steps.select("from_stage", "from_event", "to_event", "from_count", "to_count",
                        rate.alias("step_rate"), F.round(F.lit(100.0) - rate, 2).alias("dropoff_rate"))


def product_leaderboard(clean: DataFrame, products: DataFrame, categories: DataFrame,
                        partitions: int | None = None) -> DataFrame:
    """Per (item, event): interactions, distinct visitors, first and last time,
    with every product-dimension row of the item and every parent of its
    category again as ``parent_categoryid``; ranked within each event type by
    count, then itemid, parentid and parent_categoryid (NULLs last).

    Events are aggregated before the joins, so the joins see one row per item
    and event.  The ranking is a balanced range-partitioned scan: an event type
    is spread over many tasks instead of being sorted in one.
    """
    stats = clean.groupBy("itemid", "event").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.count_distinct("visitorid").alias("unique_visitors"),
        F.min("event_time").alias("first_interaction"),
        F.max("event_time").alias("last_interaction"))
    dims = products.select("itemid", "categoryid", "parentid", "source_file", "ingestion_time")
    parents = categories.select("categoryid", F.col("parentid").alias("parent_categoryid"))
    rows = stats.join(dims, "itemid", "left").join(parents, "categoryid", "left")
    keyed = rows.withColumns({
        "_k0": -F.col("interaction_count"),
        "_k1": F.col("itemid"),
        "_k2": F.col("parentid").isNull(),
        "_k3": F.col("parentid"),
        "_k4": F.col("parent_categoryid").isNull(),
        "_k5": F.col("parent_categoryid"),
    })
    ranked = with_row_number(keyed, ["event"], ["_k0", "_k1", "_k2", "_k3", "_k4", "_k5"], "rank",
                             partitions=partitions)
    return ranked.select(*LEADERBOARD_COLUMNS)


def item_totals(clean: DataFrame, cut: int) -> DataFrame:
    """Interactions and purchases of each item before ``cut`` (epoch microseconds)."""
    return clean.where(F.unix_micros("event_time") < cut).groupBy("itemid").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_if(_is("transaction")).alias("purchases"))


def live_item_totals(batch: DataFrame, windows: DataFrame, cut: int) -> DataFrame:
    """Totals up to ``cut`` and the item windows that start at or after it, side by side and added up.

    A cut falls between two windows, so no event counts in both parts."""
    zero = F.lit(0).cast("long")
    before = batch.select("itemid", F.col("interactions").alias("bi"), F.col("purchases").alias("bp"),
                          zero.alias("li"), zero.alias("lp"))
    since = windows.where(F.unix_micros("window.start") >= cut).select(
        "itemid", zero.alias("bi"), zero.alias("bp"), F.col("realtime_interactions").alias("li"),
        F.col("realtime_purchases").alias("lp"))
    return before.unionByName(since).groupBy("itemid").agg(
        F.sum("bi").alias("batch_interactions"), F.sum("bp").alias("batch_purchases"),
        F.sum("li").alias("live_interactions"), F.sum("lp").alias("live_purchases"),
        F.sum(F.col("bi") + F.col("li")).alias("interactions"), F.sum(F.col("bp") + F.col("lp")).alias("purchases"))


def report_funnel_items(funnel: DataFrame) -> DataFrame:
    """Pie data: summed distinct items per event type."""
    return funnel.groupBy("event").agg(F.sum("unique_items").cast("long").alias("sum_unique_items")) \
        .select("sum_unique_items", "event")


def report_leaderboard(leaderboard: DataFrame) -> DataFrame:
    """Every stored leaderboard row with its twelve columns."""
    return leaderboard.select(*LEADERBOARD_COLUMNS)


def report_activity_totals(activity: DataFrame) -> DataFrame:
    """Events per type summed over all stored traffic windows."""
    return activity.groupBy("event").agg(F.sum("event_count").cast("long").alias("sum_event_count"))


# --- windows --------------------------------------------------------------

def _closed(df: DataFrame, clean: DataFrame, end: Column, delay: str) -> DataFrame:
    """Keep windows whose end is at or below max(event_time) - delay, the
    windows an append-mode stream has emitted after seeing all of ``clean``."""
    horizon = clean.agg(F.max("event_time")).scalar()
    return df.where(end <= horizon - F.expr(f"INTERVAL {delay}"))


def item_performance_windows(clean: DataFrame, size: str = ITEM_WINDOW) -> DataFrame:
    """Interactions and purchases per item and tumbling event-time window
    (batch or stream input; NULL times fall in no window)."""
    return clean.where(F.col("event_time").isNotNull()) \
        .groupBy(F.window("event_time", size).alias("window"), "itemid").agg(
            F.count(F.lit(1)).alias("realtime_interactions"),
            F.count_if(_is("transaction")).alias("realtime_purchases"))


def item_performance(clean: DataFrame, size: str = ITEM_WINDOW, delay: str = ITEM_DELAY) -> DataFrame:
    """Batch form of the streamed item-performance table: closed windows only."""
    w = item_performance_windows(clean, size)
    return _closed(w, clean, F.col("window.end"), delay)


def traffic_windows(clean: DataFrame, size: str = TRAFFIC_WINDOW, exact: bool = False) -> DataFrame:
    """Events and distinct visitors and items per tumbling window and event
    type; sketch estimates (5% relative standard error, exact for small
    groups) unless ``exact``."""
    distinct = (lambda c: F.count_distinct(c)) if exact else (lambda c: distinct_estimate(c, 0.05))
    g = clean.where(F.col("event_time").isNotNull()) \
        .groupBy(F.window("event_time", size).alias("window"), "event").agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct("visitorid").alias("unique_visitors"),
            distinct("itemid").alias("unique_items"))
    return g.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "event", "event_count", "unique_visitors", "unique_items")


def user_activity(clean: DataFrame, size: str = TRAFFIC_WINDOW, delay: str = TRAFFIC_DELAY) -> DataFrame:
    """Batch form of the streamed traffic table: closed windows only."""
    return _closed(traffic_windows(clean, size), clean, F.col("window_end"), delay)


def exact_user_activity(clean: DataFrame, size: str = TRAFFIC_WINDOW) -> DataFrame:
    """Traffic table with exact distinct counts over all windows, open ones too."""
    return traffic_windows(clean, size, exact=True)


# --- item and category reports ---------------------------------------------

def top_items_per_event(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items per event type by interactions (then itemid)."""
    stats = clean.groupBy("event", "itemid").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.count_distinct("visitorid").alias("unique_visitors"))
    w = Window.partitionBy("event").orderBy(F.desc("interaction_count"), F.asc("itemid"))
    ranked = stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("event", "rank", "itemid", "interaction_count", "unique_visitors")


def _visits(clean: DataFrame) -> DataFrame:
    """Clean events combined to one row per (event, item, visitor) with a count:
    the smallest input that still gives exact distinct visitors and items."""
    return clean.groupBy("event", "itemid", "visitorid").agg(F.count(F.lit(1)).alias("_n"))


def category_leaderboard(clean: DataFrame, current: DataFrame, partitions: int | None = None) -> DataFrame:
    """Interactions per current category and event type, ranked within each
    event type by count, then categoryid; uncategorised items left out."""
    cats = item_categories(current).where(F.col("categoryid").isNotNull()).select("itemid", "categoryid")
    rows = _visits(clean).join(cats, "itemid")
    g = rows.groupBy("event", "categoryid").agg(
        F.sum("_n").cast("long").alias("interaction_count"),
        F.count_distinct("itemid").alias("unique_items"),
        F.count_distinct("visitorid").alias("unique_visitors"))
    keyed = g.withColumn("_k0", -F.col("interaction_count"))
    ranked = with_row_number(keyed, ["event"], ["_k0", "categoryid"], "rank", partitions=partitions)
    return ranked.select("event", "categoryid", "interaction_count", "unique_items", "unique_visitors", "rank")


def _grouped_funnel(rows: DataFrame, group: str) -> DataFrame:
    g = rows.groupBy(group, "event").agg(
        F.sum("_n").cast("long").alias("event_count"),
        F.count_distinct("visitorid").alias("unique_visitors"),
        F.count_distinct("itemid").alias("unique_items"))
    return g.select(group, "event", "event_count", "unique_visitors", "unique_items",
                    percent_half_up(F.col("event_count"), _views_in_group([group])).alias("rate_from_view"))


def category_funnel(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Funnel per current category (NULL for items without a usable one)."""
    cats = item_categories(current).select("itemid", "categoryid")
    rows = _visits(clean).join(cats, "itemid", "left")
    return _grouped_funnel(rows, "categoryid")


def department_funnel(clean: DataFrame, current: DataFrame, depth: DataFrame) -> DataFrame:
    """Funnel per top-level department (root of the item's current category);
    NULL root for items with no usable, declared or rooted category."""
    roots = item_categories(current).join(depth.select("categoryid", "root_id"), "categoryid", "left") \
        .select("itemid", "root_id")
    rows = _visits(clean).join(roots, "itemid", "left")
    return _grouped_funnel(rows, "root_id")


def daily_funnel(clean: DataFrame) -> DataFrame:
    """Funnel per UTC day, each day's counts as a share of that day's views."""
    t = clean.where(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))
    g = _event_stats(t, ["event_date"])
    return g.select("event_date", "event", "event_count", "unique_visitors", "unique_items",
                    stage_number(F.col("event")).alias("funnel_stage"),
                    percent_half_up(F.col("event_count"), _views_in_group(["event_date"])).alias("rate_from_view"))


def category_rollup(clean: DataFrame, current: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Interactions per category including all descendant categories' items.

    Events are first combined per (event, item, visitor); each item's
    category is expanded to itself and its distinct ancestors, so an event
    counts once per category however many paths lead there."""
    cats = item_categories(current).where(F.col("categoryid").isNotNull()).select("itemid", "categoryid")
    up = cats.join(ancestry.select("categoryid", "ancestorid"), "categoryid") \
        .select("itemid", F.col("ancestorid").alias("categoryid"))
    expanded = cats.unionByName(up).distinct()
    rows = _visits(clean).join(expanded, "itemid")
    return rows.groupBy("categoryid", "event").agg(
        F.sum("_n").cast("long").alias("interactions"),
        F.count_distinct("itemid").alias("items"),
        F.count_distinct("visitorid").alias("visitors"))


def trending_items(clean: DataFrame, k: int = 20, min_recent: int = 5) -> DataFrame:
    """Items whose interactions grew most in the last 24 hours of data versus
    the 24 hours before; top ``k`` by score, recent, itemid."""
    t = clean.where(F.col("event_time").isNotNull())
    top = t.agg(F.max("event_time")).scalar()
    day = F.expr("INTERVAL 24 HOURS")
    recent = (F.col("event_time") > top - day) & (F.col("event_time") <= top)
    previous = (F.col("event_time") > top - day - day) & (F.col("event_time") <= top - day)
    flags = t.where(F.col("event_time") > top - day - day) \
        .select("itemid", recent.alias("_recent"), previous.alias("_previous"))
    g = flags.groupBy("itemid").agg(F.count_if("_recent").alias("recent"),
                                    F.count_if("_previous").alias("previous"))
    scored = g.where(F.col("recent") >= min_recent).withColumn(
        "score", ((F.col("recent") - F.col("previous")) / (F.col("previous") + 1)).cast("double"))
    w = Window.orderBy(F.desc("score"), F.desc("recent"), F.asc("itemid"))
    best = scored.orderBy(F.desc("score"), F.desc("recent"), F.asc("itemid")).limit(k)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "itemid", "recent", "previous", "score")


def category_trending(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Every current category with interactions, ranked by how much they grew in
    the last 24 hours of data versus the 24 hours before; ties by recent, then
    categoryid (uncategorised items left out)."""
    t = clean.where(F.col("event_time").isNotNull())
    top = t.agg(F.max("event_time")).scalar()
    day = F.expr("INTERVAL 24 HOURS")
    cats = item_categories(current).where(F.col("categoryid").isNotNull()).select("itemid", "categoryid")
    per_item = t.select(
        "itemid", ((F.col("event_time") > top - day) & (F.col("event_time") <= top)).alias("_recent"),
        ((F.col("event_time") > top - day - day) & (F.col("event_time") <= top - day)).alias("_previous")) \
        .groupBy("itemid").agg(F.count_if("_recent").alias("_r"), F.count_if("_previous").alias("_p"))
    g = per_item.join(cats, "itemid").groupBy("categoryid").agg(
        F.sum("_r").cast("long").alias("recent"), F.sum("_p").cast("long").alias("previous"))
    scored = g.withColumn(
        "score", ((F.col("recent") - F.col("previous")) / (F.col("previous") + 1)).cast("double"))
    w = Window.orderBy(F.desc("score"), F.desc("recent"), F.asc("categoryid"))
    return scored.select(F.row_number().over(w).cast("int").alias("rank"), "categoryid", "recent", "previous", "score")


def item_daily_performance(clean: DataFrame) -> DataFrame:
    """Views, cart additions, purchases, distinct visitors and buyers per item
    and UTC day: the daily trend behind the five-minute item windows."""
    t = clean.where(F.col("event_time").isNotNull())
    return t.groupBy("itemid", F.to_date("event_time").alias("event_date")).agg(
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("addtocart")).alias("carts"),
        F.count_if(_is("transaction")).alias("purchases"),
        F.count_distinct("visitorid").alias("visitors"),
        F.count_distinct(F.when(_is("transaction"), F.col("visitorid"))).alias("buyers"))


def hour_of_day_funnel(clean: DataFrame) -> DataFrame:
    """Funnel per UTC hour of the day (0-23) over all days: when shoppers
    browse and when they buy, each hour's counts as a share of its views."""
    t = clean.where(F.col("event_time").isNotNull()).withColumn("hour_of_day", F.hour("event_time"))
    g = _event_stats(t, ["hour_of_day"])
    return g.select("hour_of_day", "event", "event_count", "unique_visitors", "unique_items",
                    percent_half_up(F.col("event_count"), _views_in_group(["hour_of_day"])).alias("rate_from_view"))


def item_conversion(clean: DataFrame) -> DataFrame:
    """Views, cart additions, purchases, buyers and rates per item."""
    g = clean.groupBy("itemid").agg(
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("addtocart")).alias("carts"),
        F.count_if(_is("transaction")).alias("purchases"),
        F.count_distinct(F.when(_is("transaction"), F.col("visitorid"))).alias("buyers"))
    v = F.col("views")
    return g.select("itemid", "views", "carts", "purchases", "buyers",
                    F.when(v > 0, F.col("carts") / v).alias("cart_rate"),
                    F.when(v > 0, F.col("purchases") / v).alias("purchase_rate"))


def hourly_traffic(clean: DataFrame) -> DataFrame:
    """Events by type and exact distinct visitors and items per UTC hour."""
    t = clean.where(F.col("event_time").isNotNull())
    return t.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("addtocart")).alias("carts"),
        F.count_if(_is("transaction")).alias("purchases"),
        F.count_distinct("visitorid").alias("visitors"),
        F.count_distinct("itemid").alias("items"))


def approx_daily_visitors(clean: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Exact events and estimated distinct visitors and items per day and type."""
    t = clean.where(F.col("event_time").isNotNull())
    return t.groupBy(F.to_date("event_time").alias("event_date"), "event").agg(
        F.count(F.lit(1)).alias("event_count"),
        distinct_estimate("visitorid", rsd).alias("visitors_est"),
        distinct_estimate("itemid", rsd).alias("items_est"))


def approx_lag_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay quantiles per event hour (mergeable sketch;
    rank error at most 1/accuracy of the hour's events)."""
    t = clean.where(F.col("event_time").isNotNull()).select(
        F.date_trunc("hour", "event_time").alias("event_hour"),
        F.floor((F.unix_micros("approximateArrivalTimestamp") - F.unix_micros("event_time")) / 1000)
        .cast("long").alias("lag_ms"))
    g = t.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return g.select("event_hour", "events", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms"))


def approx_item_reach(clean: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Interactions and estimated distinct visitors and buyers per item."""
    return clean.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("interactions"),
        distinct_estimate("visitorid", rsd).alias("visitors_est"),
        distinct_estimate(F.when(_is("transaction"), F.col("visitorid")), rsd).alias("buyers_est"))


def heavy_hitter_items(clean: DataFrame, support: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of all interactions, with counts.

    Counts are exact: a grouped count is combined map-side, so the shuffle
    carries one row per item and partition, which is what a mergeable
    frequent-items summary would carry too, and there is no estimation error.
    """
    total = clean.agg(F.count(F.lit(1))).scalar()
    g = clean.groupBy("itemid").agg(F.count(F.lit(1)).alias("count_est"))
    return g.where(F.col("count_est") >= total * F.lit(support)) \
        .select("itemid", "count_est", (F.col("count_est") / total).cast("double").alias("share_est"))


# --- reference SQL (DuckDB) over the raw tables ------------------------------------

_CLEAN = sql_common.CLEAN_EVENTS_SQL
_STAGE = "CAST(CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END AS INTEGER)"

SALES_FUNNEL_SQL = f"""
WITH g AS (SELECT event, count(*) AS event_count, count(DISTINCT visitorid) AS unique_visitors,
                  count(DISTINCT itemid) AS unique_items FROM ({_CLEAN}) GROUP BY event),
v AS (SELECT coalesce(max(event_count) FILTER (WHERE event = 'view'), 0) AS views FROM g)
SELECT event, event_count, unique_visitors, unique_items, {_STAGE} AS funnel_stage,
       CASE event WHEN 'view' THEN '1. View' WHEN 'addtocart' THEN '2. Add to Cart'
                  WHEN 'transaction' THEN '3. Transaction' END AS stage_label,
       {sql_common.percent_sql("event_count", "views")} AS conversion_rate_from_view
FROM g, v ORDER BY funnel_stage
"""

REPORT_FUNNEL_ITEMS_SQL = f"""
SELECT CAST(sum(unique_items) AS BIGINT) AS sum_unique_items, event FROM ({SALES_FUNNEL_SQL}) GROUP BY event
"""

FUNNEL_DROPOFF_SQL = f"""
WITH f AS ({SALES_FUNNEL_SQL}),
c AS (SELECT coalesce(max(event_count) FILTER (WHERE event = 'view'), 0) AS v,
             coalesce(max(event_count) FILTER (WHERE event = 'addtocart'), 0) AS a,
             coalesce(max(event_count) FILTER (WHERE event = 'transaction'), 0) AS t FROM f),
s AS (SELECT 1 AS from_stage, 'view' AS from_event, 'addtocart' AS to_event, v AS from_count, a AS to_count FROM c
      UNION ALL
      SELECT 2, 'addtocart', 'transaction', a, t FROM c)
SELECT from_stage, from_event, to_event, CAST(from_count AS BIGINT) AS from_count, CAST(to_count AS BIGINT) AS to_count,
       {sql_common.percent_sql("to_count", "from_count", "NULL")} AS step_rate,
       round(100.0 - {sql_common.percent_sql("to_count", "from_count", "NULL")}, 2) AS dropoff_rate
FROM s
"""

PRODUCT_LEADERBOARD_SQL = f"""
WITH stats AS (
  SELECT itemid, event, count(*) AS interaction_count, count(DISTINCT visitorid) AS unique_visitors,
         min(event_time) AS first_interaction, max(event_time) AS last_interaction
  FROM ({_CLEAN}) GROUP BY itemid, event),
cats AS ({sql_common.CLEAN_CATEGORIES_SQL}),
dim AS (SELECT i.categoryid, i.itemid, c.parentid, c.source_file, c.ingestion_time
        FROM ({sql_common.ITEM_CATEGORIES_SQL}) i LEFT JOIN cats c ON i.categoryid = c.categoryid),
rows AS (
  SELECT d.categoryid, s.itemid, s.event, s.interaction_count, s.unique_visitors, s.first_interaction,
         s.last_interaction, d.parentid, d.source_file, d.ingestion_time, p.parentid AS parent_categoryid
  FROM stats s LEFT JOIN dim d ON s.itemid = d.itemid
  LEFT JOIN cats p ON d.categoryid = p.categoryid)
SELECT *, CAST(row_number() OVER (PARTITION BY event ORDER BY interaction_count DESC, itemid,
                                  parentid NULLS LAST, parent_categoryid NULLS LAST) AS INTEGER) AS rank
FROM rows
"""

REPORT_LEADERBOARD_SQL = PRODUCT_LEADERBOARD_SQL

_BUCKET = "make_timestamp((epoch_us(event_time) // 300000000) * 300000000)"

ITEM_PERFORMANCE_SQL = f"""
WITH c AS ({_CLEAN}),
w AS (SELECT {_BUCKET} AS ws, itemid, count(*) AS realtime_interactions,
             count(*) FILTER (WHERE event = 'transaction') AS realtime_purchases
      FROM c WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT {{'start': ws, 'end': ws + INTERVAL 5 MINUTE}} AS window, itemid, realtime_interactions, realtime_purchases
FROM w WHERE ws + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM c) - INTERVAL 15 MINUTE
"""

LIVE_ITEM_TOTALS_SQL = f"""
WITH c AS (SELECT itemid, event, event_time FROM ({_CLEAN}) WHERE event_time IS NOT NULL),
t AS (SELECT date_trunc('day', max(event_time) - INTERVAL 21 HOUR) + INTERVAL 21 HOUR AS cut FROM c),
b AS (SELECT itemid, count(*) AS bi, count(*) FILTER (WHERE event = 'transaction') AS bp
      FROM c, t WHERE event_time < cut GROUP BY itemid),
l AS (SELECT itemid, sum(realtime_interactions) AS li, sum(realtime_purchases) AS lp
      FROM ({ITEM_PERFORMANCE_SQL}) w, t WHERE w."window".start >= cut GROUP BY itemid)
SELECT itemid, coalesce(bi, 0) AS batch_interactions, coalesce(bp, 0) AS batch_purchases,
       CAST(coalesce(li, 0) AS BIGINT) AS live_interactions, CAST(coalesce(lp, 0) AS BIGINT) AS live_purchases,
       CAST(coalesce(bi, 0) + coalesce(li, 0) AS BIGINT) AS interactions,
       CAST(coalesce(bp, 0) + coalesce(lp, 0) AS BIGINT) AS purchases
FROM b FULL JOIN l USING (itemid)
"""

EXACT_USER_ACTIVITY_SQL = f"""
SELECT {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 5 MINUTE AS window_end, event,
       count(*) AS event_count, count(DISTINCT visitorid) AS unique_visitors, count(DISTINCT itemid) AS unique_items
FROM ({_CLEAN}) WHERE event_time IS NOT NULL GROUP BY ALL
"""

REPORT_ACTIVITY_TOTALS_SQL = f"""
WITH c AS ({_CLEAN})
SELECT event, CAST(sum(event_count) AS BIGINT) AS sum_event_count
FROM ({EXACT_USER_ACTIVITY_SQL})
WHERE window_end <= (SELECT max(event_time) FROM c) - INTERVAL 10 MINUTE GROUP BY event
"""

TOP_ITEMS_PER_EVENT_SQL = f"""
SELECT event, rank, itemid, interaction_count, unique_visitors FROM (
  SELECT event, itemid, count(*) AS interaction_count, count(DISTINCT visitorid) AS unique_visitors,
         CAST(row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, itemid) AS INTEGER) AS rank
  FROM ({_CLEAN}) GROUP BY event, itemid)
WHERE rank <= 10
"""

CATEGORY_LEADERBOARD_SQL = f"""
SELECT event, categoryid, interaction_count, unique_items, unique_visitors,
       CAST(row_number() OVER (PARTITION BY event ORDER BY interaction_count DESC, categoryid) AS INTEGER) AS rank
FROM (SELECT c.event, i.categoryid, count(*) AS interaction_count, count(DISTINCT c.itemid) AS unique_items,
             count(DISTINCT c.visitorid) AS unique_visitors
      FROM ({_CLEAN}) c JOIN ({sql_common.ITEM_CATEGORIES_SQL}) i ON c.itemid = i.itemid
      WHERE i.categoryid IS NOT NULL GROUP BY c.event, i.categoryid)
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT categoryid, event, event_count, unique_visitors, unique_items,
       {sql_common.percent_sql("event_count", "views")} AS rate_from_view
FROM (SELECT *, coalesce(max(event_count) FILTER (WHERE event = 'view') OVER (PARTITION BY categoryid), 0) AS views
      FROM (SELECT i.categoryid, c.event, count(*) AS event_count, count(DISTINCT c.visitorid) AS unique_visitors,
                   count(DISTINCT c.itemid) AS unique_items
            FROM ({_CLEAN}) c LEFT JOIN ({sql_common.ITEM_CATEGORIES_SQL}) i ON c.itemid = i.itemid
            GROUP BY i.categoryid, c.event))
"""

DAILY_FUNNEL_SQL = f"""
SELECT event_date, event, event_count, unique_visitors, unique_items, {_STAGE} AS funnel_stage,
       {sql_common.percent_sql("event_count", "views")} AS rate_from_view
FROM (SELECT *, coalesce(max(event_count) FILTER (WHERE event = 'view') OVER (PARTITION BY event_date), 0) AS views
      FROM (SELECT CAST(event_time AS DATE) AS event_date, event, count(*) AS event_count,
                   count(DISTINCT visitorid) AS unique_visitors, count(DISTINCT itemid) AS unique_items
            FROM ({_CLEAN}) WHERE event_time IS NOT NULL GROUP BY ALL))
"""

CATEGORY_ROLLUP_SQL = f"""
WITH items AS (SELECT itemid, categoryid FROM ({sql_common.ITEM_CATEGORIES_SQL}) WHERE categoryid IS NOT NULL),
anc AS ({sql_common.CATEGORY_ANCESTRY_SQL}),
expanded AS (SELECT itemid, categoryid FROM items
             UNION SELECT i.itemid, a.ancestorid FROM items i JOIN anc a ON i.categoryid = a.categoryid)
SELECT e.categoryid, c.event, count(*) AS interactions, count(DISTINCT c.itemid) AS items,
       count(DISTINCT c.visitorid) AS visitors
FROM ({_CLEAN}) c JOIN expanded e ON c.itemid = e.itemid GROUP BY e.categoryid, c.event
"""

TRENDING_ITEMS_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN}) WHERE event_time IS NOT NULL),
t AS (SELECT max(event_time) AS top FROM c),
g AS (SELECT itemid,
             count(*) FILTER (WHERE event_time > top - INTERVAL 24 HOUR AND event_time <= top) AS recent,
             count(*) FILTER (WHERE event_time > top - INTERVAL 48 HOUR AND event_time <= top - INTERVAL 24 HOUR)
               AS previous
      FROM c, t GROUP BY itemid)
SELECT CAST(row_number() OVER (ORDER BY score DESC, recent DESC, itemid) AS INTEGER) AS rank,
       itemid, recent, previous, score
FROM (SELECT *, CAST(recent - previous AS DOUBLE) / (previous + 1) AS score FROM g WHERE recent >= 5)
ORDER BY rank LIMIT 20
"""

ITEM_CONVERSION_SQL = f"""
SELECT itemid, views, carts, purchases, buyers,
       CASE WHEN views > 0 THEN CAST(carts AS DOUBLE) / views END AS cart_rate,
       CASE WHEN views > 0 THEN CAST(purchases AS DOUBLE) / views END AS purchase_rate
FROM (SELECT itemid, count(*) FILTER (WHERE event = 'view') AS views,
             count(*) FILTER (WHERE event = 'addtocart') AS carts,
             count(*) FILTER (WHERE event = 'transaction') AS purchases,
             count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS buyers
      FROM ({_CLEAN}) GROUP BY itemid)
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE event = 'view') AS views, count(*) FILTER (WHERE event = 'addtocart') AS carts,
       count(*) FILTER (WHERE event = 'transaction') AS purchases,
       count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS items
FROM ({_CLEAN}) WHERE event_time IS NOT NULL GROUP BY 1
"""

DEPARTMENT_FUNNEL_SQL = f"""
WITH depth AS ({CATEGORY_DEPTH_SQL}),
roots AS (SELECT i.itemid, d.root_id FROM ({sql_common.ITEM_CATEGORIES_SQL}) i
          LEFT JOIN depth d ON i.categoryid = d.categoryid)
SELECT root_id, event, event_count, unique_visitors, unique_items,
       {sql_common.percent_sql("event_count", "views")} AS rate_from_view
FROM (SELECT *, coalesce(max(event_count) FILTER (WHERE event = 'view') OVER (PARTITION BY root_id), 0) AS views
      FROM (SELECT r.root_id, c.event, count(*) AS event_count, count(DISTINCT c.visitorid) AS unique_visitors,
                   count(DISTINCT c.itemid) AS unique_items
            FROM ({_CLEAN}) c LEFT JOIN roots r ON c.itemid = r.itemid
            GROUP BY r.root_id, c.event))
"""

HEAVY_HITTER_ITEMS_SQL = f"""
WITH c AS ({_CLEAN}), n AS (SELECT count(*) AS total FROM c)
SELECT itemid, count(*) AS count_est, CAST(count(*) AS DOUBLE) / max(total) AS share_est
FROM c, n GROUP BY itemid HAVING count(*) >= 0.001 * max(total)
"""


# --- dashboard queries (Spark SQL over the published serving tables) ---------------

DASHBOARD_FUNNEL_ITEMS = """
SELECT SUM(unique_items) AS sum_unique_items, event
FROM serving.sales_funnel_summary GROUP BY event
"""

DASHBOARD_LEADERBOARD = """
SELECT categoryid, itemid, event, interaction_count, unique_visitors, first_interaction, last_interaction,
       parentid, source_file, ingestion_time, parent_categoryid, rank
FROM serving.trending_products_leaderboard
"""

DASHBOARD_ACTIVITY_TOTALS = """
SELECT event, SUM(event_count) AS sum_event_count
FROM serving.user_activity_aggregates GROUP BY event
"""


ITEM_DAILY_PERFORMANCE_SQL = f"""
SELECT itemid, CAST(event_time AS DATE) AS event_date, count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'addtocart') AS carts, count(*) FILTER (WHERE event = 'transaction') AS purchases,
       count(DISTINCT visitorid) AS visitors, count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS buyers
FROM ({_CLEAN}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

HOUR_OF_DAY_FUNNEL_SQL = f"""
SELECT hour_of_day, event, event_count, unique_visitors, unique_items,
       {sql_common.percent_sql("event_count", "views")} AS rate_from_view
FROM (SELECT *, coalesce(max(event_count) FILTER (WHERE event = 'view') OVER (PARTITION BY hour_of_day), 0) AS views
      FROM (SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day, event, count(*) AS event_count,
                   count(DISTINCT visitorid) AS unique_visitors, count(DISTINCT itemid) AS unique_items
            FROM ({_CLEAN}) WHERE event_time IS NOT NULL GROUP BY ALL))
"""

CATEGORY_TRENDING_SQL = f"""
WITH c AS (SELECT * FROM ({_CLEAN}) WHERE event_time IS NOT NULL),
t AS (SELECT max(event_time) AS top FROM c),
i AS (SELECT itemid, categoryid FROM ({sql_common.ITEM_CATEGORIES_SQL}) WHERE categoryid IS NOT NULL),
g AS (SELECT i.categoryid,
             count(*) FILTER (WHERE event_time > top - INTERVAL 24 HOUR AND event_time <= top) AS recent,
             count(*) FILTER (WHERE event_time > top - INTERVAL 48 HOUR AND event_time <= top - INTERVAL 24 HOUR)
               AS previous
      FROM c JOIN i ON c.itemid = i.itemid, t GROUP BY i.categoryid)
SELECT CAST(row_number() OVER (ORDER BY score DESC, recent DESC, categoryid) AS INTEGER) AS rank,
       categoryid, recent, previous, score
FROM (SELECT *, CAST(recent - previous AS DOUBLE) / (previous + 1) AS score FROM g)
"""
