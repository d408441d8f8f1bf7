"""Visitor and item behaviour: profiles, sessions, ordered funnels, baskets,
browsing transitions and audience growth.

Per-visitor sequences use the balanced ordered scans of
``clickwell.operators.ordered``: one crawler visitor makes about a tenth of all
events, so a window per visitor would put that tenth in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwell.functions.funnel import percent_half_up
from clickwell.plans import sql_common
from clickwell.operators.graph import stationary_rank
from clickwell.operators.ordered import with_previous, with_row_number, with_running_max
from clickwell.settings import SESSION_GAP_SECONDS


def _is(event: str) -> Column:
    return F.col("event") == event


def _timed(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("event_time").isNotNull())


def _seconds_between(later: str, earlier: str) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)).cast("double")


def visitor_summary(clean: DataFrame) -> DataFrame:
    """One profile row per visitor."""
    return clean.groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("addtocart")).alias("carts"),
        F.count_if(_is("transaction")).alias("purchases"),
        F.count_distinct("itemid").alias("items"),
        F.count_distinct(F.when(_is("transaction"), F.col("transactionid"))).alias("transactions"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct(F.to_date("event_time")).alias("active_days"))


def abandoned_carts(clean: DataFrame, hours: int = 24) -> DataFrame:
    """(visitor, item) pairs whose last cart addition is at least ``hours`` old
    (relative to the newest event) and not followed by a purchase of the item."""
    t = _timed(clean)
    top = t.agg(F.max("event_time")).scalar()
    carts = t.where(_is("addtocart")).groupBy("visitorid", "itemid").agg(
        F.max("event_time").alias("last_cart_time"), F.count(F.lit(1)).alias("carts"))
    bought = t.where(_is("transaction")).groupBy("visitorid", "itemid").agg(F.max("event_time").alias("_bought"))
    old = carts.where(F.col("last_cart_time") <= top - F.expr(f"INTERVAL {int(hours)} HOURS"))
    j = old.join(bought, ["visitorid", "itemid"], "left")
    return j.where(F.col("_bought").isNull() | (F.col("_bought") < F.col("last_cart_time"))) \
        .select("visitorid", "itemid", "last_cart_time", "carts")


def time_to_purchase(clean: DataFrame) -> DataFrame:
    """For each purchase row, the visitor's first view of the item at or before
    it and the seconds in between.  The earliest view overall is that view
    whenever it is not after the purchase, so one grouped minimum suffices."""
    t = _timed(clean)
    first_view = t.where(_is("view")).groupBy("visitorid", "itemid").agg(F.min("event_time").alias("_fv"))
    p = t.where(_is("transaction")).select("visitorid", "itemid", "transactionid",
                                           F.col("event_time").alias("purchase_time"))
    j = p.join(first_view, ["visitorid", "itemid"], "left")
    fv = F.when(F.col("_fv") <= F.col("purchase_time"), F.col("_fv"))
    return j.select("visitorid", "itemid", "transactionid", "purchase_time", fv.alias("first_view_time"),
                    F.when(fv.isNotNull(), _seconds_between("purchase_time", "_fv")).alias("seconds_to_purchase"))


# --- sessions --------------------------------------------------------------

def sessionized(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                partitions: int | None = None) -> DataFrame:
    """Timed clean events with ``session_start`` (time of the visitor's session
    start).  A session starts at a visitor's first event and at every event
    more than ``gap_seconds`` after the previous one; equal times share a
    session."""
    t = _timed(clean).select("visitorid", "itemid", "event", "event_time", "transactionid",
                             F.unix_micros("event_time").alias("_us"))
    prev = with_previous(t, ["visitorid"], ["_us"], ["_us"], partitions=partitions)
    starts = prev.withColumn("_start", F.when(
        F.col("prev__us").isNull() | (F.col("_us") - F.col("prev__us") > F.lit(gap_seconds * 1_000_000)),
        F.col("_us")))
    s = with_running_max(starts, ["visitorid"], "_us", "_start", "_session")
    return s.select("visitorid", "itemid", "event", "event_time", "transactionid",
                    F.timestamp_micros("_session").alias("session_start"))


def visitor_sessions(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                     partitions: int | None = None) -> DataFrame:
    """One row per visitor session with its span and activity counts."""
    s = sessionized(clean, gap_seconds, partitions)
    return s.groupBy("visitorid", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("addtocart")).alias("carts"),
        F.count_if(_is("transaction")).alias("purchases"),
        F.count_distinct("itemid").alias("items"))


def landing_items(clean: DataFrame) -> DataFrame:
    """Per item, the sessions that begin on it, those that end at once and those that buy anything.

    A session begins on the item of its earliest event, the least id among
    equal times."""
    sessions = sessionized(clean).groupBy("visitorid", "session_start").agg(
        F.min(F.struct("event_time", "itemid")).alias("_first"),
        F.count(F.lit(1)).alias("_events"), F.max(_is("transaction")).alias("_buys"))
    out = sessions.groupBy(F.col("_first.itemid").alias("itemid")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_events") == 1).alias("bounces"),
        F.count_if(F.col("_buys")).alias("buying_sessions"))
    return out.withColumns({"bounce_rate": F.col("bounces") / F.col("sessions"),
                            "buying_rate": F.col("buying_sessions") / F.col("sessions")})


#: Parts that the views of a session are dealt to when they meet its purchases.
_VIEW_PARTS = 16


def viewed_then_bought(clean: DataFrame) -> DataFrame:
    """Item pairs (viewed, then bought) within a session, with the share of the viewing sessions.

    Of each session and item only the first view and the last purchase count.
    A crawler's session can view most of the catalog, so its views are dealt
    to several tasks by item; the few purchases go to all of them.
    """
    unit = ["visitorid", "session_start"]
    items = sessionized(clean).groupBy(*unit, "itemid").agg(
        F.min(F.when(_is("view"), F.col("event_time"))).alias("_viewed"),
        F.max(F.when(_is("transaction"), F.col("event_time"))).alias("_bought")).checkpoint()
    views = items.where(F.col("_viewed").isNotNull())
    viewing = views.groupBy(F.col("itemid").alias("viewed_item")).agg(F.count(F.lit(1)).alias("viewing_sessions"))
    dealt = views.select(*unit, F.col("itemid").alias("viewed_item"), "_viewed",
                         F.pmod(F.hash("itemid"), F.lit(_VIEW_PARTS)).alias("_part"))
    bought = items.where(F.col("_bought").isNotNull()).select(
        *unit, F.col("itemid").alias("bought_item"), "_bought",
        F.explode(F.sequence(F.lit(0), F.lit(_VIEW_PARTS - 1))).alias("_part"))
    pairs = dealt.join(bought, [*unit, "_part"]).where(F.col("_viewed") < F.col("_bought")) \
        .groupBy("viewed_item", "bought_item").agg(F.count(F.lit(1)).alias("sessions"))
    return pairs.join(viewing, "viewed_item").select(
        "viewed_item", "bought_item", "sessions", "viewing_sessions",
        (F.col("sessions") / F.col("viewing_sessions")).alias("share"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Visitors by the week of their first event, and how many of them come back and buy in each later week.

    Events are first reduced to one row per visitor and week, so the busiest
    visitor has no more rows than there are weeks."""
    weeks = _timed(clean).groupBy("visitorid", F.to_date(F.date_trunc("week", "event_time")).alias("_week")) \
        .agg(F.max(_is("transaction")).alias("_buys"))
    first = F.min("_week").over(Window.partitionBy("visitorid"))
    rows = weeks.withColumn("cohort_week", first).groupBy(
        "cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("_buys")).alias("buyers"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return rows.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_since", "cohort_size", "active", "buyers",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def _ordered_stages(rows: DataFrame, unit: list[str]) -> DataFrame:
    """Per unit (visitor or session): reached view, then addtocart at or after
    the first view, then transaction at or after the first such addtocart.
    Two grouped passes and a join on the unit; no per-unit sort."""
    first_view = rows.where(_is("view")).groupBy(*unit).agg(F.min("event_time").alias("_fv"))
    j = rows.join(first_view, unit, "left")
    g = j.groupBy(*unit).agg(
        F.max(F.col("_fv").isNotNull()).alias("s1"),
        F.min(F.when(_is("addtocart") & (F.col("event_time") >= F.col("_fv")), F.col("event_time"))).alias("_fc"),
        F.max(F.when(_is("transaction"), F.col("event_time"))).alias("_lt"))
    return g.select(*unit, F.col("s1"), F.col("_fc").isNotNull().alias("s2"),
                    F.coalesce(F.col("_lt") >= F.col("_fc"), F.lit(False)).alias("s3"))


def _stage_rows(totals: DataFrame, count_name: str) -> DataFrame:
    return totals.select(F.explode(F.array(
        F.struct(F.lit(1).alias("funnel_stage"), F.lit("view").alias("stage_label"), F.col("c1").alias("n"),
                 F.lit(None).cast("long").alias("prev")),
        F.struct(F.lit(2).alias("funnel_stage"), F.lit("addtocart").alias("stage_label"), F.col("c2").alias("n"),
                 F.col("c1").alias("prev")),
        F.struct(F.lit(3).alias("funnel_stage"), F.lit("transaction").alias("stage_label"), F.col("c3").alias("n"),
                 F.col("c2").alias("prev")))).alias("s"), "total").select("s.*", "total") \
        .withColumnRenamed("n", count_name)


def session_funnel(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                   partitions: int | None = None) -> DataFrame:
    """Ordered funnel over sessions: view, then cart, then purchase."""
    s = sessionized(clean, gap_seconds, partitions)
    units = _ordered_stages(s, ["visitorid", "session_start"])
    totals = units.agg(F.count(F.lit(1)).alias("total"), F.count_if("s1").alias("c1"),
                       F.count_if("s2").alias("c2"), F.count_if("s3").alias("c3"))
    rows = _stage_rows(totals, "sessions")
    step = F.when(F.col("funnel_stage") == 1, F.when(F.col("sessions") > 0, F.lit(1.0))) \
        .otherwise(F.when(F.col("prev") > 0, F.col("sessions") / F.col("prev")))
    return rows.select("funnel_stage", "stage_label", "sessions",
                       F.when(F.col("total") > 0, F.col("sessions") / F.col("total")).cast("double")
                       .alias("share_of_sessions"),
                       step.cast("double").alias("step_rate"))


def visitor_funnel(clean: DataFrame) -> DataFrame:
    """Ordered funnel over visitors across all history."""
    units = _ordered_stages(_timed(clean), ["visitorid"])
    totals = units.agg(F.count(F.lit(1)).alias("total"), F.count_if("s1").alias("c1"),
                       F.count_if("s2").alias("c2"), F.count_if("s3").alias("c3"))
    rows = _stage_rows(totals, "visitors")
    first = F.max(F.when(F.col("funnel_stage") == 1, F.col("visitors"))).over(Window.partitionBy())
    return rows.select("funnel_stage", "stage_label", "visitors",
                       percent_half_up(F.col("visitors"), first).alias("rate_from_view"))


# --- purchases ---------------------------------------------------------------

def _purchases(clean: DataFrame) -> DataFrame:
    return clean.where(_is("transaction") & F.col("transactionid").isNotNull())


def repeat_buyers(clean: DataFrame) -> DataFrame:
    """Visitors with at least two distinct transactions and their purchase span."""
    p = _timed(_purchases(clean))
    g = p.groupBy("visitorid").agg(
        F.count_distinct("transactionid").alias("transactions"),
        F.count_distinct("itemid").alias("items"),
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"))
    return g.where(F.col("transactions") >= 2).withColumn(
        "days_between", (_seconds_between("last_purchase", "first_purchase") / 86400.0).cast("double"))


def transaction_baskets(clean: DataFrame) -> DataFrame:
    """One row per transaction id: its visitors, sorted distinct items and span."""
    p = _purchases(clean)
    return p.groupBy("transactionid").agg(
        F.count_distinct("visitorid").alias("visitors"),
        F.min("visitorid").alias("visitorid"),
        F.sort_array(F.collect_set("itemid")).alias("items"),
        F.count_distinct("itemid").alias("item_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))


def basket_pairs(clean: DataFrame) -> DataFrame:
    """Item pairs bought under one transaction id, with support and confidence.

    Pairs come from a self-join of distinct (transaction, item) rows on the
    transaction id, so each basket yields exactly the pairs it contains."""
    lines = _purchases(clean).select("transactionid", "itemid").distinct()
    sizes = lines.groupBy("transactionid").agg(F.count(F.lit(1)).alias("_size"))
    multi = sizes.where(F.col("_size") >= 2).agg(F.count(F.lit(1))).scalar()
    per_item = lines.groupBy("itemid").agg(F.count(F.lit(1)).alias("_baskets"))
    a = lines.select("transactionid", F.col("itemid").alias("item_a"))
    b = lines.select("transactionid", F.col("itemid").alias("item_b"))
    pairs = a.join(b, "transactionid").where(F.col("item_a") < F.col("item_b")) \
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    ca = per_item.select(F.col("itemid").alias("item_a"), F.col("_baskets").alias("_ca"))
    cb = per_item.select(F.col("itemid").alias("item_b"), F.col("_baskets").alias("_cb"))
    out = pairs.join(ca, "item_a").join(cb, "item_b")
    return out.select("item_a", "item_b", "baskets",
                      (F.col("baskets") / multi).cast("double").alias("support"),
                      (F.col("baskets") / F.col("_ca")).cast("double").alias("confidence_a_to_b"),
                      (F.col("baskets") / F.col("_cb")).cast("double").alias("confidence_b_to_a"))


# --- browsing ----------------------------------------------------------------

def view_transitions(clean: DataFrame, max_gap_seconds: int = 30 * 60,
                     partitions: int | None = None) -> DataFrame:
    """Counts of a visitor's consecutive views going from one item to another
    within ``max_gap_seconds``."""
    v = _timed(clean).where(_is("view")).select(
        "visitorid", "itemid", F.unix_micros("event_time").alias("_us"))
    p = with_previous(v, ["visitorid"], ["_us", "itemid"], ["_us", "itemid"], partitions=partitions)
    t = p.where(F.col("prev_itemid").isNotNull() & (F.col("prev_itemid") != F.col("itemid"))
                & (F.col("_us") - F.col("prev__us") <= F.lit(max_gap_seconds * 1_000_000)))
    return t.groupBy(F.col("prev_itemid").alias("from_item"), F.col("itemid").alias("to_item")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("visitorid").alias("visitors"))


def repeat_view_rate(clean: DataFrame, within_hours: int = 24, partitions: int | None = None) -> DataFrame:
    """Per UTC day: visitors who viewed something, and how many of them viewed
    an item again within ``within_hours`` of their previous view of it."""
    v = _timed(clean).where(_is("view")).select(
        "visitorid", "itemid", "event_time", F.unix_micros("event_time").alias("_us"))
    p = with_previous(v, ["visitorid", "itemid"], ["_us"], ["_us"], partitions=partitions)
    repeat = F.col("prev__us").isNotNull() & (F.col("_us") - F.col("prev__us") <= F.lit(within_hours * 3_600_000_000))
    days = p.groupBy("visitorid", F.to_date("event_time").alias("event_date")).agg(F.max(repeat).alias("_repeat"))
    g = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("viewers"),
                                       F.count_if("_repeat").alias("repeat_viewers"))
    return g.withColumn("repeat_rate", (F.col("repeat_viewers") / F.col("viewers")).cast("double"))


def related_items(transitions: DataFrame) -> DataFrame:
    """Every pair of items that browsing connects, in both directions, with the
    cosine of undirected transition counts."""
    both = transitions.select(F.col("from_item").alias("a"), F.col("to_item").alias("b"), "transitions") \
        .unionByName(transitions.select(F.col("to_item").alias("a"), F.col("from_item").alias("b"), "transitions"))
    co = both.groupBy("a", "b").agg(F.sum("transitions").cast("long").alias("co"))
    deg = co.groupBy("a").agg(F.sum("co").alias("_deg"))
    scored = co.join(deg, "a").join(deg.select(F.col("a").alias("b"), F.col("_deg").alias("_degb")), "b") \
        .withColumn("similarity", (F.col("co") / F.sqrt(F.col("_deg").cast("double") * F.col("_degb"))).cast("double"))
    return scored.select(F.col("a").alias("itemid"), F.col("b").alias("neighbor"), "co", "similarity")


def similar_items(transitions: DataFrame, k: int = 10) -> DataFrame:
    """For each item, the ``k`` items most related by browsing."""
    w = Window.partitionBy("itemid").orderBy(F.desc("similarity"), F.desc("co"), F.asc("neighbor"))
    ranked = related_items(transitions).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("itemid", "rank", "neighbor", "co", "similarity")


def item_transition_rank(transitions: DataFrame, damping: float = 0.85,
                         partitions: int | None = None) -> DataFrame:
    """Stationary importance of items on the weighted view-transition graph,
    ranked by score (then itemid)."""
    scores = stationary_rank(transitions, "from_item", "to_item", "transitions", damping=damping)
    keyed = scores.select(F.col("node").alias("itemid"), "score", (-F.col("score")).alias("_k0"))
    ranked = with_row_number(keyed, [], ["_k0", "itemid"], "rank", partitions=partitions)
    return ranked.select("itemid", "score", "rank")


# --- audience ----------------------------------------------------------------

def daily_visitors(clean: DataFrame) -> DataFrame:
    """Active, new, returning and buying visitors per UTC day."""
    t = _timed(clean)
    days = t.groupBy("visitorid", F.to_date("event_time").alias("event_date")).agg(
        F.max(_is("transaction")).alias("_bought"))
    first = days.groupBy("visitorid").agg(F.min("event_date").alias("_first"))
    j = days.join(first, "visitorid")
    g = j.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("event_date") == F.col("_first")).alias("new"),
        F.count_if("_bought").alias("buyers"))
    return g.select("event_date", "active", "new", (F.col("active") - F.col("new")).alias("returning"), "buyers")


def crawler_visitors(clean: DataFrame, volume_factor: int = 100, min_view_share: float = 0.95) -> DataFrame:
    """Visitors with at least ``volume_factor`` times the median visitor's
    events and nearly only views.

    The median is exact and found from the distribution of per-visitor event
    counts (one row per distinct count), so no task sorts all visitors."""
    per = clean.groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("view")).alias("_views"),
        F.count_distinct("itemid").alias("items"))
    dist = per.groupBy("events").agg(F.count(F.lit(1)).alias("_visitors"))
    w = Window.orderBy("events").rowsBetween(Window.unboundedPreceding, 0)
    cum = dist.select("events", F.sum("_visitors").over(w).alias("_cum"),
                      F.sum("_visitors").over(Window.partitionBy()).alias("_all"))
    median = cum.where(F.col("_cum") * 2 >= F.col("_all")).agg(F.min("events")).scalar()
    total = clean.agg(F.count(F.lit(1))).scalar()
    flagged = per.withColumn("view_share", (F.col("_views") / F.col("events")).cast("double")) \
        .where((F.col("events") >= median * volume_factor) & (F.col("view_share") >= min_view_share))
    return flagged.select("visitorid", "events", "view_share", "items",
                          (F.col("events") / total).cast("double").alias("share_of_all"))


def new_items_daily(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Items seen for the first time each day, their events that day, and how
    many of them the catalog describes."""
    t = _timed(clean)
    per_day = t.groupBy("itemid", F.to_date("event_time").alias("event_date")).agg(F.count(F.lit(1)).alias("_n"))
    first = per_day.groupBy("itemid").agg(F.min("event_date").alias("event_date"))
    described = current.select("itemid").distinct().withColumn("_described", F.lit(True))
    j = first.join(per_day, ["itemid", "event_date"]).join(described, "itemid", "left")
    return j.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("new_items"),
        F.sum("_n").cast("long").alias("first_day_events"),
        F.count_if(F.coalesce("_described", F.lit(False))).alias("described_items"))


def undescribed_items(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Items in clean events with no current property at all."""
    g = clean.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("visitorid").alias("visitors"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return g.join(current.select("itemid").distinct(), "itemid", "left_anti")


# --- reference SQL (DuckDB) over the raw tables ------------------------------------

_CLEAN = sql_common.CLEAN_EVENTS_SQL
_TIMED = f"(SELECT * FROM ({_CLEAN}) WHERE event_time IS NOT NULL)"

VISITOR_SUMMARY_SQL = f"""
SELECT visitorid, count(*) AS events, count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'addtocart') AS carts, count(*) FILTER (WHERE event = 'transaction') AS purchases,
       count(DISTINCT itemid) AS items, count(DISTINCT transactionid) FILTER (WHERE event = 'transaction') AS transactions,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM ({_CLEAN}) GROUP BY visitorid
"""

ABANDONED_CARTS_SQL = f"""
WITH c AS {_TIMED}, t AS (SELECT max(event_time) AS top FROM c),
carts AS (SELECT visitorid, itemid, max(event_time) AS last_cart_time, count(*) AS carts
          FROM c WHERE event = 'addtocart' GROUP BY ALL)
SELECT visitorid, itemid, last_cart_time, carts FROM carts, t
WHERE last_cart_time <= top - INTERVAL 24 HOUR
  AND NOT EXISTS (SELECT 1 FROM c p WHERE p.event = 'transaction' AND p.visitorid = carts.visitorid
                  AND p.itemid = carts.itemid AND p.event_time >= carts.last_cart_time)
"""

TIME_TO_PURCHASE_SQL = f"""
WITH c AS {_TIMED}
SELECT *, (epoch_us(purchase_time) - epoch_us(first_view_time)) / 1e6 AS seconds_to_purchase FROM (
  SELECT p.visitorid, p.itemid, p.transactionid, p.event_time AS purchase_time,
         (SELECT min(v.event_time) FROM c v WHERE v.event = 'view' AND v.visitorid = p.visitorid
            AND v.itemid = p.itemid AND v.event_time <= p.event_time) AS first_view_time
  FROM c p WHERE p.event = 'transaction')
"""

_SESSIONS = f"""
SELECT *, max(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN event_time END)
            OVER (PARTITION BY visitorid ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS session_start
FROM (SELECT *, lag(event_time) OVER (PARTITION BY visitorid ORDER BY event_time) AS prev FROM {_TIMED})
"""

VISITOR_SESSIONS_SQL = f"""
SELECT visitorid, session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event = 'view') AS views, count(*) FILTER (WHERE event = 'addtocart') AS carts,
       count(*) FILTER (WHERE event = 'transaction') AS purchases, count(DISTINCT itemid) AS items
FROM ({_SESSIONS}) GROUP BY visitorid, session_start
"""

LANDING_ITEMS_SQL = f"""
SELECT itemid, sessions, bounces, buying_sessions, CAST(bounces AS DOUBLE) / sessions AS bounce_rate,
       CAST(buying_sessions AS DOUBLE) / sessions AS buying_rate
FROM (SELECT itemid, count(*) AS sessions, count(*) FILTER (WHERE events = 1) AS bounces,
             count(*) FILTER (WHERE buys) AS buying_sessions
      FROM (SELECT (min((event_time, itemid)))[2] AS itemid, count(*) AS events, bool_or(event = 'transaction') AS buys
            FROM ({_SESSIONS}) GROUP BY visitorid, session_start)
      GROUP BY itemid)
"""

VIEWED_THEN_BOUGHT_SQL = f"""
WITH s AS (SELECT * FROM ({_SESSIONS})),
v AS (SELECT visitorid, session_start, itemid, min(event_time) AS viewed FROM s WHERE event = 'view' GROUP BY ALL),
b AS (SELECT visitorid, session_start, itemid, max(event_time) AS bought FROM s WHERE event = 'transaction'
      GROUP BY ALL),
n AS (SELECT itemid, count(*) AS viewing_sessions FROM v GROUP BY itemid)
SELECT v.itemid AS viewed_item, b.itemid AS bought_item, count(*) AS sessions,
       max(viewing_sessions) AS viewing_sessions, CAST(count(*) AS DOUBLE) / max(viewing_sessions) AS share
FROM v JOIN b ON v.visitorid = b.visitorid AND v.session_start = b.session_start AND viewed < bought
JOIN n ON n.itemid = v.itemid
GROUP BY v.itemid, b.itemid
"""

COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT visitorid, CAST(date_trunc('week', event_time) AS DATE) AS week, event
           FROM ({sql_common.CLEAN_EVENTS_SQL}) WHERE event_time IS NOT NULL),
c AS (SELECT visitorid, min(week) AS cohort_week FROM w GROUP BY visitorid),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, max(cohort_size) AS cohort_size,
       count(DISTINCT visitorid) AS active, count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS buyers,
       CAST(count(DISTINCT visitorid) AS DOUBLE) / max(cohort_size) AS retention
FROM w JOIN c USING (visitorid) JOIN n USING (cohort_week) GROUP BY 1, 2
"""


def _stages_sql(rows: str, unit: str) -> str:
    """Per unit: reached view; cart at or after the first view; purchase at
    or after the first such cart."""
    return f"""
SELECT {unit}, fv IS NOT NULL AS s1, fc IS NOT NULL AS s2, coalesce(lt >= fc, false) AS s3
FROM (SELECT {unit}, fv,
             min(event_time) FILTER (WHERE event = 'addtocart' AND event_time >= fv) AS fc,
             max(event_time) FILTER (WHERE event = 'transaction') AS lt
      FROM ({rows}) r
      JOIN (SELECT {unit}, min(event_time) FILTER (WHERE event = 'view') AS fv FROM ({rows}) GROUP BY ALL) f
      USING ({unit})
      GROUP BY ALL)
"""


SESSION_FUNNEL_SQL = f"""
WITH u AS ({_stages_sql(_SESSIONS, "visitorid, session_start")}),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE s1) AS c1, count(*) FILTER (WHERE s2) AS c2,
             count(*) FILTER (WHERE s3) AS c3 FROM u)
SELECT funnel_stage, stage_label, sessions, CASE WHEN total > 0 THEN CAST(sessions AS DOUBLE) / total END
         AS share_of_sessions,
       CASE WHEN funnel_stage = 1 THEN CASE WHEN sessions > 0 THEN 1.0 END
            WHEN prev > 0 THEN CAST(sessions AS DOUBLE) / prev END AS step_rate
FROM (SELECT 1 AS funnel_stage, 'view' AS stage_label, c1 AS sessions, NULL AS prev, total FROM t
      UNION ALL SELECT 2, 'addtocart', c2, c1, total FROM t
      UNION ALL SELECT 3, 'transaction', c3, c2, total FROM t)
"""

VISITOR_FUNNEL_SQL = f"""
WITH u AS ({_stages_sql(_TIMED, "visitorid")}),
t AS (SELECT count(*) FILTER (WHERE s1) AS c1, count(*) FILTER (WHERE s2) AS c2,
             count(*) FILTER (WHERE s3) AS c3 FROM u)
SELECT funnel_stage, stage_label, visitors, {sql_common.percent_sql("visitors", "c1")} AS rate_from_view
FROM (SELECT 1 AS funnel_stage, 'view' AS stage_label, c1 AS visitors, c1 FROM t
      UNION ALL SELECT 2, 'addtocart', c2, c1 FROM t UNION ALL SELECT 3, 'transaction', c3, c1 FROM t)
"""

REPEAT_BUYERS_SQL = f"""
SELECT *, (epoch_us(last_purchase) - epoch_us(first_purchase)) / 1e6 / 86400.0 AS days_between FROM (
  SELECT visitorid, count(DISTINCT transactionid) AS transactions, count(DISTINCT itemid) AS items,
         min(event_time) AS first_purchase, max(event_time) AS last_purchase
  FROM {_TIMED} WHERE event = 'transaction' AND transactionid IS NOT NULL GROUP BY visitorid)
WHERE transactions >= 2
"""

TRANSACTION_BASKETS_SQL = f"""
SELECT transactionid, count(DISTINCT visitorid) AS visitors, min(visitorid) AS visitorid,
       list_sort(list_distinct(list(itemid))) AS items, count(DISTINCT itemid) AS item_count,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ({_CLEAN}) WHERE event = 'transaction' AND transactionid IS NOT NULL GROUP BY transactionid
"""

BASKET_PAIRS_SQL = f"""
WITH l AS (SELECT DISTINCT transactionid, itemid FROM ({_CLEAN})
           WHERE event = 'transaction' AND transactionid IS NOT NULL),
m AS (SELECT count(*) AS multi FROM (SELECT transactionid FROM l GROUP BY 1 HAVING count(*) >= 2)),
per AS (SELECT itemid, count(*) AS n FROM l GROUP BY itemid),
p AS (SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS baskets
      FROM l a JOIN l b ON a.transactionid = b.transactionid AND a.itemid < b.itemid GROUP BY ALL)
SELECT item_a, item_b, baskets, CAST(baskets AS DOUBLE) / multi AS support,
       CAST(baskets AS DOUBLE) / pa.n AS confidence_a_to_b, CAST(baskets AS DOUBLE) / pb.n AS confidence_b_to_a
FROM p, m, per pa, per pb WHERE pa.itemid = p.item_a AND pb.itemid = p.item_b
"""

VIEW_TRANSITIONS_SQL = f"""
SELECT prev_item AS from_item, itemid AS to_item, count(*) AS transitions, count(DISTINCT visitorid) AS visitors
FROM (SELECT *, lag(itemid) OVER w AS prev_item, lag(event_time) OVER w AS prev_time
      FROM {_TIMED} WHERE event = 'view' WINDOW w AS (PARTITION BY visitorid ORDER BY event_time, itemid))
WHERE prev_item IS NOT NULL AND prev_item <> itemid AND epoch_us(event_time) - epoch_us(prev_time) <= 1800000000
GROUP BY ALL
"""

SIMILAR_ITEMS_SQL = f"""
WITH t AS ({VIEW_TRANSITIONS_SQL}),
co AS (SELECT a, b, CAST(sum(n) AS BIGINT) AS co FROM (
         SELECT from_item AS a, to_item AS b, transitions AS n FROM t
         UNION ALL SELECT to_item, from_item, transitions FROM t) GROUP BY a, b),
deg AS (SELECT a, sum(co) AS d FROM co GROUP BY a)
SELECT itemid, rank, neighbor, co, similarity FROM (
  SELECT co.a AS itemid, co.b AS neighbor, co.co, co.co / sqrt(da.d * db.d) AS similarity,
         CAST(row_number() OVER (PARTITION BY co.a ORDER BY co.co / sqrt(da.d * db.d) DESC, co.co DESC, co.b)
              AS INTEGER) AS rank
  FROM co JOIN deg da ON co.a = da.a JOIN deg db ON co.b = db.a)
WHERE rank <= 10
"""

DAILY_VISITORS_SQL = f"""
WITH d AS (SELECT visitorid, CAST(event_time AS DATE) AS event_date, bool_or(event = 'transaction') AS bought
           FROM {_TIMED} GROUP BY ALL),
f AS (SELECT visitorid, min(event_date) AS first_day FROM d GROUP BY visitorid)
SELECT event_date, count(*) AS active, count(*) FILTER (WHERE event_date = first_day) AS new,
       count(*) - count(*) FILTER (WHERE event_date = first_day) AS returning,
       count(*) FILTER (WHERE bought) AS buyers
FROM d JOIN f USING (visitorid) GROUP BY event_date
"""

CRAWLER_VISITORS_SQL = f"""
WITH per AS (SELECT visitorid, count(*) AS events, count(*) FILTER (WHERE event = 'view') AS views,
                    count(DISTINCT itemid) AS items FROM ({_CLEAN}) GROUP BY visitorid),
med AS (SELECT events AS m FROM (SELECT events, row_number() OVER (ORDER BY events) AS rk,
                                        count(*) OVER () AS n FROM per) WHERE rk = (n + 1) // 2),
tot AS (SELECT count(*) AS total FROM ({_CLEAN}))
SELECT visitorid, events, CAST(views AS DOUBLE) / events AS view_share, items,
       CAST(events AS DOUBLE) / total AS share_of_all
FROM per, med, tot WHERE events >= 100 * m AND CAST(views AS DOUBLE) / events >= 0.95
"""

NEW_ITEMS_DAILY_SQL = f"""
WITH d AS (SELECT itemid, CAST(event_time AS DATE) AS event_date, count(*) AS n FROM {_TIMED} GROUP BY ALL),
f AS (SELECT itemid, min(event_date) AS event_date FROM d GROUP BY itemid),
described AS (SELECT DISTINCT itemid FROM ({sql_common.CURRENT_PROPERTIES_SQL}))
SELECT f.event_date, count(*) AS new_items, CAST(sum(d.n) AS BIGINT) AS first_day_events,
       count(*) FILTER (WHERE f.itemid IN (SELECT itemid FROM described)) AS described_items
FROM f JOIN d USING (itemid, event_date) GROUP BY f.event_date
"""

UNDESCRIBED_ITEMS_SQL = f"""
SELECT itemid, count(*) AS events, count(DISTINCT visitorid) AS visitors, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM ({_CLEAN}) WHERE itemid NOT IN (SELECT DISTINCT itemid FROM ({sql_common.CURRENT_PROPERTIES_SQL}))
GROUP BY itemid
"""

REPEAT_VIEW_RATE_SQL = f"""
WITH v AS (SELECT visitorid, itemid, event_time,
                  lag(event_time) OVER (PARTITION BY visitorid, itemid ORDER BY event_time) AS prev
           FROM {_TIMED} WHERE event = 'view'),
d AS (SELECT visitorid, CAST(event_time AS DATE) AS event_date,
             bool_or(prev IS NOT NULL AND epoch_us(event_time) - epoch_us(prev) <= 86400000000) AS rep
      FROM v GROUP BY ALL)
SELECT event_date, count(*) AS viewers, count(*) FILTER (WHERE rep) AS repeat_viewers,
       CAST(count(*) FILTER (WHERE rep) AS DOUBLE) / count(*) AS repeat_rate
FROM d GROUP BY event_date
"""
