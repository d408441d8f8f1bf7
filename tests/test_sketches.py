"""Sketch estimates stay within their stated error of the exact counts and do
not depend on how the rows are split or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickwell import entrypoints as ep
from clickwell.functions.sketches import distinct_estimate
from clickwell.plans import serving


def _check(estimates, exact, keys, pairs):
    j = estimates.join(exact, keys)
    assert j.count() == exact.count()
    for est, true in pairs:
        rel = F.abs(F.col(est) - F.col(true)) / F.col(true)
        s = j.where(F.col(true) > 0).agg(F.max(rel).alias("worst"),
                                         F.avg((rel <= 0.15).cast("int")).alias("within")).first()
        assert s.worst <= 0.30 and s.within >= 0.99
        assert j.where((F.col(est) == 0) != (F.col(true) == 0)).count() == 0


def test_daily_and_reach_estimates(spark, sf001):
    clean = ep.backfill_events(spark, sf001).checkpoint()
    timed = clean.where("event_time IS NOT NULL")
    exact = timed.groupBy(F.to_date("event_time").alias("event_date"), "event").agg(
        F.count_distinct("visitorid").alias("xv"), F.count_distinct("itemid").alias("xi"))
    _check(serving.approx_daily_visitors(clean), exact, ["event_date", "event"],
           [("visitors_est", "xv"), ("items_est", "xi")])
    reach = clean.groupBy("itemid").agg(
        F.count_distinct("visitorid").alias("xv"),
        F.count_distinct(F.when(F.col("event") == "transaction", F.col("visitorid"))).alias("xb"))
    _check(serving.approx_item_reach(clean), reach, ["itemid"], [("visitors_est", "xv"), ("buyers_est", "xb")])


def test_streamed_traffic_estimates(spark, sf001):
    exact = serving.exact_user_activity(ep.backfill_events(spark, sf001)).select(
        "window_start", "event", F.col("event_count").alias("xc"), F.col("unique_visitors").alias("xv"),
        F.col("unique_items").alias("xi"))
    streamed = ep.user_activity(spark, sf001)
    assert streamed.join(exact, ["window_start", "event"]).where("event_count != xc").count() == 0
    _check(streamed, exact.join(streamed.select("window_start", "event"), ["window_start", "event"]),
           ["window_start", "event"], [("unique_visitors", "xv"), ("unique_items", "xi")])


def test_estimate_ignores_split_and_order(spark, sf001):
    clean = ep.backfill_events(spark, sf001).checkpoint()
    layouts = [clean, clean.coalesce(1), clean.repartition(5).orderBy(F.rand(3)), clean.orderBy("visitorid")]
    results = [sorted(df.groupBy("event").agg(distinct_estimate("visitorid").alias("e")).collect())
               for df in layouts]
    assert all(r == results[0] for r in results)
