"""Held-out quality of the propensity model and consistency checks of the
segmenting, recommending and forecasting jobs on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickwell import entrypoints as ep


def test_propensity_ranks_buyers_first(spark, sf001):
    scored = ep.purchase_propensity(spark, sf001).checkpoint()
    labels = {r.label for r in scored.select("label").distinct().collect()}
    assert labels <= {0, 1}
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    if labels == {0, 1}:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                            metricName="areaUnderROC").evaluate(scored)
        assert auc >= 0.6


def test_segments_cover_every_visitor_once(spark, sf001):
    seg = ep.visitor_segments(spark, sf001)
    summary = ep.visitor_summary(spark, sf001)
    assert seg.count() == summary.count() == seg.select("visitorid").distinct().count()
    rows = {r.segment: r.n for r in seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(rows) <= {"crawler", "buyer", "cart_user", "browser"}
    crawlers = {r.visitorid for r in ep.crawler_visitors(spark, sf001).collect()}
    assert {r.visitorid for r in seg.where("segment = 'crawler'").collect()} == crawlers
    wrong = seg.where("(segment = 'buyer' AND purchases = 0) OR (segment = 'browser' AND carts + purchases > 0)")
    assert wrong.count() == 0


def test_recommendations_are_new_ranked_items(spark, sf001):
    recs = ep.item_recommendations(spark, sf001).checkpoint()
    assert recs.groupBy("visitorid").agg(F.max("rank").alias("m")).where("m > 10").count() == 0
    assert recs.select("visitorid", "itemid").distinct().count() == recs.count()
    clean = ep.backfill_events(spark, sf001)
    bought = clean.where("event = 'transaction'").select("visitorid", "itemid")
    assert recs.join(bought, ["visitorid", "itemid"], "left_semi").count() == 0


def test_forecast_is_one_row_per_department_and_day(spark, sf001):
    fc = ep.demand_forecast(spark, sf001)
    assert fc.where("forecast_purchases < 0").count() == 0
    per = fc.groupBy("root_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("forecast_date").alias("d"))
    assert per.where("n != 7 OR d != 7").count() == 0
