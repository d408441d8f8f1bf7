"""Physical-plan properties the jobs rely on at scale: filters and column
pruning reach the Parquet scan, the JSON body is parsed once, top-k cuts
happen before the shuffle, and per-visitor scans are windowed per key range."""

from __future__ import annotations

from clickwell import entrypoints as ep
from clickwell.plans import catalog, events, serving
from clickwell.sources import fs, raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_property_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(catalog.product_dimension(catalog.current_properties(raw.bronze_properties(spark, sf0001)),
                                           catalog.clean_categories(raw.bronze_categories(spark, sf0001))))
    assert "EqualTo(property,categoryid)" in plan


def test_payload_is_parsed_once_and_columns_are_pruned(spark, sf0001):
    bronze = raw.bronze_events(spark, sf0001)
    assert _plan(events.quarantine_events(bronze)).count("from_json(") == 1
    plan = _plan(serving.sales_funnel(events.clean_events(bronze)))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<data:binary>" in plan          # only the body is read


def test_top_k_is_cut_before_the_shuffle(spark, sf0001):
    plan = _plan(ep.top_items_per_event(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_visitor_scans_are_windowed_per_key_range(spark, sf0001):
    plan = _plan(ep.visitor_sessions(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_part" in line for line in windows)
