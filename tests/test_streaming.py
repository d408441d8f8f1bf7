"""Streaming jobs: late rows and duplicates across deliveries, exactly-once
loading across restarts, the incremental upsert, and stream results equal to
the batch jobs.  Hand-built rows are made up for the tests."""

from __future__ import annotations

import os

from clickwell import entrypoints as ep
from clickwell.plans import events, serving
from clickwell.schemas import (BRONZE_EVENT_SCHEMA, BRONZE_PROPERTY_SCHEMA, CLEAN_EVENT_SCHEMA,
                               ITEM_PERFORMANCE_SCHEMA)
from clickwell.sources import raw, versions
from clickwell.sources.streams import table_stream
from clickwell.sources.workspace import Workspace
from clickwell.streaming import jobs
from tests.builders import BASE, BASE_MS, payload, records


def _minutes(df, col="event_time"):
    return sorted(int((r[0] - BASE).total_seconds() // 60) for r in df.select(col).collect())


def _deliver(spark, folder, minutes, start_seq):
    bodies = [payload(BASE_MS + m * 60000) for m in minutes]
    records(spark, bodies, start_seq=start_seq).coalesce(1).write.mode("append").parquet(folder)


def test_dedup_and_windows_across_deliveries(spark):
    ws = Workspace.under_checkpoint_dir(spark)
    folder = ws.landing("records")
    windows_path = ws.table("gold", "raw_window_counts")
    expected_clean = [[1, 6, 32], [1, 6, 23, 32], [1, 6, 23, 32, 90]]
    expected_windows = [{(0, 2), (5, 1)}, {(0, 2), (5, 1)}, {(0, 2), (5, 1), (20, 3), (30, 2)}]
    seq = 0
    for i, delivery in enumerate([[1, 1, 6, 32], [2, 21, 22, 23, 32], [90]]):
        _deliver(spark, folder, delivery, seq)
        seq += len(delivery)
        jobs.ingest_events(spark, folder, ws)
        jobs.clean_events(spark, ws)
        assert _minutes(jobs.read_table(spark, ws.silver_events, CLEAN_EVENT_SCHEMA)) == expected_clean[i]
        src = events.valid_events(table_stream(spark, ws.bronze_events, BRONZE_EVENT_SCHEMA)) \
            .withWatermark("event_time", "10 minutes")
        jobs.append_to_table(serving.item_performance_windows(src), windows_path, ws.checkpoint("raw_windows"))
        got = {(int((r.window.start - BASE).total_seconds() // 60), r.realtime_interactions)
               for r in jobs.read_table(spark, windows_path, ITEM_PERFORMANCE_SCHEMA).collect()}
        assert got == expected_windows[i]


def test_ingest_loads_each_record_once(spark):
    ws = Workspace.under_checkpoint_dir(spark)
    folder = ws.landing("records")
    _deliver(spark, folder, [1, 2, 3], 0)
    jobs.ingest_events(spark, folder, ws)
    jobs.ingest_events(spark, folder, ws)
    assert jobs.read_table(spark, ws.bronze_events, BRONZE_EVENT_SCHEMA).count() == 3
    _deliver(spark, folder, [4, 4], 3)
    jobs.ingest_events(spark, folder, ws)
    assert jobs.read_table(spark, ws.bronze_events, BRONZE_EVENT_SCHEMA).count() == 5


def _write_csv(folder, name, text):
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_ingest_keeps_text_and_loads_files_once(spark):
    ws = Workspace.under_checkpoint_dir(spark)
    landing = ws.landing("props")
    _write_csv(landing, "a.csv", 'timestamp,itemid,property,value\n'
                                 '1,10,p1,"x, y"\n2,10,p2,"say ""hi""\nnext"\n3,10,p3,\n4,10,p4,""\n'
                                 '5,10,p5,"čaj ü"\n,zz,p6,v\n')
    jobs.ingest_properties(spark, landing, ws)
    jobs.ingest_properties(spark, landing, ws)
    rows = {r.property: r for r in jobs.read_table(spark, ws.bronze_properties, BRONZE_PROPERTY_SCHEMA).collect()}
    assert len(rows) == 6
    assert rows["p1"].value == "x, y" and rows["p2"].value == 'say "hi"\nnext'
    assert rows["p3"].value is None and rows["p4"].value == "" and rows["p5"].value == "čaj ü"
    assert rows["p6"].timestamp is None and rows["p6"].itemid is None and rows["p1"].source_file == "a.csv"
    _write_csv(landing, "b.csv", "timestamp,itemid,property,value\n9,11,p1,z\n")
    jobs.ingest_properties(spark, landing, ws)
    assert jobs.read_table(spark, ws.bronze_properties, BRONZE_PROPERTY_SCHEMA).count() == 7


def test_upsert_merges_deliveries_and_replays_change_nothing(spark):
    ws = Workspace.under_checkpoint_dir(spark)
    landing = ws.landing("props")
    header = "timestamp,itemid,property,value\n"
    _write_csv(landing, "d1.csv", header + "200,1,p,b\n200,2,t,9\n100,3,n,a\n")
    jobs.ingest_properties(spark, landing, ws)
    jobs.upsert_properties(spark, ws)
    _write_csv(landing, "d2.csv", header + "100,1,p,a\n200,2,t,10\n200,3,n,\n,1,p,z\n")
    jobs.ingest_properties(spark, landing, ws)
    jobs.upsert_properties(spark, ws)
    before = versions.complete_versions(spark, ws.silver_properties)
    jobs.ingest_properties(spark, landing, ws)
    jobs.upsert_properties(spark, ws)
    assert versions.complete_versions(spark, ws.silver_properties) == before
    got = {(r.itemid, r.property): r.value for r in jobs.current_properties_table(spark, ws).collect()}
    assert got == {(1, "p"): "b", (2, "t"): "9", (3, "n"): None}


def test_refresh_catalog_twice_changes_nothing(spark, sf0001):
    ws = Workspace.under_checkpoint_dir(spark)
    landing_p, landing_c = ws.landing("props"), ws.landing("cats")
    header_p, header_c = "timestamp,itemid,property,value\n", "categoryid,parentid\n"
    _write_csv(landing_p, "p.csv", header_p + "1,1,categoryid,5\n1,2,categoryid,6\n")
    _write_csv(landing_c, "c.csv", header_c + "5,1\n5,2\n1,\n")
    first = jobs.refresh_catalog(spark, landing_p, landing_c, ws)
    assert sorted((r.itemid, r.parentid) for r in first.collect()) == [(1, 1), (1, 2), (2, None)]
    state = [versions.complete_versions(spark, p) for p in
             (ws.silver_categories, ws.silver_properties, ws.gold_products)]
    jobs.refresh_catalog(spark, landing_p, landing_c, ws)
    assert state == [versions.complete_versions(spark, p) for p in
                     (ws.silver_categories, ws.silver_properties, ws.gold_products)]


def test_backfill_replaces_and_stream_continues(spark):
    ws = Workspace.under_checkpoint_dir(spark)
    folder = ws.landing("records")
    _deliver(spark, folder, [1, 2, 3], 0)
    jobs.ingest_events(spark, folder, ws)
    jobs.clean_events(spark, ws)
    rebuilt = jobs.backfill_clean_events(spark, ws)
    assert _minutes(rebuilt) == [1, 2, 3]
    _deliver(spark, folder, [30], 3)
    jobs.ingest_events(spark, folder, ws)
    jobs.clean_events(spark, ws)
    assert _minutes(jobs.clean_event_table(spark, ws)) == [1, 2, 3, 30]


def test_rebuild_without_valid_rows_hides_nothing_later(spark):
    ws = Workspace.under_checkpoint_dir(spark)
    folder = ws.landing("records")
    records(spark, ["not json"]).coalesce(1).write.mode("append").parquet(folder)
    jobs.ingest_events(spark, folder, ws)
    assert jobs.backfill_clean_events(spark, ws).count() == 0
    _deliver(spark, folder, [5], 1)
    jobs.ingest_events(spark, folder, ws)
    jobs.clean_events(spark, ws)
    assert _minutes(jobs.clean_event_table(spark, ws)) == [5]


def test_rule_failures_are_reported_per_batch(spark):
    ws = Workspace.under_checkpoint_dir(spark)
    folder = ws.landing("records")
    bodies = [payload(BASE_MS), payload(BASE_MS + 1, visitor=None), payload(BASE_MS + 2, event="View"),
              "not json"]
    records(spark, bodies).coalesce(1).write.mode("append").parquet(folder)
    jobs.ingest_events(spark, folder, ws)
    q = jobs.clean_events(spark, ws)
    seen = [p["observedMetrics"]["event_rules"] for p in q.recentProgress
            if p.get("observedMetrics", {}).get("event_rules")]
    assert sum(m["rows"] for m in seen) == 4
    assert sum(m["valid_visitor_and_item"] for m in seen) == 2
    assert sum(m["valid_event_type"] for m in seen) == 2


def test_dashboard_reads_published_tables(spark, sf0001):
    from clickwell.sources.catalog_tables import publish
    from tests.compare import spark_rows
    ws = Workspace.under_checkpoint_dir(spark)
    jobs.run_event_streams(spark, raw.table_path(sf0001, "event_records"), ws)
    ep_catalog = ep.product_dimension(spark, sf0001)
    versions.write_version(ep.clean_categories(spark, sf0001), ws.silver_categories)
    versions.write_version(ep_catalog, ws.gold_products)
    jobs.refresh_serving(spark, ws)
    names = publish(spark, ws)
    assert {"serving.sales_funnel_summary", "serving.trending_products_leaderboard",
            "serving.user_activity_aggregates", "silver.transform_events"} <= set(names)
    funnel = versions.read_current(spark, ws.serving_funnel)
    assert spark_rows(spark.sql(serving.DASHBOARD_FUNNEL_ITEMS)) == spark_rows(serving.report_funnel_items(funnel))
    board = versions.read_current(spark, ws.serving_leaderboard)
    assert spark_rows(spark.sql(serving.DASHBOARD_LEADERBOARD)) == spark_rows(serving.report_leaderboard(board))
    totals = serving.report_activity_totals(jobs.activity_table(spark, ws))
    assert spark_rows(spark.sql(serving.DASHBOARD_ACTIVITY_TOTALS)) == spark_rows(totals)
    assert spark.table("silver.transform_events").count() == \
        jobs.read_table(spark, ws.silver_events, CLEAN_EVENT_SCHEMA).count()


def test_published_tables_move_without_a_gap(spark, sf0001):
    from clickwell.sources.catalog_tables import publish, table_overview
    empty, ws = Workspace.under_checkpoint_dir(spark), Workspace.under_checkpoint_dir(spark)
    assert {(r.comment != "", r.rows) for r in table_overview(spark, publish(spark, empty)).collect()} == {(True, 0)}
    versions.write_version(ep.sales_funnel(spark, sf0001), ws.serving_funnel)
    names = publish(spark, ws)
    held = spark.table("serving.sales_funnel_summary")     # a reader that started before the next version
    versions.write_version(ep.sales_funnel(spark, sf0001).limit(1), ws.serving_funnel)
    assert publish(spark, ws) == names and len(names) == 11
    assert held.count() == 3 and spark.table("serving.sales_funnel_summary").count() == 1


def test_stored_tables_feed_the_reports(spark, sf0001):
    shop = ep._shop(spark, sf0001)
    for job, root in ((ep.clean_categories, shop.silver_categories), (ep.current_properties, shop.silver_properties),
                      (ep.product_dimension, shop.gold_products), (ep.sales_funnel, shop.serving_funnel),
                      (ep.product_leaderboard, shop.serving_leaderboard)):
        rows = job(spark, sf0001).count()
        assert rows > 0 and versions.read_current(spark, root).count() == rows
    before = [versions.current_version(spark, root) for root in (shop.serving_funnel, shop.serving_leaderboard)]
    assert ep.report_funnel_items(spark, sf0001).count() == 3
    assert ep.report_leaderboard(spark, sf0001).count() == rows
    assert before == [versions.current_version(spark, root) for root in (shop.serving_funnel, shop.serving_leaderboard)]
