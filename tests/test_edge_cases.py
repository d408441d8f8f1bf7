"""Hand-built cases for the rules that are easy to get wrong.  Inputs are made
up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickwell.functions.parsing import strict_int
from clickwell.plans import catalog, events, serving
from tests.builders import BASE_MS, bronze, category_lines, payload, property_lines


def _clean(spark, bodies):
    return events.clean_events(bronze(spark, bodies))


def test_strict_int_accepts_only_whole_numbers(spark):
    texts = ["12", " 12 ", "12.0", "", "abc", "3000000000", "-7", "+5", None, "\t8\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_int("t")).collect()]
    assert got == [12, 12, None, None, None, None, -7, 5, None, 8]


def test_funnel_rates(spark):
    bodies = [payload(BASE_MS + i, visitor=str(i), event="view") for i in range(3)]
    bodies += [payload(BASE_MS + 10 + i, visitor=str(i), event="addtocart") for i in range(2)]
    bodies += [payload(BASE_MS + 20, visitor="1", event="transaction", txn="5")]
    rows = serving.sales_funnel(_clean(spark, bodies)).collect()
    assert [(r.event, r.funnel_stage, r.stage_label, r.conversion_rate_from_view) for r in rows] == [
        ("view", 1, "1. View", 100.0), ("addtocart", 2, "2. Add to Cart", 66.67),
        ("transaction", 3, "3. Transaction", 33.33)]


def test_funnel_without_views(spark):
    rows = serving.sales_funnel(_clean(spark, [payload(BASE_MS, event="transaction", txn="1")])).collect()
    assert [(r.event, r.conversion_rate_from_view) for r in rows] == [("transaction", 0.0)]


def test_rate_rounds_exact_halves_up(spark):
    # 23 / 4000 * 100 = 0.575 exactly, which rounds up to 0.58
    from clickwell.functions.funnel import percent_half_up
    df = spark.createDataFrame([(23, 4000), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(percent_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [0.58, 33.33, 66.67, 0.0]


def test_near_duplicates_and_copies(spark):
    bodies = [payload(BASE_MS), payload(BASE_MS), payload(BASE_MS + 1)]
    assert _clean(spark, bodies).count() == 2


def test_bad_payloads_are_dropped(spark):
    bodies = ['{"timestamp": 1, "visitorid": "1"', "plain text", "", "[1, 2]", "{}",
              payload(BASE_MS, event="View"), payload(BASE_MS, event="signup"), payload(BASE_MS, event=None),
              payload(BASE_MS, visitor=None), payload(BASE_MS, item="12.0")]
    assert _clean(spark, bodies).count() == 0


def test_quoted_timestamp_is_kept_without_time(spark):
    rows = _clean(spark, ['{"timestamp": "1", "visitorid": "3", "event": "view", "itemid": 4}']).collect()
    assert len(rows) == 1 and rows[0].timestamp is None and rows[0].event_time is None
    assert (rows[0].visitorid, rows[0].itemid) == (3, 4)


def test_ids_as_numbers_or_text(spark):
    rows = _clean(spark, ['{"timestamp": 5, "visitorid": 7, "event": "view", "itemid": " 9 ", "extra": [1]}']) \
        .collect()
    assert (rows[0].visitorid, rows[0].itemid, rows[0].timestamp) == (7, 9, 5)


def test_rule_reasons(spark):
    bodies = ["not json", payload(BASE_MS, visitor=None), payload(BASE_MS, item="x"),
              payload(BASE_MS, event="search"), payload(BASE_MS)]
    rows = events.quarantine_events(bronze(spark, bodies)).orderBy("sequenceNumber").collect()
    assert [r.reason for r in rows] == ["unparsed", "missing_visitor", "missing_item", "bad_event_type"]


def _current(spark, rows):
    return {(r.itemid, r.property): r.value
            for r in catalog.current_properties(property_lines(spark, rows)).collect()}


def test_latest_change_wins_whatever_the_order(spark):
    assert _current(spark, [(200, 1, "p", "b"), (100, 1, "p", "a")]) == {(1, "p"): "b"}


def test_tied_changes_take_the_greatest_value(spark):
    assert _current(spark, [(200, 1, "p", "9"), (200, 1, "p", "10")]) == {(1, "p"): "9"}
    assert _current(spark, [(200, 1, "p", None), (200, 1, "p", "x")]) == {(1, "p"): "x"}


def test_newer_null_replaces_and_invalid_lines_are_ignored(spark):
    assert _current(spark, [(100, 1, "p", "a"), (200, 1, "p", None)]) == {(1, "p"): None}
    assert _current(spark, [(100, 1, "p", "a"), (None, 1, "p", "b"), (300, None, "p", "c"),
                            (300, 1, None, "d")]) == {(1, "p"): "a"}


def test_property_names_are_case_sensitive(spark):
    assert _current(spark, [(1, 1, "p790", "a"), (2, 1, "P790", "b")]) == {(1, "p790"): "a", (1, "P790"): "b"}


def test_clean_categories(spark):
    lines = category_lines(spark, [(1, None), (1, None), (2, 1), (2, 1), (None, 1)])
    got = sorted((r.categoryid, r.parentid) for r in catalog.clean_categories(lines).collect())
    assert got == [(1, None), (2, 1)]


def test_unknown_and_bad_categories_stay(spark):
    props = catalog.current_properties(property_lines(spark, [(1, 1, "categoryid", "99"),
                                                              (1, 2, "categoryid", "abc"),
                                                              (1, 3, "available", "1")]))
    cats = catalog.clean_categories(category_lines(spark, [(5, 1)]))
    got = sorted((r.itemid, r.categoryid, r.parentid) for r in catalog.product_dimension(props, cats).collect())
    assert got == [(1, 99, None), (2, None, None)]


def test_two_parents_fan_out(spark):
    props = catalog.current_properties(property_lines(spark, [(1, 7, "categoryid", "5")]))
    cats = catalog.clean_categories(category_lines(spark, [(5, 1), (5, 2)]))
    dims = catalog.product_dimension(props, cats)
    assert dims.count() == 2
    clean = _clean(spark, [payload(BASE_MS, item="7"), payload(BASE_MS, item="8")])
    board = serving.product_leaderboard(clean, dims, cats, partitions=3).collect()
    mine = sorted((r.parentid, r.parent_categoryid, r.rank) for r in board if r.itemid == 7)
    assert mine == [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 4)]
    other = [r for r in board if r.itemid == 8]
    assert len(other) == 1 and other[0].categoryid is None and other[0].rank == 5


def test_ancestry_survives_loops(spark):
    cats = catalog.clean_categories(category_lines(spark, [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 6),
                                                           (7, 99)]))
    got = {(r.categoryid, r.ancestorid): r.distance for r in catalog.category_ancestry(cats).collect()}
    assert got[(3, 1)] == 2 and got[(3, 2)] == 1
    assert got[(4, 4)] == 2 and got[(6, 6)] == 1 and got[(7, 99)] == 1
    depth = {r.categoryid: (r.depth, r.root_id, r.in_loop) for r in catalog.category_depth(cats).collect()}
    assert depth[1] == (0, 1, False) and depth[3] == (2, 1, False)
    assert depth[4] == (None, None, True) and depth[6] == (None, None, True)


def test_only_one_json_object_is_a_payload(spark):
    """Broken bodies and times are made up for the test."""
    from clickwell.functions.parsing import epoch_ms_to_timestamp, is_json_object, parse_payload

    good = '{"timestamp": 1714521600000, "event": "view", "itemid": 7}'
    bodies = [good, good + good, good + " junk", good.replace('"', "'"), "", "[]", "null", '{"timestamp": 1714521600000000000, "event": "view"}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").select("i", is_json_object("body").alias("ok"), parse_payload("body").alias("p")) \
        .select("i", "ok", "p.event", epoch_ms_to_timestamp("p.timestamp").alias("at")).orderBy("i").collect()
    assert [r.ok for r in rows] == [True, False, False, False, False, False, False, True]
    assert [r.event for r in rows] == ["view", *[None] * 6, "view"]
    assert rows[0]["at"] is not None and rows[7]["at"] is None
