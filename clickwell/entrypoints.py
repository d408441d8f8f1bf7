"""Entry points: every job as a function of (spark, tables_dir).

``tables_dir`` is a folder with the raw inputs as Parquet datasets
(``event_records.parquet``, ``property_changes.parquet``,
``category_edges.parquet``).  Batch reports read them as bronze rows and build
the clean tables they need in the same plan; streaming jobs run real
Structured Streaming queries with checkpoints in a workspace under the
cluster's ``spark.checkpoint.dir`` and return the table they wrote.
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession

from clickwell import schemas
from clickwell.plans import behaviour, catalog, events, history, models, serving
from clickwell.sources import fs, raw, versions
from clickwell.sources.catalog_tables import publish
from clickwell.sources.workspace import Workspace
from clickwell.streaming import jobs, live


def in_utc(job):
    """Run a job in a UTC session: event days and hours are UTC days and hours."""
    @functools.wraps(job)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return job(spark, tables_dir)
    return run


# --- shared inputs -------------------------------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.clean_events(raw.bronze_events(spark, tables_dir))


def _clean_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events materialized once, for jobs whose plan reads them in
    several branches (a global maximum next to the rows, or two aggregates
    joined back): without it every branch would parse the records again."""
    return _clean(spark, tables_dir).checkpoint()


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.current_properties(raw.bronze_properties(spark, tables_dir))


def _categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.clean_categories(raw.bronze_categories(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.property_history(raw.bronze_properties(spark, tables_dir))


def _shop(spark: SparkSession, tables_dir: str) -> Workspace:
    """The workspace that holds the stored tables of these inputs, as long as the application runs.

    Changed inputs have a workspace of their own, so a report never reads
    tables that were built from other data."""
    inputs = [fs.fingerprint(spark, raw.table_path(tables_dir, name)) for name in
              ("event_records", "property_changes", "category_edges")]
    key = hashlib.sha256(repr((tables_dir, inputs)).encode()).hexdigest()[:16]
    return Workspace.under_checkpoint_dir(spark, f"shop-{spark.sparkContext.applicationId}-{key}")


def _stored(rows: DataFrame, root: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``root`` and return its rows."""
    versions.write_version(rows, root, cluster_by=cluster_by)
    return versions.read_current(rows.sparkSession, root)


# --- catalog -------------------------------------------------------------------

@in_utc
def clean_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(_categories(spark, tables_dir), _shop(spark, tables_dir).silver_categories)


@in_utc
def current_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(_current(spark, tables_dir), _shop(spark, tables_dir).silver_properties)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_dimension(_current(spark, tables_dir), _categories(spark, tables_dir))


@in_utc
def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(_products(spark, tables_dir), _shop(spark, tables_dir).gold_products)


@in_utc
def item_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.item_profiles(_current(spark, tables_dir))


@in_utc
def property_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.property_rule_counts(raw.bronze_properties(spark, tables_dir),
                                        raw.bronze_categories(spark, tables_dir))


@in_utc
def property_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir)


@in_utc
def category_value_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_value_issues(_current(spark, tables_dir), _categories(spark, tables_dir))


@in_utc
def category_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_ancestry(_categories(spark, tables_dir))


@in_utc
def category_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_depth(_categories(spark, tables_dir))


@in_utc
def category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_sizes(_current(spark, tables_dir),
                                  catalog.category_ancestry(_categories(spark, tables_dir)))


@in_utc
def property_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.property_change_counts(raw.bronze_properties(spark, tables_dir))


@in_utc
def catalog_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_file_summary(raw.bronze_properties(spark, tables_dir),
                                        raw.bronze_categories(spark, tables_dir))


# --- events ----------------------------------------------------------------------

@in_utc
def backfill_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events over all records as one batch (no row dropped as late)."""
    return _clean(spark, tables_dir)


@in_utc
def event_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_rule_counts(raw.bronze_events(spark, tables_dir))


@in_utc
def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.payload_fields(raw.bronze_events(spark, tables_dir))


@in_utc
def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.late_events(raw.bronze_events(spark, tables_dir))


@in_utc
def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.duplicate_records(raw.event_records(spark, tables_dir))


@in_utc
def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.arrival_lag(_clean_once(spark, tables_dir))


@in_utc
def shard_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.shard_load(raw.event_records(spark, tables_dir))


# --- serving and reports ---------------------------------------------------------

@in_utc
def sales_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    funnel = serving.sales_funnel(_clean(spark, tables_dir))
    return _stored(funnel, _shop(spark, tables_dir).serving_funnel, ["funnel_stage"]).orderBy("funnel_stage")


@in_utc
def product_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    cats = _categories(spark, tables_dir)
    products = catalog.product_dimension(_current(spark, tables_dir), cats)
    board = serving.product_leaderboard(_clean(spark, tables_dir), products, cats)
    return _stored(board, _shop(spark, tables_dir).serving_leaderboard, ["categoryid"])


def _dashboard(spark: SparkSession, tables_dir: str, table: str, build, query: str) -> DataFrame:
    """Run a dashboard query on a published table, which ``build`` writes if it was not stored yet."""
    ws = _shop(spark, tables_dir)
    # versions of a snapshot, or batches of an append table
    if not any("=" in name for name in fs.list_names(spark, getattr(ws, table))):
        build(spark, tables_dir)
    publish(spark, ws)
    return spark.sql(query)


@in_utc
def report_funnel_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir, "serving_funnel", sales_funnel, serving.DASHBOARD_FUNNEL_ITEMS)


@in_utc
def report_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dashboard(spark, tables_dir, "serving_leaderboard", product_leaderboard, serving.DASHBOARD_LEADERBOARD)


@in_utc
def report_activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build(spark: SparkSession, tables_dir: str) -> None:
        jobs.user_activity(spark, _speed(spark, tables_dir, _shop(spark, tables_dir)))

    return _dashboard(spark, tables_dir, "serving_activity", build, serving.DASHBOARD_ACTIVITY_TOTALS)


@in_utc
def funnel_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.funnel_dropoff(serving.sales_funnel(_clean(spark, tables_dir)))


@in_utc
def item_performance_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.item_performance(_clean_once(spark, tables_dir))


@in_utc
def user_activity_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.user_activity(_clean_once(spark, tables_dir))


@in_utc
def exact_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.exact_user_activity(_clean(spark, tables_dir))


@in_utc
def top_items_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.top_items_per_event(_clean(spark, tables_dir))


@in_utc
def category_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.category_leaderboard(_clean(spark, tables_dir), _current(spark, tables_dir))


@in_utc
def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.category_funnel(_clean(spark, tables_dir), _current(spark, tables_dir))


@in_utc
def department_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    depth = catalog.category_depth(_categories(spark, tables_dir))
    return serving.department_funnel(_clean(spark, tables_dir), _current(spark, tables_dir), depth)


@in_utc
def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.daily_funnel(_clean(spark, tables_dir))


@in_utc
def category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ancestry = catalog.category_ancestry(_categories(spark, tables_dir))
    return serving.category_rollup(_clean(spark, tables_dir), _current(spark, tables_dir), ancestry)


@in_utc
def trending_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.trending_items(_clean_once(spark, tables_dir))


@in_utc
def category_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.category_trending(_clean_once(spark, tables_dir), _current(spark, tables_dir))


@in_utc
def item_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.item_daily_performance(_clean(spark, tables_dir))


@in_utc
def hour_of_day_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.hour_of_day_funnel(_clean(spark, tables_dir))


@in_utc
def item_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.item_conversion(_clean(spark, tables_dir))


@in_utc
def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.hourly_traffic(_clean(spark, tables_dir))


@in_utc
def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.approx_daily_visitors(_clean(spark, tables_dir))


@in_utc
def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.approx_lag_quantiles(_clean(spark, tables_dir))


@in_utc
def approx_item_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.approx_item_reach(_clean(spark, tables_dir))


@in_utc
def heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.heavy_hitter_items(_clean_once(spark, tables_dir))


# --- behaviour -------------------------------------------------------------------

@in_utc
def visitor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.visitor_summary(_clean(spark, tables_dir))


@in_utc
def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.abandoned_carts(_clean_once(spark, tables_dir))


@in_utc
def time_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.time_to_purchase(_clean_once(spark, tables_dir))


@in_utc
def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.visitor_sessions(_clean(spark, tables_dir))


@in_utc
def landing_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.landing_items(_clean(spark, tables_dir))


@in_utc
def viewed_then_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.viewed_then_bought(_clean(spark, tables_dir))


@in_utc
def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.cohort_retention(_clean(spark, tables_dir))


@in_utc
def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.session_funnel(_clean(spark, tables_dir))


@in_utc
def visitor_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.visitor_funnel(_clean_once(spark, tables_dir))


@in_utc
def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.repeat_buyers(_clean(spark, tables_dir))


@in_utc
def transaction_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.transaction_baskets(_clean(spark, tables_dir))


@in_utc
def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.basket_pairs(_clean_once(spark, tables_dir))


@in_utc
def view_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.view_transitions(_clean(spark, tables_dir))


@in_utc
def repeat_view_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.repeat_view_rate(_clean(spark, tables_dir))


@in_utc
def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.similar_items(behaviour.view_transitions(_clean(spark, tables_dir)))


@in_utc
def item_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.item_transition_rank(behaviour.view_transitions(_clean(spark, tables_dir)).checkpoint())


@in_utc
def daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.daily_visitors(_clean_once(spark, tables_dir))


@in_utc
def crawler_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.crawler_visitors(_clean_once(spark, tables_dir))


@in_utc
def new_items_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.new_items_daily(_clean_once(spark, tables_dir), _current(spark, tables_dir))


@in_utc
def undescribed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.undescribed_items(_clean(spark, tables_dir), _current(spark, tables_dir))


# --- history ---------------------------------------------------------------------

@in_utc
def events_category_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.events_category_as_of(_clean(spark, tables_dir), _history(spark, tables_dir),
                                         _current(spark, tables_dir))


@in_utc
def unavailable_item_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.unavailable_item_views(_clean(spark, tables_dir), _history(spark, tables_dir))


@in_utc
def restock_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.restock_reminders(_clean_once(spark, tables_dir), _history(spark, tables_dir))


# --- streaming jobs ----------------------------------------------------------------
# Each call runs the jobs until caught up in a fresh workspace under the
# cluster's spark.checkpoint.dir and returns the table they wrote.

def _workspace(spark: SparkSession) -> Workspace:
    return Workspace.under_checkpoint_dir(spark)


def _records(tables_dir: str) -> str:
    return raw.table_path(tables_dir, "event_records")


def _speed(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> Workspace:
    ws = ws or _workspace(spark)
    jobs.ingest_events(spark, _records(tables_dir), ws)
    jobs.clean_events(spark, ws)
    return ws


@in_utc
def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _workspace(spark)
    jobs.ingest_events(spark, _records(tables_dir), ws)
    return jobs.read_table(spark, ws.bronze_events, schemas.BRONZE_EVENT_SCHEMA)


@in_utc
def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    return jobs.read_table(spark, ws.silver_events, schemas.CLEAN_EVENT_SCHEMA)


@in_utc
def item_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    jobs.item_performance(spark, ws)
    return jobs.read_table(spark, ws.gold_item_performance, schemas.ITEM_PERFORMANCE_SCHEMA)


@in_utc
def run_event_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _workspace(spark)
    jobs.run_event_streams(spark, _records(tables_dir), ws)
    return jobs.read_table(spark, ws.gold_item_performance, schemas.ITEM_PERFORMANCE_SCHEMA)


@in_utc
def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    jobs.user_activity(spark, ws)
    return jobs.activity_table(spark, ws)


@in_utc
def backfill_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _workspace(spark)
    jobs.ingest_events(spark, _records(tables_dir), ws)
    return jobs.backfill_clean_events(spark, ws)


@in_utc
def live_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    jobs.item_performance(spark, ws)
    jobs.refresh_item_totals(spark, ws)
    return jobs.live_item_totals(spark, ws)


@in_utc
def quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _workspace(spark)
    jobs.ingest_events(spark, _records(tables_dir), ws)
    live.run_quarantine(spark, ws)
    return jobs.read_table(spark, ws.table("bronze", "quarantine_events"), schemas.QUARANTINE_SCHEMA)


@in_utc
def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    live.run_quarantine(spark, ws)
    return jobs.replay_quarantine(spark, ws)


@in_utc
def stream_shard_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _workspace(spark)
    live.run_shard_load(spark, _records(tables_dir), ws)
    closed = jobs.read_batches(spark, live.live_table(ws, "shard_load"),
                               "shardId string, arrival_hour timestamp, records bigint, bytes bigint")
    return closed.select("shardId", "arrival_hour", "records", "bytes")


@in_utc
def sliding_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    live.run_sliding_traffic(spark, ws)
    return jobs.read_table(spark, live.live_table(ws, "sliding_traffic"), schemas.SLIDING_TRAFFIC_SCHEMA)


@in_utc
def rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    live.run_rate_alerts(spark, ws)
    return jobs.read_table(spark, live.live_table(ws, "rate_alerts"), schemas.RATE_ALERT_SCHEMA)


@in_utc
def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    live.run_stream_sessions(spark, ws)
    return jobs.read_table(spark, live.live_table(ws, "stream_sessions"), schemas.STREAM_SESSION_SCHEMA)


@in_utc
def running_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    live.run_running_totals(spark, ws)
    return versions.read_current(spark, live.live_table(ws, "running_event_totals"))


@in_utc
def recently_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    live.run_recently_viewed(spark, ws)
    return versions.read_current(spark, live.live_table(ws, "recently_viewed"))


@in_utc
def stream_enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    products = _products(spark, tables_dir)
    live.run_enriched_events(spark, ws, products)
    return jobs.read_table(spark, live.live_table(ws, "enriched_events"), schemas.ENRICHED_EVENT_SCHEMA)


@in_utc
def cart_to_purchase_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    live.run_cart_to_purchase(spark, ws)
    pairs = jobs.read_table(spark, live.live_table(ws, "cart_purchase_pairs"), schemas.CART_PAIR_SCHEMA)
    return live.first_purchase_per_cart(pairs)


@in_utc
def realtime_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _speed(spark, tables_dir)
    jobs.item_performance(spark, ws)
    live.run_realtime_top_items(spark, ws)
    return jobs.read_batches(spark, live.live_table(ws, "realtime_top_items"), schemas.TOP_ITEMS_SCHEMA)


# --- models ------------------------------------------------------------------------

@in_utc
def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.purchase_propensity(_clean(spark, tables_dir).checkpoint())


@in_utc
def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.item_recommendations(_clean(spark, tables_dir).checkpoint())


@in_utc
def visitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.visitor_segments(_clean_once(spark, tables_dir))


@in_utc
def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    depth = catalog.category_depth(_categories(spark, tables_dir))
    return models.demand_forecast(_clean(spark, tables_dir), _current(spark, tables_dir), depth)
