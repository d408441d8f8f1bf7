"""The pipelines as Structured Streaming jobs.

Layout and hand-offs (tables under a ``Workspace``):

* catalog:  property CSVs -> bronze properties -> (upsert) silver current
  properties; category CSVs -> bronze categories -> silver clean categories;
  both -> gold product dimension.
* speed:    record stream -> bronze events -> silver clean events -> gold item
  performance (five-minute windows).
* serving:  silver events -> funnel and leaderboard snapshots, and the traffic
  windows appended as they close.

Append tables are written by the exactly-once streaming file sink; replaced
tables are snapshot versions (``clickwell.sources.versions``).  Every job has
its own checkpoint, so any job can stop and restart without losing or
repeating rows.  The caller picks the trigger: ``CAUGHT_UP`` runs until all
available input is processed and returns; a processing-time trigger keeps the
job running.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwell.operators.dedup import latest_per_key
from clickwell.plans import catalog, events, serving
from clickwell.schemas import (
    BRONZE_CATEGORY_SCHEMA,
    BRONZE_EVENT_SCHEMA,
    BRONZE_PROPERTY_SCHEMA,
    CLEAN_EVENT_SCHEMA,
    CURRENT_PROPERTY_SCHEMA,
    ITEM_PERFORMANCE_SCHEMA,
    QUARANTINE_SCHEMA,
)
from clickwell.settings import ITEM_DELAY, REFRESH_HOUR, TRAFFIC_DELAY
from clickwell.sources import fs, versions
from clickwell.sources.raw import to_bronze_events
from clickwell.sources.streams import (
    CATEGORY_CSV_SCHEMA,
    PROPERTY_CSV_SCHEMA,
    csv_files,
    record_stream,
    table_stream,
)
from clickwell.sources.workspace import Workspace

CAUGHT_UP = {"availableNow": True}


def _blocking(trigger: dict) -> bool:
    return bool(trigger.get("availableNow") or trigger.get("once"))


# Settings a streaming query fixes when it first starts (they are kept in its
# checkpoint): RocksDB keeps large keyed state off the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _query_settings(spark: SparkSession, state_partitions: int | None):
    """Start-time settings of a query: its state is split into as many
    partitions as the cluster has cores (unless given), whatever the
    session's shuffle setting for batch jobs is."""
    wanted = {
        "spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    }
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_query(writer, trigger: dict, path: str | None = None,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming write; with a run-until-caught-up trigger, wait for it."""
    writer = writer.trigger(**trigger)
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    with _query_settings(spark, state_partitions):
        q = writer.start(path) if path else writer.start()
    if _blocking(trigger):
        q.awaitTermination()
    return q


def append_to_table(df: DataFrame, path: str, checkpoint: str, trigger: dict = CAUGHT_UP) -> StreamingQuery:
    """Append a stream to a Parquet table with the exactly-once file sink."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return start_query(w, trigger, path)


def append_batches(df: DataFrame, root: str, checkpoint: str, trigger: dict = CAUGHT_UP,
                   sort_by: list[str] | None = None) -> StreamingQuery:
    """Append each micro-batch as folder ``batch=<id>`` of ``root``, sorted by
    ``sort_by``; a replayed batch overwrites its own folder, so the table
    never holds a batch twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.sortWithinPartitions(*sort_by) if sort_by else batch
        out.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    w = df.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    return start_query(w, trigger)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of a table written by ``append_batches`` (empty if none yet)."""
    if not any(n.startswith("batch=") for n in fs.list_names(spark, root)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch")


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Id of the newest micro-batch a job has committed, -1 if none."""
    ids = [int(n) for n in fs.list_names(spark, f"{checkpoint}/commits") if n.isdigit()]
    return max(ids) if ids else -1


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a file-sink table (only committed files), empty if missing."""
    fs.mkdirs(spark, path)
    return spark.read.schema(schema).parquet(path)


# --- catalog ---------------------------------------------------------------------

def ingest_properties(spark: SparkSession, landing: str, ws: Workspace, trigger: dict = CAUGHT_UP,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load new item-property CSV files into the bronze property table."""
    fs.mkdirs(spark, landing)
    df = csv_files(spark, landing, PROPERTY_CSV_SCHEMA, max_files_per_trigger)
    return append_to_table(df, ws.bronze_properties, ws.checkpoint("ingest_properties"), trigger)


def ingest_categories(spark: SparkSession, landing: str, ws: Workspace, trigger: dict = CAUGHT_UP,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load new category-tree CSV files into the bronze category table."""
    fs.mkdirs(spark, landing)
    df = csv_files(spark, landing, CATEGORY_CSV_SCHEMA, max_files_per_trigger)
    return append_to_table(df, ws.bronze_categories, ws.checkpoint("ingest_categories"), trigger)


def merge_property_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Current properties after applying new bronze lines to a stored state.

    The same total order as ``current_properties`` (timestamp, then value)
    decides every key, so the merge is order-independent and a replay
    reproduces the same table.  Only keys the delivery touches are merged:
    the rest of the state passes through an anti-join with the delivery's
    keys, which adaptive execution turns into a broadcast join when the
    delivery is small, so the stored state is read but not shuffled.
    """
    keys = ["itemid", "property"]
    latest = catalog.current_properties(changes)
    if state is None:
        return latest
    state = state.select(*latest.columns)
    touched = latest.select(*keys)
    untouched = state.join(touched, keys, "left_anti")
    merged = latest_per_key(state.join(touched, keys, "left_semi").unionByName(latest), keys,
                            ["timestamp", "value"])
    return untouched.unionByName(merged).select(*latest.columns)


def upsert_properties(spark: SparkSession, ws: Workspace, trigger: dict = CAUGHT_UP) -> StreamingQuery:
    """Merge new bronze property lines into the silver current-property table.

    Each micro-batch reads the newest state written by an *earlier* batch,
    merges, and writes the result as the version numbered by its batch id, so
    a batch replayed after a failure rewrites the same version."""
    root = ws.silver_properties

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = versions.read_current(batch.sparkSession, root, before=batch_id)
        versions.write_version(merge_property_changes(previous, batch), root, version=batch_id)

    src = table_stream(spark, ws.bronze_properties, BRONZE_PROPERTY_SCHEMA)
    w = src.writeStream.foreachBatch(merge).option("checkpointLocation", ws.checkpoint("upsert_properties"))
    return start_query(w, trigger)


def current_properties_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Current properties as stored, empty before the first delivery."""
    current = versions.read_current(spark, ws.silver_properties)
    return spark.createDataFrame([], CURRENT_PROPERTY_SCHEMA) if current is None else current


def refresh_catalog(spark: SparkSession, property_landing: str, category_landing: str,
                    ws: Workspace) -> DataFrame:
    """Bring every catalog table up to date with all delivered files, then stop.

    Rebuilt tables record the inputs they were built from; when those are
    unchanged the rebuild is skipped, so a run without new files changes no
    table, and a run interrupted part way finishes the missing steps."""
    ingest_properties(spark, property_landing, ws)
    ingest_categories(spark, category_landing, ws)
    cats_in = f"bronze_categories={last_committed_batch(spark, ws.checkpoint('ingest_categories'))}"
    if not versions.is_current_for(spark, ws.silver_categories, cats_in):
        bronze = read_table(spark, ws.bronze_categories, BRONZE_CATEGORY_SCHEMA)
        versions.write_version(catalog.clean_categories(bronze), ws.silver_categories, inputs=cats_in)
    upsert_properties(spark, ws)
    props_v = versions.current_version(spark, ws.silver_properties)
    cats_v = versions.current_version(spark, ws.silver_categories)
    dim_in = f"silver_properties={props_v};silver_categories={cats_v}"
    if not versions.is_current_for(spark, ws.gold_products, dim_in):
        current = current_properties_table(spark, ws)
        cats = versions.read_current(spark, ws.silver_categories)
        versions.write_version(catalog.product_dimension(current, cats), ws.gold_products, inputs=dim_in)
    return versions.read_current(spark, ws.gold_products)


# --- speed layer -----------------------------------------------------------------

def ingest_events(spark: SparkSession, records: str, ws: Workspace, trigger: dict = CAUGHT_UP,
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Land every stream record in the bronze event table."""
    df = to_bronze_events(record_stream(spark, records, fmt, options))
    return append_to_table(df, ws.bronze_events, ws.checkpoint("ingest_events"), trigger)


def clean_events(spark: SparkSession, ws: Workspace, trigger: dict = CAUGHT_UP) -> StreamingQuery:
    """Parse, validate and deduplicate new bronze events into the silver table."""
    src = table_stream(spark, ws.bronze_events, BRONZE_EVENT_SCHEMA)
    return append_to_table(events.clean_events(src), ws.silver_events, ws.checkpoint("clean_events"), trigger)


def item_performance(spark: SparkSession, ws: Workspace, trigger: dict = CAUGHT_UP,
                     delay: str = ITEM_DELAY) -> StreamingQuery:
    """Append closed five-minute item windows to the gold item-performance table."""
    src = table_stream(spark, ws.silver_events, CLEAN_EVENT_SCHEMA).withWatermark("event_time", delay)
    return append_to_table(serving.item_performance_windows(src), ws.gold_item_performance,
                           ws.checkpoint("item_performance"), trigger)


def run_event_streams(spark: SparkSession, records: str, ws: Workspace, trigger: dict = CAUGHT_UP,
                      fmt: str = "parquet", options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """The speed layer: bronze records, clean events and item performance as
    three linked jobs.  With ``CAUGHT_UP`` they run one after another until
    all records are processed; with any other trigger they keep running."""
    return [ingest_events(spark, records, ws, trigger, fmt, options),
            clean_events(spark, ws, trigger),
            item_performance(spark, ws, trigger)]


def last_batch(spark: SparkSession, path: str) -> int:
    """Id of the newest batch a streaming file sink has committed to a table, -1 if none."""
    ids = [n.split(".")[0] for n in fs.list_names(spark, f"{path}/_spark_metadata")]
    return max((int(n) for n in ids if n.isdigit()), default=-1)


def _rebuilt(ws: Workspace) -> str:
    return ws.table("silver", "transform_events_rebuilt")


def _replayed(ws: Workspace) -> str:
    return ws.table("silver", "transform_events_replayed")


def clean_event_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The silver event table as readers see it: streamed rows and replayed ones.

    After a rebuild (``backfill_clean_events``) it is the newest rebuilt
    snapshot plus what its stored position does not cover."""
    table = read_table(spark, ws.silver_events, CLEAN_EVENT_SCHEMA)
    version, replays = versions.current_version(spark, _rebuilt(ws)), -1
    if version is not None:
        position = json.loads(versions.inputs_of(spark, _rebuilt(ws), version))
        later = table.where(F.unix_micros("ingestion_time") > position["loaded_until"])
        table, replays = versions.read_current(spark, _rebuilt(ws)).unionByName(later), position["replays"]
    for number in versions.complete_versions(spark, _replayed(ws)):
        if number > replays:
            table = table.unionByName(spark.read.parquet(versions.version_path(_replayed(ws), number)))
    return table


def backfill_clean_events(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Rebuild clean events in one batch from all bronze rows.

    The rebuild becomes visible atomically as a new snapshot version.  The
    position it covers is stored with it: the last bronze batch, that batch's
    load time, and the last replay of repaired records.  Streamed rows follow
    from there, so none appears twice or is missed, whatever rows were valid."""
    while True:  # a batch that is committed while the files are listed belongs to the next look
        batch = last_batch(spark, ws.bronze_events)
        bronze = read_table(spark, ws.bronze_events, BRONZE_EVENT_SCHEMA)
        if last_batch(spark, ws.bronze_events) == batch:
            break
    clean = events.clean_events(bronze)
    replays = versions.complete_versions(spark, _replayed(ws))
    if replays:
        repaired = spark.read.parquet(*[versions.version_path(_replayed(ws), n) for n in replays])
        clean = clean.checkpoint()
        clean = clean.unionByName(events.not_among(repaired, clean))
    loaded = bronze.agg(F.unix_micros(F.max("ingestion_time"))).first()[0]
    position = {"bronze_batch": batch, "loaded_until": -1 if loaded is None else loaded, "replays": max(replays, default=-1)}
    versions.write_version(clean, _rebuilt(ws), inputs=json.dumps(position))
    return clean_event_table(spark, ws)


def replay_quarantine(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Repair rejected records where the fault has one obvious correction, and add them to the clean events.

    Returns the added rows.  Each run writes them as one version, which counts
    once it is complete, so a run that broke off can be repeated.  Events that
    the table holds already are not added again, and all rejected records stay
    in quarantine."""
    quarantine = ws.table("bronze", "quarantine_events")
    seen = f"quarantine={last_batch(spark, quarantine)}"
    if versions.is_current_for(spark, _replayed(ws), seen):
        return spark.createDataFrame([], CLEAN_EVENT_SCHEMA)
    rejected = read_table(spark, quarantine, QUARANTINE_SCHEMA)
    added = events.not_among(events.repaired_events(rejected), clean_event_table(spark, ws)).select(*CLEAN_EVENT_SCHEMA.names)
    version = versions.write_version(added, _replayed(ws), inputs=seen)
    return spark.read.parquet(versions.version_path(_replayed(ws), version))


# --- serving layer ---------------------------------------------------------------

def user_activity(spark: SparkSession, ws: Workspace, trigger: dict = CAUGHT_UP,
                  delay: str = TRAFFIC_DELAY) -> StreamingQuery:
    """Append closed five-minute traffic windows to the serving activity table,
    each batch laid out by window_start."""
    src = table_stream(spark, ws.silver_events, CLEAN_EVENT_SCHEMA).withWatermark("event_time", delay)
    return append_batches(serving.traffic_windows(src), ws.serving_activity, ws.checkpoint("user_activity"),
                          trigger, sort_by=["window_start"])


def activity_table(spark: SparkSession, ws: Workspace) -> DataFrame:
    schema = "window_start timestamp, window_end timestamp, event string, event_count bigint, " \
             "unique_visitors bigint, unique_items bigint"
    return read_batches(spark, ws.serving_activity, schema)


def refresh_serving(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Rebuild the funnel and leaderboard snapshots from the current clean
    events and catalog, bring the traffic table up to date, then stop.
    Snapshots whose inputs are unchanged are left as they are."""
    events_in = f"silver_events={last_committed_batch(spark, ws.checkpoint('clean_events'))};" \
                f"rebuilt={versions.current_version(spark, _rebuilt(ws))};" \
                f"replayed={versions.current_version(spark, _replayed(ws))}"
    clean = clean_event_table(spark, ws)
    if not versions.is_current_for(spark, ws.serving_funnel, events_in):
        versions.write_version(serving.sales_funnel(clean), ws.serving_funnel,
                               cluster_by=["funnel_stage"], inputs=events_in)
    lb_in = f"{events_in};gold_products={versions.current_version(spark, ws.gold_products)};" \
            f"silver_categories={versions.current_version(spark, ws.silver_categories)}"
    if not versions.is_current_for(spark, ws.serving_leaderboard, lb_in):
        products = versions.read_current(spark, ws.gold_products)
        cats = versions.read_current(spark, ws.silver_categories)
        versions.write_version(serving.product_leaderboard(clean, products, cats), ws.serving_leaderboard,
                               cluster_by=["categoryid"], inputs=lb_in)
    user_activity(spark, ws)
    return versions.read_current(spark, ws.serving_funnel).orderBy("funnel_stage")


def refresh_item_totals(spark: SparkSession, ws: Workspace, hour: int = REFRESH_HOUR) -> int:
    """Store the totals of every item up to the last daily cut, together with that cut.

    The cut is the latest ``hour`` (UTC) that the clean events have reached;
    returned in epoch microseconds.  Totals that have this cut are kept."""
    clean = clean_event_table(spark, ws)
    newest = clean.agg(F.unix_micros(F.max("event_time"))).first()[0] or 0
    day, offset = 24 * 3600 * 10**6, hour * 3600 * 10**6
    cut = (newest - offset) // day * day + offset
    if not versions.is_current_for(spark, ws.serving_item_totals, f"cut={cut}"):
        versions.write_version(serving.item_totals(clean, cut), ws.serving_item_totals, inputs=f"cut={cut}")
    return cut


def live_item_totals(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Stored item totals merged with the five-minute windows that closed since their cut."""
    version = versions.current_version(spark, ws.serving_item_totals)
    cut = int(versions.inputs_of(spark, ws.serving_item_totals, version).removeprefix("cut="))
    windows = read_table(spark, ws.gold_item_performance, ITEM_PERFORMANCE_SCHEMA)
    return serving.live_item_totals(versions.read_current(spark, ws.serving_item_totals), windows, cut)


def daily_refresh(spark: SparkSession, property_landing: str, category_landing: str,
                  ws: Workspace) -> DataFrame:
    """The daily job: catalog refresh, then (only if it succeeded) serving refresh.
    Returns the leaderboard."""
    refresh_catalog(spark, property_landing, category_landing, ws)
    refresh_serving(spark, ws)
    return versions.read_current(spark, ws.serving_leaderboard)
