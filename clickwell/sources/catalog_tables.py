"""Register a workspace's tables in the session catalog.

After ``publish``, every table can be found and read with SQL as
``<layer>.<table>`` (``serving.sales_funnel_summary`` and so on), which is how
the dashboard reads the serving tables.  The tables are external: re-pointing
them never touches the files.  Snapshot tables point at their newest complete
version; publishing again after a refresh moves the existing table to the new
version in one step, so readers always find one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell import schemas
from clickwell.sources import fs, versions
from clickwell.sources.workspace import LAYERS, Workspace

_PRODUCT = "categoryid int, itemid int, parentid int, source_file string, ingestion_time timestamp"
_TRAFFIC = "window_start timestamp, window_end timestamp, event string, event_count bigint, unique_visitors bigint, unique_items bigint"
_FUNNEL = ("event string, event_count bigint, unique_visitors bigint, unique_items bigint, funnel_stage int, "
           "stage_label string, conversion_rate_from_view double")
_LEADERBOARD = ("categoryid int, itemid int, event string, interaction_count bigint, unique_visitors bigint, "
                "first_interaction timestamp, last_interaction timestamp, parentid int, source_file string, "
                "ingestion_time timestamp, parent_categoryid int, rank int")

# Columns (used while a table has no rows) and comment of every table.
# Tables that streams append to:
APPEND_TABLES = {
    "bronze_properties": (schemas.BRONZE_PROPERTY_SCHEMA, "Lines of the item-property files as delivered"),
    "bronze_categories": (schemas.BRONZE_CATEGORY_SCHEMA, "Lines of the category tree files as delivered"),
    "bronze_events": (schemas.BRONZE_EVENT_SCHEMA, "Event records as text, with their envelope"),
    "silver_events": (schemas.CLEAN_EVENT_SCHEMA, "Valid shopper events, each once"),
    "gold_item_performance": (schemas.ITEM_PERFORMANCE_SCHEMA, "Interactions and purchases per item and five minutes"),
}
# Tables that are replaced as a whole:
SNAPSHOT_TABLES = {
    "silver_categories": (schemas.BRONZE_CATEGORY_SCHEMA, "Category tree, one row per category and parent"),
    "silver_properties": (schemas.CURRENT_PROPERTY_SCHEMA, "Current value of every item property"),
    "gold_products": (_PRODUCT, "Items with their current category and its parent"),
    "serving_funnel": (_FUNNEL, "Conversion funnel from views to purchases"),
    "serving_leaderboard": (_LEADERBOARD, "Items ranked by interactions for each event type"),
}
ACTIVITY_COMMENT = "Events, visitors and items per event type and five minutes"


def _name(path: str) -> str:
    layer, table = path.rstrip("/").split("/")[-2:]
    return f"{layer}.{table}"


def _ddl(columns) -> str:
    if isinstance(columns, str):
        return columns
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)


def _point(spark: SparkSession, path: str, location: str, columns, comment: str, partitions: str = "") -> str:
    """Create the table of ``path`` at ``location``, or move it there; returns its name."""
    name = _name(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(columns)}) USING parquet {partitions} "
              f"COMMENT '{comment}' LOCATION '{location}'")
    if partitions:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return name


def publish(spark: SparkSession, ws: Workspace) -> list[str]:
    """Create the four layer schemas and a commented table for every dataset of
    the workspace, with or without rows; returns the names."""
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    done = []
    for attr, (columns, comment) in APPEND_TABLES.items():
        path = getattr(ws, attr)
        fs.mkdirs(spark, path)
        done.append(_point(spark, path, path, columns, comment))
    for attr, (columns, comment) in SNAPSHOT_TABLES.items():
        root = getattr(ws, attr)
        version = versions.current_version(spark, root)
        location = f"{root}/none" if version is None else versions.version_path(root, version)
        fs.mkdirs(spark, location)
        done.append(_point(spark, root, location, columns, comment))
    fs.mkdirs(spark, ws.serving_activity)
    name = _name(ws.serving_activity)
    if spark.catalog.tableExists(name) and not _is_at(spark, name, ws.serving_activity):
        spark.sql(f"DROP TABLE {name}")  # partitions keep their folders, so a table of another workspace can't be moved
    done.append(_point(spark, ws.serving_activity, ws.serving_activity, f"{_TRAFFIC}, batch int", ACTIVITY_COMMENT,
                       "PARTITIONED BY (batch)"))
    return done


def _is_at(spark: SparkSession, name: str, location: str) -> bool:
    rows = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return rows.get("Location", "").removeprefix("file:").rstrip("/") == location.removeprefix("file:").rstrip("/")


def table_overview(spark: SparkSession, names: list[str]) -> DataFrame:
    """Layer, name, comment and number of rows of published tables, as the catalog has them."""
    parts = []
    for name in names:
        layer, table = name.split(".")
        comment = spark.catalog.getTable(name).description
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(comment).alias("comment"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
