"""Where a deployment keeps its tables and streaming checkpoints.

Tables live under ``<root>/<layer>/<name>`` in four layers (``bronze``,
``silver``, ``gold``, ``serving``); each streaming job keeps its checkpoint
under ``<root>/_checkpoints/<job>``.  The root must be a folder every executor
can reach; by default it is the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYERS = ("bronze", "silver", "gold", "serving")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    root: str

    @classmethod
    def under_checkpoint_dir(cls, spark: SparkSession, name: str | None = None) -> "Workspace":
        """A workspace inside the shared checkpoint folder; a fresh one per call
        unless ``name`` is given."""
        label = name or f"clickwell-{uuid.uuid4().hex[:12]}"
        return cls(f"{shared_root(spark)}/{label}")

    def table(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/_checkpoints/{job}"

    def landing(self, feed: str) -> str:
        return f"{self.root}/_landing/{feed}"

    # Tables of the pipelines.
    @property
    def bronze_properties(self) -> str:
        return self.table("bronze", "bronze_item_properties")

    @property
    def bronze_categories(self) -> str:
        return self.table("bronze", "bronze_category_tree")

    @property
    def bronze_events(self) -> str:
        return self.table("bronze", "ingest_events")

    @property
    def silver_categories(self) -> str:
        return self.table("silver", "silver_category_tree")

    @property
    def silver_properties(self) -> str:
        return self.table("silver", "silver_item_properties")

    @property
    def silver_events(self) -> str:
        return self.table("silver", "transform_events")

    @property
    def gold_products(self) -> str:
        return self.table("gold", "gold_dim_product")

    @property
    def gold_item_performance(self) -> str:
        return self.table("gold", "speed_view_item_performance")

    @property
    def serving_funnel(self) -> str:
        return self.table("serving", "sales_funnel_summary")

    @property
    def serving_leaderboard(self) -> str:
        return self.table("serving", "trending_products_leaderboard")

    @property
    def serving_activity(self) -> str:
        return self.table("serving", "user_activity_aggregates")

    @property
    def serving_item_totals(self) -> str:
        return self.table("serving", "item_totals")
