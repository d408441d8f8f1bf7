"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (``a``, ``b``, long) can reach, as (``node``, ``root``).

    In each step a node takes the smallest root among its own and its
    neighbours', then the root of that root, so that long chains halve.  Steps
    are cut with ``checkpoint()``.  No links give no rows; null ends are ignored.
    """
    links = links.where("a is not null and b is not null and a <> b")
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")).checkpoint()
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        nearest = roots.join(near, roots["node"] == near["a"], "left").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("above"), F.col("root").alias("top"))
        step = nearest.join(above, nearest["root"] == above["above"], "left").select("node", "old", F.least("root", "top").alias("root")).checkpoint()
        roots = step.select("node", "root")
        if step.where("root <> old").isEmpty():
            return roots
