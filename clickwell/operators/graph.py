"""Iterative graph computations as repeated joins and aggregations.

Both run a short driver loop over *iterations* (never over data); each step is
a distributed join and aggregate, and the loop cuts the plan's lineage with
``checkpoint()`` into the cluster's shared checkpoint folder so a lost executor
never forces a recomputation from the first step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ancestor_pairs(edges: DataFrame, child: str = "categoryid", parent: str = "parentid") -> DataFrame:
    """Transitive closure with shortest distances: (categoryid, ancestorid, distance).

    Breadth-first: round k extends the pairs found in round k-1 by one edge and
    keeps only pairs never seen before, so each pair is found at its shortest
    distance and loops end the search (the number of rounds is at most the
    longest shortest path).  ``edges`` must be distinct child-parent pairs.
    """
    e = edges.select(F.col(child).alias("_c"), F.col(parent).alias("_p")).distinct()
    found = e.select(F.col("_c").alias("categoryid"), F.col("_p").alias("ancestorid"),
                     F.lit(1).alias("distance")).checkpoint()
    frontier = found
    rounds = 1
    while True:
        step = frontier.join(e, frontier["ancestorid"] == e["_c"]) \
            .select("categoryid", F.col("_p").alias("ancestorid")).distinct()
        new = step.join(found, ["categoryid", "ancestorid"], "left_anti") \
            .withColumn("distance", F.lit(rounds + 1)).checkpoint()
        if new.isEmpty():
            break
        found = found.unionByName(new).checkpoint()
        frontier = new
        rounds += 1
    return found.select("categoryid", "ancestorid", F.col("distance").cast("int"))


def stationary_rank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
                    relative_tolerance: float = 1e-7, steps_per_job: int = 4) -> DataFrame:
    """Weighted PageRank by power iteration: (node, score), scores summing to 1.

    score(v) = (1-d)/n + d * (sum over u->v of score(u) * w(u,v) / out(u)
    + sum over dangling u of score(u) / n).

    Edges are normalised once; every node also gets a zero-weight loop, so one
    join and one aggregate per step yield every node's new score together
    with its previous one.  ``steps_per_job`` steps run as one Spark job and
    the result is checkpointed, which keeps the plan a few steps deep.  After
    each job, iteration stops when the last step changed no score by more than
    ``relative_tolerance`` of itself, whatever the number of nodes.  Changes
    shrink by ``damping`` (below 1) in each step, so this point is always
    reached.
    """
    spark = edges.sparkSession
    e = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).cast("double").alias("w"))
    out = e.groupBy("u").agg(F.sum("w").alias("out"))
    e = e.join(out, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p"), F.lit(False).alias("_self"))
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node int, score double")
    loops = nodes.select(F.col("node").alias("u"), F.col("node").alias("v"), F.lit(0.0).alias("p"),
                         F.lit(True).alias("_self"))
    graph = e.unionByName(loops).checkpoint()
    base = (1.0 - damping) / n
    sources = out.select(F.col("u").alias("node"), F.lit(False).alias("dangling"))
    ranks = nodes.join(sources, "node", "left") \
        .select("node", F.lit(1.0 / n).alias("score"), F.coalesce("dangling", F.lit(True)).alias("dangling")) \
        .checkpoint()
    for step in count(1):
        dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        moved = ranks.join(graph, ranks["node"] == graph["u"]).groupBy(F.col("v").alias("node")).agg(
            F.sum(F.col("score") * F.col("p")).alias("_in"),
            F.max(F.when(F.col("_self"), F.col("dangling"))).alias("dangling"),
            F.max(F.when(F.col("_self"), F.col("score"))).alias("_old"))
        nxt = moved.select(
            "node", (F.lit(base) + F.lit(damping) * (F.col("_in") + dangling_mass / F.lit(n))).alias("score"),
            "dangling", "_old")
        if step % steps_per_job == 0:
            nxt = nxt.checkpoint()
            change = nxt.agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score"))).first()[0]
            ranks = nxt.drop("_old")
            if change < relative_tolerance:
                return ranks.select("node", "score")
        else:
            ranks = nxt.drop("_old")
