"""Exact top-k search by inner product with a pivot-distance index.

With one more component that brings all vectors to the same length, the
largest inner product belongs to the nearest vector, so distances can rule
vectors out.  Each vector is keyed by its nearest pivot and the distance to
it; sorted by this key, vectors form blocks that lie in thin rings around a
pivot.  Queries visit the rings in the order of how near they can be, and stop
where the triangle inequality shows that no closer vector can follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots (a sample; every vector is indexed), vectors in a block, and queries that travel together.
PIVOTS, BLOCK, TOGETHER = 16, 256, 512


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x); without vectors that hold null, NaN or infinity."""
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    sound = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound & (F.size("embedding") > 0), F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``v`` (whole numbers as doubles, see
    ``quantized``).  A query never finds its own id; equal scores go to the
    smaller id; with fewer than ``k`` others all are returned.  Vectors whose
    length differs from that of the pivots take no part.  Rows that repeat an
    id count once.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.dropDuplicates(["vec_id"]), queries.dropDuplicates(["vec_id"])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = len(sample[0]["v"])
    vectors, queries = vectors.where(F.size("v") == width), queries.where(F.size("v") == width)
    longest = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    pivots = _level(np.array([r["v"] for r in sample if len(r["v"]) == width]), longest)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distance = _distances(_level(_matrix(batch.column("v")), longest), pivots)
                nearest = distance.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(distance[np.arange(len(batch)), nearest])], names=["vec_id", "v", "pivot", "distance"])

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            ids, v = batch.column("vec_id").to_numpy(), _matrix(batch.column("v")) if len(batch) else None
            edges = np.concatenate([[0], np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)]])
            cuts = [(a, min(a + BLOCK, end)) for start, end in zip(edges[:-1], edges[1:], strict=True) for a in range(start, end, BLOCK)]
            yield pa.record_batch(
                {
                    "pivot": pa.array([pivot[a] for a, _ in cuts], pa.int64()),
                    "low": pa.array([distance[a] for a, _ in cuts], pa.float64()),
                    "high": pa.array([distance[b - 1] for _, b in cuts], pa.float64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in cuts], pa.binary()),
                    "block": pa.array([v[a:b].astype(np.int32).tobytes() for a, b in cuts], pa.binary()),
                }
            )

    keyed = vectors.select("vec_id", "v").mapInArrow(key, "vec_id long, v array<double>, pivot long, distance double")
    ordered = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance")
    index = ordered.mapInArrow(rings, "pivot long, low double, high double, ids binary, block binary").checkpoint()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries that travel together, once for each pivot, with the span of their distances to it."""
        for batch in batches:
            for part in (batch.slice(i, TOGETHER) for i in range(0, len(batch), TOGETHER)):
                ids, v = part.column("vec_id").to_numpy(), _matrix(part.column("v"))
                distance = _distances(np.column_stack([v, np.zeros(len(v))]), pivots)
                n = len(pivots)
                yield pa.record_batch(
                    {
                        "party": pa.array([int(ids.min())] * n, pa.int64()),
                        "pivot": pa.array(range(n), pa.int64()),
                        "near": pa.array(distance.min(axis=0)),
                        "far": pa.array(distance.max(axis=0)),
                        "query_ids": pa.array([ids.tobytes()] * n, pa.binary()),
                        "queries": pa.array([v.astype(np.int32).tobytes()] * n, pa.binary()),
                    }
                )

    parties = queries.select("vec_id", "v").mapInArrow(gather, "party long, pivot long, near double, far double, query_ids binary, queries binary")
    gap = F.greatest(F.lit(0.0), F.col("near") - F.col("high"), F.col("low") - F.col("far"))
    visits = parties.join(index, "pivot").withColumn("gap", gap).repartition("party", "pivot").sortWithinPartitions("party", "gap")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        party, best = None, None
        for batch in batches:
            for row in range(len(batch)):
                value = {name: batch.column(name)[row].as_py() for name in ("party", "gap", "low", "high", "pivot")}
                if value["party"] != party:
                    if best is not None:
                        yield best.rows()
                    party = value["party"]
                    best = _Best(batch.column("query_ids")[row].as_py(), batch.column("queries")[row].as_py(), width, k, pivots, longest)
                if not best.done(value["gap"]):
                    best.visit(value["pivot"], value["low"], value["high"], batch.column("ids")[row].as_py(), batch.column("block")[row].as_py())
        if best is not None:
            yield best.rows()

    found = visits.select("party", "pivot", "gap", "low", "high", "query_ids", "queries", "ids", "block").mapInArrow(expand, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _level(v: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, so that all are equally long."""
    return np.column_stack([v, np.sqrt(np.maximum(longest - (v * v).sum(axis=1), 0))])


class _Best:
    """The best vectors so far for queries that travel together."""

    def __init__(self, ids: bytes, queries: bytes, width: int, k: int, pivots: np.ndarray, longest: float):
        self.ids, self.v, self.k = np.frombuffer(ids, dtype=np.int64), np.frombuffer(queries, dtype=np.int32).reshape(-1, width).astype(np.float64), k
        self.distance = _distances(np.column_stack([self.v, np.zeros(len(self.v))]), pivots)
        self.reach = (self.v * self.v).sum(axis=1) + longest
        self.score = np.full((len(self.v), k), -np.inf)
        self.found = np.full((len(self.v), k), np.iinfo(np.int64).max)

    def radius(self) -> np.ndarray:
        """Distance of each query's last place; vectors beyond it cannot enter (with room for rounding)."""
        return np.sqrt(np.maximum(self.reach - 2 * self.score[:, -1], 0)) + 1e-3

    def done(self, gap: float) -> bool:
        return gap > self.radius().max()

    def visit(self, pivot: int, low: float, high: float, ids: bytes, block: bytes) -> None:
        away = self.distance[:, pivot]
        rows = np.flatnonzero(np.maximum(away - high, low - away) <= self.radius())
        if not len(rows):
            return
        ids = np.frombuffer(ids, dtype=np.int64)
        score = self.v[rows] @ np.frombuffer(block, dtype=np.int32).reshape(len(ids), -1).T.astype(np.float64)
        score[self.ids[rows][:, None] == ids] = -np.inf
        every = np.concatenate([self.score[rows], score], axis=1)
        names = np.concatenate([self.found[rows], np.broadcast_to(ids, score.shape)], axis=1)
        order = np.lexsort((names, -every), axis=1)[:, : self.k]
        self.score[rows], self.found[rows] = np.take_along_axis(every, order, axis=1), np.take_along_axis(names, order, axis=1)

    def rows(self) -> pa.RecordBatch:
        full = self.score > -np.inf
        return pa.record_batch({"query_id": np.repeat(self.ids, full.sum(axis=1)), "vec_id": self.found[full], "score": self.score[full].astype(np.int64)})
