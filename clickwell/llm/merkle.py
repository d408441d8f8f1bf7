"""Manifest of a corpus as a Merkle tree, and verification of received documents against it.

Each document is a leaf.  The leaves of a source form a tree in the order of
their ids, and the sources' roots form the tree above.  A document's path (the
hashes beside its own on each level) proves that it belongs to the root,
without any other document.

A level is built by a slot pivot: nodes are grouped by parent, and conditional
aggregates put each child into the column of its slot.  The columns together
are hashed for the parent; without a child's own column they are its siblings.
Groups hold at most ``FANOUT`` nodes, so a large source is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.operators.ordered import with_row_number

#: Children of a node.
FANOUT = 3
#: Columns of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SLOTS = [f"slot_{i}" for i in range(FANOUT)]
_PATH = "array<struct<left: string, right: string>>"


def leaf_hash() -> Column:
    """SHA-256 over the fields of a document; each has its length in front, so that no two documents read alike."""
    values = [F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Levels above ``leaves`` (``tree``, ``at`` from 0, ``node``), up to the one where each tree has ended.

    A row holds the children of one parent.  Where a tree had only one node
    left, ``top`` is true and ``node`` is that node itself.
    """
    levels, nodes = [], leaves
    while True:
        slots = [F.max(F.when(F.col("at") % FANOUT == i, F.col("node"))).alias(name) for i, name in enumerate(_SLOTS)]
        runs = nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at")).agg(*slots)
        top = (F.col("at") == 0) & F.col("slot_1").isNull()
        node = F.when(top, F.col("slot_0")).otherwise(F.sha2(F.concat_ws("", *_SLOTS), 256))
        levels.append(runs.select("tree", "at", *_SLOTS, top.alias("top"), node.alias("node")).checkpoint())
        nodes = levels[-1].where(~F.col("top"))
        if nodes.isEmpty():
            return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree, as (``tree``, ``node``)."""
    tops = levels[0].where("top")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("top"))
    return tops.select("tree", "node")


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with the columns of their tree in ``tops``, whose ``path`` starts with the leaf's own siblings."""
    given = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for nodes in [*reversed(levels), leaves]:
        if above is not None:
            own = F.col("at") % FANOUT
            beside = [F.concat_ws("", *[F.when(test(own, i), F.col(f"above.{name}")) for i, name in enumerate(_SLOTS)]) for test in (lambda a, b: a > b, lambda a, b: a < b)]
            step = F.array(F.struct(beside[0].alias("left"), beside[1].alias("right"))).cast(_PATH)
            path = F.when(F.col("above.top"), F.col("above.path")).otherwise(F.concat(step, "above.path"))
            parents = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.struct("top", *_SLOTS, "path", *given).alias("above"))
            found = nodes.join(parents, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / FANOUT) == F.col("_at")))
            found = found.select(*nodes.columns, path.alias("path"), *[f"above.{c}" for c in given])
        if nodes is leaves:
            return found
        ended = nodes.where("top").join(tops, "tree")
        above = ended if above is None else found.unionByName(ended)


def build_manifest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``subroot`` (of the source), ``root`` and ``path`` of each document.

    ``path`` lists, from the leaf up, the joined hashes to the left and right
    of the document's branch.  Sources are in byte order, null first.  A tree's
    only node is its root, and a last node without siblings is hashed alone.
    Documents that share an id are in the order of their hashes; repeated rows
    are leaves of their own.  Columns besides ``FIELDS`` are not covered.  An
    empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    hashed = docs.select(*FIELDS).select("doc_id", "source", tree.alias("tree"), leaf_hash().alias("node"))
    leaves = with_row_number(hashed, ["tree"], ["doc_id", "node"], "at", dtype="long").select("doc_id", "source", "tree", (F.col("at") - 1).alias("at"), "node").checkpoint()
    levels = _levels(leaves)
    sources = with_row_number(_tops(levels), [], ["tree"], "at", dtype="long").select(F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), "node", F.col("tree").alias("source")).checkpoint()
    upper = _levels(sources)
    root = _tops(upper).select("tree", F.array().cast(_PATH).alias("path"), F.col("node").alias("root"))
    subroots = _descend(sources, upper, root).select(F.col("source").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    return _descend(leaves, levels, subroots).select("doc_id", "source", F.col("node").alias("leaf"), "subroot", "root", "path")


def verify(manifest: DataFrame, received: DataFrame) -> DataFrame:
    """``manifest`` with ``folded_root``, which the received document gives with the path, and ``verified``: whether it is the root.

    Documents are matched by ``doc_id``, null with null.  One that was not
    received has no ``folded_root`` and is not verified.  If different texts
    came under one id, each is compared and gives a row; equal rows count once.
    """
    leaves = received.select(F.col("doc_id").alias("_id"), leaf_hash().alias("_leaf")).distinct()
    folded = F.aggregate("path", F.col("_leaf"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    joined = manifest.join(leaves, manifest["doc_id"].eqNullSafe(leaves["_id"]), "left")
    return joined.select(*manifest.columns, folded.alias("folded_root")).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
