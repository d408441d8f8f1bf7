"""Find near-duplicate documents: MinHash with tensored banding, then an exact check.

A document is the set of its word shingles.  Two small collections of MinHash
bands are computed, and every pair of a band from the first and a band from the
second makes a key: ``BANDS`` squared keys from twice ``BANDS`` bands.
Documents that share a key are candidates.  Candidates are linked only if
their full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.llm import exchange as ex
from clickwell.llm.components import connected_components
from clickwell.llm.textarrays import SPACED, RollingHash, Texts, mix, text_slices

#: Bands in each of the two collections, and MinHashes in a band.  Two sets with
#: a similarity of 0.8 share no key with a probability of about 1 in 100,000.
BANDS, ROWS = 12, 2
#: Candidates that are compared in one task; a larger group is compared block by block.
BLOCK = 2000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, (2 * BANDS, ROWS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: The band of each collection that a key joins: first each with its counterpart, then all other pairs.
_PAIRS = np.indices((BANDS, BANDS)).reshape(2, -1)
_FEW, _OTHERS = _PAIRS[:, _PAIRS[0] == _PAIRS[1]], _PAIRS[:, _PAIRS[0] != _PAIRS[1]]


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by likeness; one result row for each.

    A text is lower-cased (A-Z) and split at ASCII white space; its set holds
    each run of ``shingle`` words once, or all its words as one run if they are
    fewer.  Two documents are linked if their sets share at least ``percent``
    per cent of their union.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is the document's own).

    Null and blank texts have an empty set and are linked with nothing.  A null
    id comes before all others.  Rows that repeat an id and a text share their
    result.  Other columns are ignored.
    """
    texts = ex.keyed_texts(docs).select("key", "text")
    seen = texts.mapInArrow(lambda batches: _signatures(batches, shingle), "key long, n_shingles long, node long, bands binary").checkpoint()
    sets = seen.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("first"), F.min("bands").alias("bands")).checkpoint()

    # a few keys find most links; with documents named by their smallest neighbour, the many other keys add only what is missing
    few = _candidates(sets, _FEW).checkpoint()
    nearest = few.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("near"))
    named = sets.join(nearest, "node", "left").select(F.coalesce("near", "node").alias("node"), "bands")
    groups = connected_components(few.unionByName(_candidates(named, _OTHERS)))

    members = groups.join(sets.select("node", "first"), "node")
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(sizes, "root").select("root", "first", "blocks", F.pmod("node", "blocks").alias("block"))
    cells = (
        members.join(texts, members["first"] == texts["key"])
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text")
    )
    links = cells.groupBy("root", "low", "high").applyInArrow(lambda table: _similar(table, shingle, percent), "a long, b long")

    linked = connected_components(links)
    named = linked.join(sets.select("node", "first"), "node")
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    known = sets.select("node", "first").join(linked, "node", "left").join(smallest, "root", "left").select("node", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "key")
    return seen.join(known, "node", "left").select(
        F.nullif("key", F.lit(ex.NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(ex.NO_ID)).alias("component_id"),
        (component == F.col("key")).alias("kept"),
    )


def _shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, as hashes one after the other with offsets."""
    words = texts.words(SPACED, lower=True)
    rolling = RollingHash(words.hashes())
    n = np.diff(words.offsets)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(n)), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + words.offsets[row]
    hashes = rolling.ranges(start, np.minimum(start + size, words.offsets[row + 1]))
    order = np.argsort(hashes)
    order = order[np.argsort(row[order].astype(np.uint16) if len(n) < 1 << 16 else row[order], kind="stable")]
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(hashes) != 0)
    return hashes[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def _nodes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each set: the same for equal sets, and for others with a probability of 2**-64."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            hashes, offsets = _shingle_sets(texts, size)
            count = np.diff(offsets)
            full = np.flatnonzero(count)
            bands = np.zeros((len(count), 2 * BANDS), dtype=np.uint64)
            for band in range(2 * BANDS if len(full) else 0):
                for factor, turn in _FACTORS[band]:
                    least = np.minimum.reduceat((hashes ^ turn) * factor, offsets[full])
                    bands[full, band] = mix(bands[full, band] + least)
            yield pa.record_batch(
                {
                    "key": batch.column("key").slice(texts.rows.start, len(texts.rows)),
                    "n_shingles": pa.array(count, pa.int64()),
                    "node": pa.array(_nodes(hashes, offsets)),
                    "bands": pa.array([x.tobytes() for x in bands], pa.binary()),
                }
            )


def _candidates(sets: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Links (``a``, ``b``) that connect the nodes of ``sets`` (``node``, ``bands``) that share a key of ``pairs``."""
    buckets = ex.bucket_count(sets.sparkSession)
    sent = sets.select("node", "bands").mapInArrow(lambda batches: _band_keys(batches, buckets, pairs), "bucket long, keys binary, nodes binary")
    return sent.groupBy("bucket").applyInArrow(_shared_keys, "a long, b long")


def _band_keys(batches: Iterator[pa.RecordBatch], buckets: int, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Keys of many documents by bucket; documents here that keys connect are linked to the smallest, which stands for all."""
    for batch in batches:
        for part in (batch.slice(i, 5000) for i in range(0, len(batch), 5000)):
            node = part.column("node").to_numpy()
            bands = np.frombuffer(b"".join(part.column("bands").to_pylist()), dtype=np.uint64).reshape(-1, 2 * BANDS)
            keys = mix(bands[:, pairs[0]] + mix(bands[:, BANDS + pairs[1]])).ravel()
            nodes = np.repeat(node, pairs.shape[1])
            roots = _joined(keys, nodes)
            pair = np.unique(np.stack([roots, nodes])[:, roots != nodes], axis=1)
            keys, first = np.unique(keys, return_index=True)
            # a link found here travels as a key of its own, which its two ends share
            own = mix(pair[0].view(np.uint64) + mix(pair[1].view(np.uint64)))
            keys, nodes = np.concatenate([keys, own, own]), np.concatenate([roots[first], *pair])
            order, bounds = ex.grouped(ex.hash_bucket(keys, buckets), buckets)
            full = np.flatnonzero(np.diff(bounds))
            parts = [order[bounds[b] : bounds[b + 1]] for b in full]
            yield pa.record_batch(
                {
                    "bucket": pa.array(full, pa.int64()),
                    "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                    "nodes": pa.array([nodes[p].tobytes() for p in parts], pa.binary()),
                }
            )


def _shared_keys(table: pa.Table) -> pa.Table:
    """Links each document to the smallest that keys connect it with."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype=np.uint64)
    nodes = np.frombuffer(b"".join(table.column("nodes").to_pylist()), dtype=np.int64)
    roots = _joined(keys, nodes)
    pair = np.unique(np.stack([roots, nodes])[:, roots != nodes], axis=1)
    return pa.table({"a": pair[0], "b": pair[1]})


def _joined(keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Smallest node that each entry's node is connected with by shared keys."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    shared = np.zeros(len(keys), dtype=bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    names, entry = np.unique(nodes, return_inverse=True)
    at = entry[shared]
    _, key = np.unique(keys[shared], return_inverse=True)
    root = np.arange(len(names))
    while len(at):
        least = np.full(key.max() + 1, len(names))
        np.minimum.at(least, key, root[at])
        new = root.copy()
        np.minimum.at(new, at, least[key])
        new = new[new]
        if (new == root).all():
            break
        root = new
    return names[root[entry]]


def _similar(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Compare the full sets of a group; returns links that connect all who are similar.

    A document is compared with all others at once, through the documents that
    hold each of its shingles.  Documents that are connected already need no
    comparison with each other, so the largest connected part is left out.
    """
    parts = [_shingle_sets(texts, size) for batch in table.to_batches() for texts in text_slices(batch.column("text"))]
    node = np.concatenate([_nodes(*x) for x in parts])
    hashes = np.concatenate([x[0] for x in parts])
    count = np.concatenate([np.diff(x[1]) for x in parts])
    offsets = np.concatenate([[0], np.cumsum(count)])
    _, shingle = np.unique(hashes, return_inverse=True)
    holder = np.repeat(np.arange(len(count)), count)[np.argsort(shingle, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    label, done, links = np.arange(len(count)), np.zeros(len(count), dtype=bool), []
    while True:
        left = np.flatnonzero(~done)
        groups = np.bincount(label[left], minlength=len(count))
        largest = groups.argmax()
        left = left[label[left] != largest] if groups[largest] > 1 else left
        if not len(left):
            break
        source = left[0]
        done[source] = True
        own = shingle[offsets[source] : offsets[source + 1]]
        shared = np.bincount(np.concatenate([holder[begin[s] : begin[s + 1]] for s in own]), minlength=len(count))
        similar = np.flatnonzero(100 * shared >= percent * (count[source] + count - shared))
        new = np.unique(label[similar])
        if len(new) > 1:
            links += [(source, x) for x in similar[np.unique(label[similar], return_index=True)[1]]]
            label[np.isin(label, new)] = new[0]
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": node[ends[:, 0]], "b": node[ends[:, 1]]})
