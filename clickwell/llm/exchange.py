"""Columns of numbers as compact binary values, and marks on parts of documents.

Looking for repeated text compares every part of every document with all
others.  Shuffling one row for each part would cost several times the size of
the text, so tasks put the parts of many documents into one row per bucket,
as packed arrays.  Spark shuffles these rows by bucket, and a task then sees
all parts of its bucket together.

A part is known by its document's id and its *place*: the offset in the
document, plus a 16-bit tag of the whole text in the high bits, which tells
rows apart that share an id but not their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a place that hold the offset; the tag stands above them.
OFFSET_BITS = 40
OFFSET_MASK = (1 << OFFSET_BITS) - 1
#: Stands for a null document id and sorts before all others.
NO_ID = -(1 << 63)

_PRIME, _FACTOR = (1 << 31) - 1, 48271
_ZSTD = pa.Codec("zstd", compression_level=3)


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed differences; small when neighbours are close."""
    values = np.ascontiguousarray(values, dtype=np.int64)
    steps = values.copy()
    steps[1:] -= values[:-1]
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    planes = np.frombuffer(_ZSTD.decompress(data[8:], 8 * n), dtype=np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def squeeze(data: np.ndarray) -> bytes:
    """Bytes of text, compressed."""
    return len(data).to_bytes(8, "little") + _ZSTD.compress(np.ascontiguousarray(data), asbytes=True)


def expand(data: bytes) -> bytes:
    n = int.from_bytes(data[:8], "little")
    return _ZSTD.decompress(data[8:], n, asbytes=True) if n else b""


def unpack_column(table: pa.Table, name: str) -> np.ndarray:
    parts = [unpack(x) for x in table.column(name).to_pylist() if x is not None]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def bucket_count(spark: SparkSession) -> int:
    """Buckets for a shuffle, more than its partitions so that they even out."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Results collected within this block leave no shuffle files behind, which would otherwise stay until the driver collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def hash_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def id_bucket(doc_id: np.ndarray, buckets: int) -> np.ndarray:
    return np.mod(np.mod(doc_id, _PRIME) * _FACTOR, _PRIME) % buckets


def id_bucket_column(doc_id: Column, buckets: int) -> Column:
    """The same bucket as ``id_bucket``, as a Spark expression."""
    prime = F.lit(_PRIME)
    return F.pmod(F.pmod(doc_id, prime) * F.lit(_FACTOR), prime) % F.lit(buckets)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Texts with the id and tag that places refer to; ``doc_id`` keeps its null."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 16)).alias("tag"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def grouped(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal buckets together (each in its old order), and bounds of the buckets."""
    small = values.astype(np.uint16) if buckets < 1 << 16 else values
    return np.argsort(small, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(values, minlength=buckets))])


MARKS = "bucket long, keys binary, places binary, lengths binary"


def mark_rows(key: np.ndarray, place: np.ndarray, length: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Marked stretches of documents as rows for ``with_marks``, by bucket of the document."""
    order = np.lexsort((place, key))
    key, place, length = key[order], place[order], length[order]
    order, bounds = grouped(id_bucket(key, buckets), buckets)
    full = np.flatnonzero(np.diff(bounds))
    parts = [order[bounds[b] : bounds[b + 1]] for b in full]
    return pa.record_batch(
        {"bucket": pa.array(full, pa.int64())}
        | {name: pa.array([pack(values[p]) for p in parts], pa.binary()) for name, values in (("keys", key), ("places", place), ("lengths", length))}
    )


def with_marks(docs: DataFrame, marks: DataFrame, buckets: int, apply, schema: str) -> DataFrame:
    """Bring the marks of each document to its text.

    ``apply(table, marks)`` gets some whole documents (columns of
    ``keyed_texts``) and a ``Marks``; it returns a table of ``schema``.
    """
    texts = keyed_texts(docs).withColumn("bucket", id_bucket_column(F.col("key"), buckets))

    def meet(texts: pa.Table, marks: pa.Table) -> pa.Table:
        return apply(texts, Marks(*(unpack_column(marks, c) for c in ("keys", "places", "lengths"))))

    return texts.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(meet, schema)


class Marks:
    """Marked stretches of some documents."""

    def __init__(self, key: np.ndarray, place: np.ndarray, length: np.ndarray):
        order = np.lexsort((place, key))
        self.key, self.place, self.length = key[order], place[order], length[order]

    def covered(self, key: np.ndarray, tag: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which items of the documents lie in a marked stretch; ``offsets`` bounds each document's items."""
        first, last = np.searchsorted(self.key, key, "left"), np.searchsorted(self.key, key, "right")
        n = last - first
        row = np.repeat(np.arange(len(key)), n)
        at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        own = (self.place[at] >> OFFSET_BITS) == tag[row]
        row, at = row[own], at[own]
        start = offsets[row] + (self.place[at] & OFFSET_MASK)
        steps = np.bincount(start, minlength=offsets[-1] + 1) - np.bincount(start + self.length[at], minlength=offsets[-1] + 1)
        return np.cumsum(steps[:-1]) > 0


def digests(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """SHA-256 of each document's bytes."""
    view = memoryview(np.ascontiguousarray(data))
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
