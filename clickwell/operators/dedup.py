"""Keyed deduplication and latest-row-per-key.

Both are expressed as aggregations rather than window sorts: Spark combines
them map-side (partial aggregation), so only one row per key and partition
crosses the shuffle, and a key with many copies never forces a sort of all
its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.sources import fs

#: Bytes of input files whose rows one task compares.
TASK_BYTES = 16 << 20


def dedup_by_key(df: DataFrame, keys: list[str] | tuple[str, ...],
                 prefer: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per key (NULL keys compare equal).

    The surviving copy is the least by ``prefer`` and then by the remaining
    columns, so the result does not depend on input order or partitioning.
    Column order is kept.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(prefer) + [c for c in rest if c not in prefer]
    if not rest:
        return df.dropDuplicates(keys)
    survivor = F.min(F.struct(*[F.col(c).alias(c) for c in ordered])).alias("_s")
    out = df.groupBy(*keys).agg(survivor)
    return out.select(*[F.col(c) if c in keys else F.col(f"_s.{c}").alias(c) for c in df.columns])


def dealt_by_key(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """``df`` dealt by ``keys`` to more tasks when the session's shuffle partitions are too few for its files.

    Grouping by these keys then needs no other shuffle, and what a task holds
    does not grow with the input.  Rows are not combined before this shuffle,
    so it suits keys with few copies.
    """
    spark = df.sparkSession
    tasks = fs.total_size(spark, df.inputFiles()) // TASK_BYTES
    return df.repartition(tasks, *keys) if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else df


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...],
                   sequence: list[str] | tuple[str, ...]) -> DataFrame:
    """Newest row per key: the greatest ``sequence`` tuple wins.

    Tuples compare field by field; a NULL field is smaller than any value, so
    among equal timestamps a non-NULL value beats NULL.  Strings compare by
    code point (byte order of UTF-8).  Column order is kept.
    """
    keys = list(keys)
    seq = list(sequence)
    rest = [c for c in df.columns if c not in keys and c not in seq]
    newest = F.max(F.struct(*[F.col(c).alias(c) for c in seq + rest])).alias("_n")
    out = df.groupBy(*keys).agg(newest)
    return out.select(*[F.col(c) if c in keys else F.col(f"_n.{c}").alias(c) for c in df.columns])
