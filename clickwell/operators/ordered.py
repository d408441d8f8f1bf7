"""Ordered scans that stay balanced when one group holds a large share of rows.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one
task.  That breaks down when one visitor (a crawler) or one event type holds a
third of all rows.  The operators here range-partition the rows on
``(group, order)`` instead, so a hot group is split over many partitions of
similar size, compute the scan inside each ``(partition, group)`` slice, and
then add a carry from earlier partitions of the same group.

The carry comes from a summary with one row per ``(partition, group)`` slice
(a "partition" here is a key range, see ``range_partitioned``);
its size is about the number of groups plus the number of partitions, never
the number of rows.  A window over that summary, per group and ordered by
partition, gives each slice the combined value of everything before it, and a
join on ``(partition, group)`` puts it back on the rows.  The join needs no new
shuffle of the rows, which are already hash-partitioned on the same columns by
the slice window.

All order columns are ascending; callers express a descending order by a
negated sort key.  Range partitioning puts equal sort keys in one partition, so
ties never straddle a partition boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"


def range_partitioned(df: DataFrame, sort_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``_part``, the index of the sort-key range a row falls in.

    Spark's range partitioner samples the keys and moves the rows; ranges
    follow each other in key order, equal keys share one, and a hot key prefix
    is cut into several.  The moved rows are checkpointed, so that every branch
    of a plan that reads them sees the same ranges.  Without ``partitions``,
    adaptive execution merges neighbouring ranges that are small.  A frame that
    already has ``_part`` is returned unchanged, so consecutive scans over the
    same order share it.
    """
    if PART in df.columns:
        return df
    cols = [F.col(c) for c in sort_cols]
    moved = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return moved.withColumn(PART, F.spark_partition_id()).checkpoint()


def _slice_window(group: list[str], order: list[str]):
    return Window.partitionBy(PART, *group).orderBy(*[F.col(c).asc() for c in order])


def _join_carry(rows: DataFrame, carry: DataFrame, group: list[str]) -> DataFrame:
    """Left-join the per-slice carry back onto the rows on ``(_part, group)``.

    Group columns must not be NULL.  Without groups the carry has one row per
    partition, a bound we choose, so it is broadcast.
    """
    if not group:
        return rows.join(F.broadcast(carry), PART, "left")
    keys = [PART] + group
    renamed = carry.select(*[F.col(k).alias(f"_ck_{k}") for k in keys],
                           *[c for c in carry.columns if c not in keys])
    cond = [F.col(k) == F.col(f"_ck_{k}") for k in keys]
    return rows.join(renamed, cond, "left").drop(*[f"_ck_{k}" for k in keys])


def with_row_number(df: DataFrame, group: list[str], order: list[str], out: str,
                    partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """``row_number()`` per group in ``order`` (ascending), without one task per group.

    Groups that may exceed 2**31 rows need ``dtype="long"``.

    Ties in ``order`` get distinct numbers in an unspecified order; make the
    order total for stable numbers.
    """
    parted = range_partitioned(df, group + order, partitions)
    local = parted.withColumn("_local", F.row_number().over(_slice_window(group, order)))
    counts = parted.groupBy(PART, *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(PART, *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = _join_carry(local, carry, group)
    return joined.withColumn(out, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast(dtype)) \
        .drop("_local", "_offset")


def with_previous(df: DataFrame, group: list[str], order: list[str], values: list[str],
                  prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v`` = value of ``v`` on the previous row of the same group.

    NULL on a group's first row.  Works like ``lag(v)`` over
    ``partitionBy(group).orderBy(order)`` but keeps hot groups spread out.
    """
    parted = range_partitioned(df, group + order, partitions)
    w = _slice_window(group, order)
    local = parted.select("*", F.row_number().over(w).alias("_pos"),
                          *[F.lag(v).over(w).alias(prefix + v) for v in values])
    last = parted.groupBy(PART, *group).agg(
        F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])).alias("_last"))
    before = Window.partitionBy(*group).orderBy(PART)
    carry = last.select(PART, *group, F.lag("_last").over(before).alias("_carry"))
    joined = _join_carry(local, carry, group)
    first = F.col("_pos") == 1
    for i, v in enumerate(values):
        joined = joined.withColumn(prefix + v, F.when(first, F.col(f"_carry._v{i}")).otherwise(F.col(prefix + v)))
    return joined.drop("_pos", "_carry")


def with_running_max(df: DataFrame, group: list[str], order: str, value: str, out: str,
                     strictly_before: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = greatest ``value`` over the group's rows up to this row.

    Rows with equal ``order`` values see each other (a range frame), so the
    result does not depend on how ties are ordered.  With ``strictly_before``
    the frame holds only rows whose ``order`` value is strictly smaller.
    ``order`` must be numeric or a timestamp.
    """
    parted = range_partitioned(df, group + [order], partitions)
    key = F.unix_micros(F.col(order)) if dict(df.dtypes)[order].startswith("timestamp") else F.col(order)
    upper = -1 if strictly_before else 0
    w = Window.partitionBy(PART, *group).orderBy(key).rangeBetween(Window.unboundedPreceding, upper)
    local = parted.withColumn("_local", F.max(value).over(w))
    totals = parted.groupBy(PART, *group).agg(F.max(value).alias("_m"))
    before = (Window.partitionBy(*group) if group else Window).orderBy(PART) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(PART, *group, F.max("_m").over(before).alias("_carry"))
    joined = _join_carry(local, carry, group)
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop("_local", "_carry")
