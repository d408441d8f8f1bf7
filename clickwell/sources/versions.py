"""Snapshot tables replaced atomically.

A snapshot table is a folder of complete versions, ``v=<number>``; a version
counts once Spark's job commit has written its ``_SUCCESS`` marker.  Readers
take the newest complete version, so they see either the old or the new table,
never a half-written one.  Writing the same version number again (a replayed
micro-batch) overwrites it with the same rows.  A version may record which
inputs it was built from, so a refresh with unchanged inputs can skip the
rebuild and leave the table as it is.  Older versions stay for
readers that still hold them; removing them is a retention decision left to
the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.sources import fs

_PREFIX = "v="


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    found = []
    for name in fs.list_names(spark, root):
        if name.startswith(_PREFIX) and fs.exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def current_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    versions = [v for v in complete_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version (older than ``before`` if given), or None."""
    v = current_version(spark, root, before)
    return None if v is None else spark.read.parquet(version_path(root, v))


def inputs_of(spark: SparkSession, root: str, version: int) -> str | None:
    """The input description stored with a version (see ``write_version``)."""
    return fs.read_text(spark, f"{version_path(root, version)}/_INPUTS")


def is_current_for(spark: SparkSession, root: str, inputs: str) -> bool:
    """True when the newest version was built from exactly ``inputs``."""
    v = current_version(spark, root)
    return v is not None and inputs_of(spark, root, v) == inputs


def write_version(df: DataFrame, root: str, version: int | None = None,
                  cluster_by: list[str] | None = None, inputs: str | None = None) -> int:
    """Write ``df`` as a new complete version and return its number.

    With ``cluster_by`` the rows are range-partitioned and sorted on those
    columns, so Parquet row-group statistics let readers skip data when they
    filter on them.
    """
    spark = df.sparkSession
    if version is None:
        latest = current_version(spark, root)
        version = 0 if latest is None else latest + 1
    if cluster_by:
        df = df.repartitionByRange(*[F.col(c) for c in cluster_by]).sortWithinPartitions(*cluster_by)
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    if inputs is not None:
        fs.write_text(spark, f"{path}/_INPUTS", inputs)
    return version
