"""As-of lookup of versioned values.

Each version of a keyed value is valid from its ``valid_from`` until the next
version's (``valid_to``, NULL for the newest).  Because the intervals of a key
are disjoint, the lookup is an equi-join on the key with a range condition, and
each event matches at most one version.  A key has few versions (weekly
snapshots), so the join's fan-out before the range filter stays small, and
adaptive execution splits partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str,
          values: list[str], valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Left-join each event with the version of its key valid at time ``at``.

    Events with a NULL time or without a version that old get NULL values.
    """
    v = versions.select(F.col(key).alias("_vkey"), F.col(valid_from).alias("_vfrom"),
                        F.col(valid_to).alias("_vto"), *values)
    cond = (F.col(key) == F.col("_vkey")) & (F.col("_vfrom") <= F.col(at)) \
        & (F.col("_vto").isNull() | (F.col(at) < F.col("_vto")))
    return events.join(v, cond, "left").drop("_vkey", "_vfrom", "_vto")
