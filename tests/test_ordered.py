"""The balanced ordered scans give the same answers as plain windows, also
when one group holds most rows and ties in the order are frequent.  The rows
are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickwell.operators.ordered import with_previous, with_row_number, with_running_max


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = 1 if rng.random() < 0.6 else rng.randint(2, 40)   # group 1 is hot
        rows.append((i, g, rng.randint(0, 500), rng.choice([None, rng.randint(0, 9)])))
    return spark.createDataFrame(rows, "id int, g int, t long, v int")


def _by_id(df, col):
    return {r.id: r[col] for r in df.select("id", col).collect()}


def test_row_number_matches_window(spark, skewed):
    got = _by_id(with_row_number(skewed, ["g"], ["t", "id"], "rn", partitions=7), "rn")
    w = Window.partitionBy("g").orderBy("t", "id")
    want = _by_id(skewed.withColumn("rn", F.row_number().over(w)), "rn")
    assert got == want


def test_global_row_number(spark, skewed):
    got = _by_id(with_row_number(skewed, [], ["t", "id"], "rn", partitions=5), "rn")
    want = _by_id(skewed.withColumn("rn", F.row_number().over(Window.orderBy("t", "id"))), "rn")
    assert got == want


def test_previous_matches_lag(spark, skewed):
    out = with_previous(skewed, ["g"], ["t", "id"], ["t", "v"], partitions=6)
    w = Window.partitionBy("g").orderBy("t", "id")
    ref = skewed.select("id", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"))
    assert _by_id(out, "prev_t") == _by_id(ref, "prev_t")
    assert _by_id(out, "prev_v") == _by_id(ref, "prev_v")


@pytest.mark.parametrize("strict", [False, True])
def test_running_max_matches_range_window(spark, skewed, strict):
    out = with_running_max(skewed, ["g"], "t", "v", "m", strictly_before=strict, partitions=6)
    w = Window.partitionBy("g").orderBy("t").rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    ref = skewed.withColumn("m", F.max("v").over(w))
    assert _by_id(out, "m") == _by_id(ref, "m")


def test_running_max_without_groups(spark, skewed):
    out = with_running_max(skewed, [], "t", "v", "m", strictly_before=True, partitions=4)
    ref = skewed.withColumn("m", F.max("v").over(Window.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)))
    assert _by_id(out, "m") == _by_id(ref, "m")


def test_hot_group_is_split_into_balanced_chunks(spark, skewed):
    from clickwell.operators.ordered import PART, range_partitioned
    n = 8
    parts = range_partitioned(skewed, ["g", "t", "id"], partitions=n)
    sizes = [r["count"] for r in parts.groupBy(PART).count().collect()]
    hot = parts.where("g = 1").select(PART).distinct().count()
    assert hot >= 3                                  # the 60% group spans several chunks
    assert max(sizes) <= 3 * skewed.count() / n      # no chunk holds much more than its share
