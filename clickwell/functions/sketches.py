"""Distinct-count estimates from mergeable sketches.

Estimates use Spark's HLL sketches (Apache DataSketches): a group with few
distinct values keeps them as a list or set and is counted exactly, a larger
one switches to HyperLogLog registers.  Spark's HyperLogLog++
(``approx_count_distinct``) has no exact small mode, so two values that share
a register turn a true 2 into 1 -- a 50% error on tiny groups.

The sketch is unioned with itself before the estimate is read: a sketch built
in one pass reads its estimate from an insertion-order dependent accumulator,
while a union uses the register-only estimator, so the estimate is the same
however the rows were ordered or split over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def lg_k_for(rsd: float) -> int:
    """Sketch size (log2 of the register count) giving about ``rsd`` relative
    standard error (1.04 / sqrt(2^k))."""
    return max(4, min(21, math.ceil(math.log2((1.04 / rsd) ** 2))))


def distinct_estimate(c: Column | str, rsd: float = 0.05) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` (an aggregate)."""
    sketch = F.hll_sketch_agg(c, lg_k_for(rsd))
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
