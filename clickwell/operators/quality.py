"""Named data-quality rules.

A rule is a name and a SQL predicate.  A row passes a rule when the predicate
is true; false and NULL both fail.  ``expect_all`` keeps the rows that pass
every rule (the rules are pushed into the scan where Spark can), and
``rule_failures`` counts, per rule, the rows that fail it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passes(rule_sql: str) -> Column:
    """Boolean column, true only when the rule's predicate is true."""
    return F.coalesce(F.expr(rule_sql), F.lit(False))


def passes_all(rules: dict[str, str]) -> Column:
    return reduce(lambda a, b: a & b, (passes(sql) for sql in rules.values()), F.lit(True))


def expect_all(df: DataFrame, rules: dict[str, str], observe_as: str | None = None) -> DataFrame:
    """Rows that pass every rule.

    With ``observe_as``, the number of rows failing each rule is also
    published as Spark observed metrics under that name (per query run, or per
    micro-batch in the stream's progress), at the cost of one conditional
    count per rule in the same pass.
    """
    if observe_as:
        df = df.observe(observe_as, F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(~passes(sql)).alias(name) for name, sql in rules.items()])
    return df.where(passes_all(rules))


def failure_flags(rules: dict[str, str]) -> list[Column]:
    """One 0/1 column per rule, named after it: 1 when the row fails it."""
    return [F.when(passes(sql), 0).otherwise(1).alias(name) for name, sql in rules.items()]


def rule_failures(df: DataFrame, rules: dict[str, str], by: list[str] | None = None) -> DataFrame:
    """Long table (``*by``, rule, failed_rows, total_rows) of rule failures.

    One aggregation pass: each rule is a conditional count, so the counts are
    combined map-side before any shuffle.  Rules with no failures give 0.
    """
    by = by or []
    aggs = [F.count_if(~passes(sql)).alias(name) for name, sql in rules.items()]
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return wide.select(
        *by,
        F.expr(f"stack({len(rules)}, {stack}) as (rule, failed_rows)"),
        "total_rows",
    )
