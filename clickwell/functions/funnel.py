"""Funnel stage mapping and exact half-up percentage rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwell.settings import FUNNEL_STAGES


def stage_number(event: Column, stages: dict = FUNNEL_STAGES) -> Column:
    """Funnel stage of an event type (NULL for other types)."""
    expr = None
    for name, (number, _) in stages.items():
        expr = (F if expr is None else expr).when(event == name, F.lit(number))
    return expr


def stage_label(event: Column, stages: dict = FUNNEL_STAGES) -> Column:
    """Display label of an event type's funnel stage (NULL for other types)."""
    expr = None
    for name, (_, label) in stages.items():
        expr = (F if expr is None else expr).when(event == name, F.lit(label))
    return expr


def percent_half_up(numerator: Column, denominator: Column, zero=0.0) -> Column:
    """``numerator / denominator * 100`` rounded half up to two decimals.

    Computed in integer arithmetic so that exact halves round up no matter how
    a double would represent them; returns ``zero`` when the denominator is 0
    or NULL.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = n * 20000 + d
    # exact integer floor division: (scaled - scaled mod 2d) is a multiple of 2d
    hundredths = ((scaled - F.pmod(scaled, d * 2)) / (d * 2)).cast("long")
    rounded = (hundredths / F.lit(100.0)).cast("double")
    zero_col = F.lit(zero).cast("double") if zero is not None else F.lit(None).cast("double")
    return F.when(d > 0, rounded).otherwise(zero_col)
