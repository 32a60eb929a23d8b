"""Aggregate expressions with the statistics conventions of the project.

Quantiles are exact and interpolate linearly between order statistics at
position q * (n - 1); standard deviations are sample ones unless named `_pop`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.columns import col


def median(c: str | Column) -> Column:
    """Exact interpolated median of the non-null values, for groups known to be small.

    Spark merges all distinct values of a group in one task; large groups use
    `lanecast.operators.quantiles` instead.
    """
    return F.percentile(col(c), 0.5)


def quantiles(c: str | Column, probs: list[float]) -> Column:
    """Array of exact interpolated quantiles; one pass for all probabilities."""
    return F.percentile(col(c), [float(p) for p in probs])


def count_if(condition: Column) -> Column:
    """Rows where the condition holds (unknown counts as not holding), as bigint."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("bigint"), F.lit(0).cast("bigint"))


def round_half_even(c: Column, digits: int) -> Column:
    return F.bround(c, digits)
