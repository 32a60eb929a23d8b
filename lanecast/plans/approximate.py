"""Approximate profiling jobs for very large load tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanecast.operators import approximate
from lanecast.sources.tables import read_table


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_numeric_summary(read_table(spark, folder, "loads"))


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_routes(
        {"loads": read_table(spark, folder, "loads"), "open_loads": read_table(spark, folder, "open_loads")}
    )


def approx_median_by_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_median_by_equipment(read_table(spark, folder, "loads"))
