"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanecast.operators.cleaning import coerce_types
from lanecast.sources.tables import read_table

PROFILED_TABLES = ("loads", "open_loads", "rate_template", "scenario_inputs")


def tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def coerced(spark: SparkSession, folder: str, name: str = "loads") -> DataFrame:
    """A table with its date parsed and NaN turned into null."""
    return coerce_types(read_table(spark, folder, name))
