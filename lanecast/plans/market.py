"""Jobs on the state of the market: trends, lane history, drift, and one row per shipment or city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators import folds, market, postings
from lanecast.plans.common import coerced
from lanecast.sources.tables import read_table


def latest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per labelled shipment: the posting that arrived last, and how many there were."""
    return postings.latest_postings(read_table(spark, folder, "loads"))


def standardize_cities(spark: SparkSession, folder: str) -> DataFrame:
    """One name for all spellings of a city in the labelled and open loads."""
    return postings.city_spellings([read_table(spark, folder, name) for name in ("loads", "open_loads")])


def weekly_rate_index(spark: SparkSession, folder: str) -> DataFrame:
    """Median rate per mile per ISO week and equipment value."""
    return market.weekly_rate_index(coerced(spark, folder))


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each input of the open loads has moved from the labelled loads."""
    return market.input_drift(coerced(spark, folder), coerced(spark, folder, "open_loads"))


def lane_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier loads on the same route, pickup and delivery were paid per mile, for every posting."""
    columns = ["load_id", "date", "pickup", "delivery"]
    labelled = folds.usable(coerced(spark, folder)).select(
        F.lit("loads").alias("dataset"), *columns, market.paid_per_mile().alias("_rate")
    )
    unpriced = coerced(spark, folder, "open_loads").select(
        F.lit("open_loads").alias("dataset"), *columns, F.lit(None).cast("double").alias("_rate")
    )
    return market.with_lane_history(labelled.unionByName(unpriced), F.col("_rate")).drop("pickup", "delivery", "_rate")
