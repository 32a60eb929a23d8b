"""Typing, guards, cleaning, features and folds as jobs over the labelled loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.columns import (
    DISTANCE_TOP_LABEL,
    distance_band,
    flag,
    haversine_miles,
    nan_to_null,
    safe_ratio,
    weekday_name,
    weight_band,
)
from lanecast.operators import cleaning, features, folds
from lanecast.plans.common import coerced
from lanecast.session import output_dir
from lanecast.sources import ingest
from lanecast.sources.tables import read_table, table_path


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return coerced(spark, folder)


def input_guards(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Guard violations of the labelled and open loads; strict mode raises on any violation."""
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [cleaning.guard_counts(read_table(spark, folder, n), n) for n in ("loads", "open_loads")],
    )
    if strict:
        cleaning.enforce_guards(counts)
    return counts


def training_fold(spark: SparkSession, folder: str) -> DataFrame:
    return folds.training_period(coerced(spark, folder))


def cleaning_medians(spark: SparkSession, folder: str) -> DataFrame:
    medians = cleaning.cleaning_medians(training_fold(spark, folder))
    row = medians.first()
    if row["weight_median"] is None or row["market_index_median"] is None:
        raise ValueError("median weight or median market index is undefined on the training fold")
    return medians


def daily_index_mean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.daily_index_mean(training_fold(spark, folder))


def weight_flags(spark: SparkSession, folder: str) -> DataFrame:
    w = nan_to_null("weight")
    return read_table(spark, folder, "loads").select(
        "load_id",
        w.alias("weight"),
        flag(w.isNull()).alias("weight_missing"),
        flag(w < 0).alias("weight_negative"),
        flag(w >= cleaning.WEIGHT_CAP).alias("weight_at_positive_cap"),
        flag(w <= -cleaning.WEIGHT_CAP).alias("weight_at_negative_cap"),
    )


def impute_weight(spark: SparkSession, folder: str) -> DataFrame:
    loads = coerced(spark, folder)
    stats = cleaning.fit_cleaning(folds.training_period(loads))
    holdout = folds.holdout_period(loads)
    return cleaning.apply_cleaning(holdout, stats).select("load_id", "weight_raw", "weight", "weight_absolute")


def impute_market_index(spark: SparkSession, folder: str) -> DataFrame:
    loads = coerced(spark, folder)
    stats = cleaning.fit_cleaning(folds.training_period(loads))
    dated = loads.filter(F.col("date").isNotNull())
    return cleaning.apply_cleaning(dated, stats).select("load_id", "date", "market_index_missing", "market_index")


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    train = training_fold(spark, folder)
    stats = cleaning.fit_cleaning(train)
    return cleaning.cleaning_report(train, cleaning.apply_cleaning(train, stats))


def ingested(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the typed ingest keeps, computed without writing."""
    return folds.usable(coerced(spark, folder))


def ingest_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ingest of the labelled loads; writes the typed table and the quarantine, returns the typed rows."""
    out = output_dir(spark, "ingest_loads")
    typed, _ = ingest.ingest_loads(spark, table_path(folder, "loads"), out)
    return typed


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ingest of the labelled loads; returns how many rows were read, kept, and set aside per failed guard."""
    out = output_dir(spark, "ingest_loads")
    ingest.ingest_loads(spark, table_path(folder, "loads"), out)
    return spark.read.parquet(f"{out}/report")


def clean_training_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Fits cleaning on all usable labelled rows, saves the statistics, writes and returns the cleaned table."""
    usable = ingested(spark, folder)
    stats = cleaning.fit_cleaning(usable)
    out = output_dir(spark, "clean_training_loads")
    stats.save(f"{out}/cleaning_statistics")
    cleaning.apply_cleaning(usable, stats).write.mode("overwrite").parquet(f"{out}/cleaned")
    return spark.read.parquet(f"{out}/cleaned")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(ingested(spark, folder)).select(
        "load_id", "date", "day_of_week", "day_of_month", "day_of_year"
    )


def log_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.log_ratio_features(ingested(spark, folder)).select(
        "load_id", "log_distance", "log_weight", "weight_distance_ratio"
    )


def lane_haversine(spark: SparkSession, folder: str) -> DataFrame:
    return coerced(spark, folder).select("load_id", haversine_miles(*features.COORDINATES).alias("haversine_distance"))


def geo_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.geo_features(ingested(spark, folder)).select(
        "load_id",
        "latitude_difference",
        "longitude_difference",
        "latitude_difference_abs",
        "longitude_difference_abs",
        "haversine_distance",
        "distance_haversine_ratio",
        "distance_haversine_difference",
    )


def numeric_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return features.numeric_interactions(ingested(spark, folder)).select(
        "load_id", "market_distance_interaction", "weight_distance_interaction"
    )


def equipment_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return features.equipment_indicators(read_table(spark, folder, "loads")).select(
        "load_id", "equipment", *features.INDICATOR_NAMES
    )


def equipment_interactions(spark: SparkSession, folder: str) -> DataFrame:
    out = features.equipment_interactions(features.equipment_indicators(ingested(spark, folder)))
    cols = [f"{i}_{s}" for i in features.INDICATOR_NAMES for s in ("log_distance", "market_index")]
    return out.select("load_id", *cols)


def derived_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).select(
        "load_id",
        safe_ratio(F.col("posted_rate"), F.col("distance")).alias("rate_per_mile"),
        F.date_format("date", "yyyy-MM").alias("month"),
        weekday_name("date").alias("weekday"),
    )


def bucketize(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loads").select(
        "load_id",
        distance_band("distance", DISTANCE_TOP_LABEL).alias("distance_bucket"),
        weight_band("weight").alias("weight_bucket"),
    )


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned usable loads with every feature: 49 columns, 43 of them model inputs."""
    usable = ingested(spark, folder)
    stats = cleaning.fit_cleaning(usable)
    return features.build_features(cleaning.apply_cleaning(usable, stats))


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return feature_table(spark, folder)


def model_feature_list(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered model inputs, read off the schema of the feature table (no rows are computed)."""
    usable = ingested(spark, folder)
    empty_stats = cleaning.CleaningStatistics(0.0, 0.0, usable.sparkSession.createDataFrame([], "date date, market_index_mean double, rows bigint"))
    names = features.model_feature_columns(features.build_features(cleaning.apply_cleaning(usable, empty_stats)))
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return folds.assign_fold(coerced(spark, folder)).select("load_id", "date", "fold")


def prepare_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Both model folds cleaned with training statistics and featurised with the training feature list."""
    from lanecast.operators.models import prepare_fold as prepare

    loads = coerced(spark, folder)
    fold = prepare(folds.model_training_rows(loads), folds.holdout_rows(loads))
    cols = ["load_id", "posted_rate", *fold.features]
    return fold.train.select(F.lit("train").alias("fold"), *cols).unionByName(
        fold.holdout.select(F.lit("holdout").alias("fold"), *cols)
    )
