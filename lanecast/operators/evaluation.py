"""Error metrics and error analysis for any table of actual and predicted rates.

Metrics are single aggregates; segment reports are one group-by whose partial
aggregation runs before the shuffle, so a hot segment costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.columns import floor_prediction, safe_ratio


def metric_columns(actual: Column, predicted: Column) -> list[Column]:
    err = actual - predicted
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    return [
        n.cast("bigint").alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(sse, F.var_pop(actual) * n)).alias("r2"),
    ]


def regression_metrics(df: DataFrame, actual: str = "actual_rate", predicted: str = "predicted_rate") -> DataFrame:
    """rows, MAE, RMSE, R2 over rows with a prediction, predictions floored at 1."""
    scored = df.filter(F.col(predicted).isNotNull()).select(
        F.col(actual).alias("_y"), floor_prediction(predicted).alias("_p")
    )
    return scored.agg(*metric_columns(F.col("_y"), F.col("_p")))


def residuals(df: DataFrame, actual: str = "posted_rate", predicted: str = "predicted_rate") -> DataFrame:
    """Per-row errors; keeps every input column and replaces the prediction by its floored value."""
    y = F.col(actual)
    p = F.col("predicted_rate")
    abs_err = F.abs(y - p)
    return (
        df.filter(F.col(predicted).isNotNull())
        .withColumn("predicted_rate", floor_prediction(predicted))
        .withColumns(
            {
                "actual_rate": y,
                "absolute_error": abs_err,
                "squared_error": (y - p) * (y - p),
                "percentage_error": F.lit(100.0) * abs_err / F.when(y < 1, F.lit(1.0)).otherwise(y),
                "rate_per_mile_actual": safe_ratio(y, F.col("distance")),
                "rate_per_mile_predicted": safe_ratio(p, F.col("distance")),
            }
        )
    )


RESIDUAL_COLUMNS = [
    "load_id",
    "actual_rate",
    "predicted_rate",
    "absolute_error",
    "squared_error",
    "percentage_error",
    "rate_per_mile_actual",
    "rate_per_mile_predicted",
]


def error_overall(res: DataFrame) -> DataFrame:
    return res.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("absolute_error").alias("mae"),
        F.sqrt(F.avg("squared_error")).alias("rmse"),
        F.avg("percentage_error").alias("mape_percent"),
    )


def segment_errors(res: DataFrame, segment: Column) -> DataFrame:
    """rows, MAE, RMSE and mean actual and predicted rate per non-null segment, worst MAE first."""
    return (
        res.withColumn("segment", segment)
        .filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.avg("absolute_error").alias("mae"),
            F.sqrt(F.avg("squared_error")).alias("rmse"),
            F.avg("actual_rate").alias("actual_mean"),
            F.avg("predicted_rate").alias("predicted_mean"),
        )
        .orderBy(F.col("mae").desc(), F.col("segment").asc())
    )


def mark_new_cities(res: DataFrame, train: DataFrame) -> DataFrame:
    """Adds `new_city`: pickup unseen among training pickups or delivery unseen among training deliveries.

    Cities compare exactly and null-safely; each side joins the distinct training
    values of one role, which are far fewer than the rows.
    """
    pickups = train.select(F.col("pickup").alias("_tp")).distinct().withColumn("_pk", F.lit(True))
    deliveries = train.select(F.col("delivery").alias("_td")).distinct().withColumn("_dk", F.lit(True))
    return (
        res.join(pickups, F.col("pickup").eqNullSafe(F.col("_tp")), "left")
        .join(deliveries, F.col("delivery").eqNullSafe(F.col("_td")), "left")
        .withColumn("new_city", F.col("_pk").isNull() | F.col("_dk").isNull())
        .drop("_tp", "_pk", "_td", "_dk")
    )


def lane_errors(res: DataFrame, min_rows: int) -> DataFrame:
    """Errors per (pickup, delivery) with at least `min_rows` residuals, worst MAE first; null cities are left out."""
    return (
        res.dropna(subset=["pickup", "delivery"])
        .groupBy("pickup", "delivery")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("absolute_error").alias("mae"),
            F.sqrt(F.avg("squared_error")).alias("rmse"),
            F.avg("percentage_error").alias("mape_percent"),
            F.avg("actual_rate").alias("actual_mean"),
            F.avg("predicted_rate").alias("predicted_mean"),
        )
        .where(F.col("rows") >= min_rows)
        .orderBy(F.col("mae").desc(), "pickup", "delivery")
    )


TOP_ERROR_COLUMNS = [
    "load_id",
    "pickup",
    "delivery",
    "distance",
    "equipment",
    "weight",
    "date",
    "actual_rate",
    "predicted_rate",
    "absolute_error",
    "percentage_error",
]


def top_errors(res: DataFrame, k: int = 100) -> DataFrame:
    """The k rows with the largest absolute error, ties by id then the other columns; ranked 1..k.

    `orderBy(...).limit(k)` runs as a distributed top-k: each task keeps k rows.
    """
    order = [F.col("absolute_error").desc(), F.col("load_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in TOP_ERROR_COLUMNS if c not in ("load_id", "absolute_error")
    ]
    top = res.select(*TOP_ERROR_COLUMNS).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *TOP_ERROR_COLUMNS
    )
