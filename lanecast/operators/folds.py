"""Time-based folds over coerced loads (date already parsed).

Folds depend only on the shipment date, never on arrival order, so late rows
land in the fold of their own date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Training is everything before September 2025; the holdout is September and October.
TRAIN_END = "2025-09-01"
HOLDOUT_END = "2025-11-01"


def _d() -> Column:
    return F.col("date")


def usable(df: DataFrame) -> DataFrame:
    """Rows that pass the input guards: a valid date and a distance that is null or positive."""
    return df.filter(_d().isNotNull() & (F.col("distance").isNull() | (F.col("distance") > 0)))


def training_period(df: DataFrame, end: str = TRAIN_END) -> DataFrame:
    return df.filter(_d().isNotNull() & (_d() < F.to_date(F.lit(end))))


def holdout_period(df: DataFrame, start: str = TRAIN_END, end: str = HOLDOUT_END) -> DataFrame:
    return df.filter((_d() >= F.to_date(F.lit(start))) & (_d() < F.to_date(F.lit(end))))


def model_training_rows(df: DataFrame, end: str = TRAIN_END) -> DataFrame:
    """Training rows for the price models: usable, before the cut-off, with a positive rate."""
    return usable(training_period(df, end)).filter(F.col("posted_rate") > 0)


def holdout_rows(df: DataFrame) -> DataFrame:
    """Holdout rows that can be scored: usable, in the holdout months, with a rate."""
    return usable(holdout_period(df)).filter(F.col("posted_rate").isNotNull())


def final_training_rows(df: DataFrame) -> DataFrame:
    """All usable labelled rows with a positive rate, whatever their date."""
    return usable(df).filter(F.col("posted_rate") > 0)


def assign_fold(df: DataFrame) -> DataFrame:
    """Adds `fold`: 'train' before the cut-off, 'holdout' in the next two months; other rows are dropped."""
    fold = (
        F.when(_d() < F.to_date(F.lit(TRAIN_END)), F.lit("train"))
        .when(_d() < F.to_date(F.lit(HOLDOUT_END)), F.lit("holdout"))
    )
    return df.withColumn("fold", fold).filter(F.col("fold").isNotNull())
