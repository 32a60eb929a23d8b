"""Typed ingest of raw labelled loads with a quarantine for rows that fail the guards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanecast.operators.cleaning import coerce_types, require_columns
from lanecast.sources.tables import LOADS_SCHEMA, read_csv

QUARANTINE_REASONS = ("invalid_date", "distance_not_positive")


def read_declared(spark: SparkSession, path: str, schema=LOADS_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Reads raw loads with the declared schema; an input lacking a required column is refused."""
    if fmt == "csv":
        df = read_csv(spark, path, schema)
    else:
        stored = spark.read.parquet(path)
        require_columns(stored)
        df = spark.read.schema(schema).parquet(path)
    require_columns(df)
    return df


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Coerces the raw rows and adds `_reason`: null for a good row, else the first failed guard."""
    typed = coerce_types(raw)
    reason = F.when(F.col("date").isNull(), F.lit("invalid_date")).when(
        F.col("distance") <= 0, F.lit("distance_not_positive")
    )
    return typed.withColumn("_reason", reason)


def _marked(raw: DataFrame) -> DataFrame:
    return with_quarantine_reason(raw.withColumn("_raw_date", F.col("date")))


def _parts(marked: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    good = marked.filter(F.col("_reason").isNull()).drop("_reason", "_raw_date")
    bad = marked.filter(F.col("_reason").isNotNull()).withColumn("date", F.col("_raw_date")).select(
        *columns, F.col("_reason").alias("reason")
    )
    return good, bad


def split_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows that pass, quarantined raw rows with `reason`). Together they are all input rows."""
    return _parts(_marked(raw), raw.columns)


def ingest_loads(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Reads, types and guards raw loads; writes the Parquet tables `typed`, `quarantine` and `report` under `out`.

    Returns the first two read back from storage, so callers start from the written data rather
    than the raw lineage. The report counts the rows read, the rows kept and those that failed
    each guard; the counts are gathered while the typed rows are written, without another scan.
    """
    raw = read_declared(spark, path)
    marked, seen = _marked(raw), Observation("ingest")
    failed = [F.count_if(F.col("_reason") == reason).alias(reason) for reason in QUARANTINE_REASONS]
    counted = marked.observe(seen, F.count("*").alias("read"), F.count_if(F.col("_reason").isNull()).alias("kept"), *failed)
    good, _ = _parts(counted, raw.columns)
    _, bad = _parts(marked, raw.columns)
    good.write.mode("overwrite").parquet(f"{out}/typed")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    report = spark.createDataFrame(list(seen.get.items()), "measure string, rows long")
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/typed"), spark.read.parquet(f"{out}/quarantine")
