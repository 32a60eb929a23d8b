"""Jobs that start from the four CSV input files: `loads.csv`, `open_loads.csv`, `rate_template.csv`, `scenario_inputs.csv`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators import profile
from lanecast.plans import modelling
from lanecast.plans.audit import data_quality_audit
from lanecast.plans.common import PROFILED_TABLES, tables
from lanecast.session import output_dir
from lanecast.sources.tables import stage_csv

STATISTICS = ["mean", "std", "min", "p25", "p50", "p75", "max"]


def price_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled loads, price the open loads and complete the scenarios.

    The files are read once. The trained model is saved, and both results are written as CSV after they have
    passed their checks. Returns `file` (predictions or scenarios), `id`, `date` and `predicted_rate`.
    """
    out = output_dir(spark, "price_from_csv")
    staged = stage_csv(spark, folder, PROFILED_TABLES, f"{out}/tables")
    modelling.fit_final_model(spark, staged).save(f"{out}/bundle")
    priced = modelling.score_open_loads(spark, staged, f"{out}/bundle")
    scenarios = modelling.december_scenario_forecast(spark, staged, f"{out}/bundle")
    return priced.select(
        F.lit("predictions").alias("file"), F.col("load_id").alias("id"), F.lit(None).cast("date").alias("date"), "predicted_rate"
    ).union(scenarios.select(F.lit("scenarios"), F.col("scenario_id").cast("string"), "date", "predicted_rate"))


def audit_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of every column of the files, and statistics of the numeric ones.

    Also writes one table of missing values per file, one of statistics for each file with measured columns, and
    the whole audit, comparisons between the files included, as one JSON document.
    """
    out = output_dir(spark, "audit_csv_files")
    staged = stage_csv(spark, folder, PROFILED_TABLES, f"{out}/tables", as_written=False)
    files = tables(spark, staged, PROFILED_TABLES)
    missing = profile.missing_summary(files).drop("dtype")
    statistics = profile.numeric_summary(files).select("dataset", "column", *STATISTICS)
    missing.join(statistics, ["dataset", "column"], "left").write.parquet(f"{out}/columns")
    columns = spark.read.parquet(f"{out}/columns")
    for name in PROFILED_TABLES:
        own = columns.where(F.col("dataset") == name)
        own.select("column", "missing_count", "missing_percentage").write.parquet(f"{out}/{name}_missing_values")
        if name != "rate_template":
            own.where("mean IS NOT NULL").select("column", *STATISTICS).write.parquet(f"{out}/{name}_statistics")
    report = data_quality_audit(spark, staged, out)
    document = report.agg(F.to_json(F.collect_list(F.struct(*report.columns))).alias("value"))  # a row per audited fact
    document.write.text(f"{out}/audit_document")
    return columns
