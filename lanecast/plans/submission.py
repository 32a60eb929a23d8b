"""Checks of priced files and completed scenarios against their templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators import checks
from lanecast.session import output_dir
from lanecast.sources.tables import read_table


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return checks.prediction_summary(read_table(spark, folder, "rate_submissions"))


def check_predictions(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    result = checks.check_predictions(read_table(spark, folder, "rate_submissions"), read_table(spark, folder, "rate_template"))
    if strict:
        checks.enforce(result)
    return result


def check_id_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_id_sequence(read_table(spark, folder, "rate_template"), read_table(spark, folder, "open_loads"))


def check_scenario(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_scenario(read_table(spark, folder, "scenario_submissions"), read_table(spark, folder, "scenario_inputs"))


def validate_submission(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Pass or fail of the priced file and of the completed scenarios.

    In strict mode a failure raises naming the first failed rule. When the
    scenarios pass, their chart data is written as one table sorted by scenario and date.
    """
    predictions = checks.check_predictions(
        read_table(spark, folder, "rate_submissions"), read_table(spark, folder, "rate_template")
    )
    scenarios = checks.check_scenario(
        read_table(spark, folder, "scenario_submissions"), read_table(spark, folder, "scenario_inputs")
    )
    result = checks.summarise_checks(predictions, "predictions").unionByName(
        checks.summarise_checks(scenarios, "scenarios")
    )
    rows = result.collect()
    if strict:
        for row in rows:
            if not row["passed"]:
                raise checks.RuleViolation(f"{row['submission']}: rule {row['failed_rules'][0]} failed")
    if rows[1]["passed"]:
        out = output_dir(spark, "validate_submission")
        read_table(spark, folder, "scenario_submissions").select(
            "scenario_id", F.to_date("date").alias("date"), "predicted_rate"
        ).orderBy("scenario_id", "date").write.mode("overwrite").parquet(f"{out}/chart_data")
    return spark.createDataFrame(rows, result.schema)
