"""Data-quality audit jobs over the labelled, open, template and scenario tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators import profile
from lanecast.plans.common import PROFILED_TABLES, tables
from lanecast.sources.tables import read_table


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_shape(tables(spark, folder, PROFILED_TABLES))


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_summary(tables(spark, folder, PROFILED_TABLES))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary(tables(spark, folder, PROFILED_TABLES))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(tables(spark, folder, PROFILED_TABLES))


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.date_coverage(tables(spark, folder, ("loads", "open_loads", "scenario_inputs")))


def key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return profile.key_integrity(tables(spark, folder, ("loads", "open_loads", "rate_template")))


def measure_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.measure_anomalies(tables(spark, folder, ("loads", "open_loads", "scenario_inputs")))


def target_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.target_profile(read_table(spark, folder, "loads"))


def unit_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.unit_rate_profile(read_table(spark, folder, "loads"))


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    return profile.unseen_categories(read_table(spark, folder, "loads"), read_table(spark, folder, "open_loads"))


def route_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return profile.route_overlap(read_table(spark, folder, "loads"), read_table(spark, folder, "open_loads"))


def id_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return profile.id_alignment(read_table(spark, folder, "open_loads"), read_table(spark, folder, "rate_template"))


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_cardinality(read_table(spark, folder, "loads"))


def audit_sections(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every audit table by section name; per-table profiles first, then cross-table comparisons."""
    return {
        "table_shape": table_shape(spark, folder),
        "missing_summary": missing_summary(spark, folder),
        "numeric_summary": numeric_summary(spark, folder),
        "value_counts": value_counts(spark, folder),
        "date_coverage": date_coverage(spark, folder),
        "key_integrity": key_integrity(spark, folder),
        "measure_anomalies": measure_anomalies(spark, folder),
        "target_profile": target_profile(spark, folder),
        "unit_rate_profile": unit_rate_profile(spark, folder),
        "unseen_categories": unseen_categories(spark, folder),
        "route_overlap": route_overlap(spark, folder),
        "id_alignment": id_alignment(spark, folder),
    }


def data_quality_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One long audit report `(section, dataset, item, metric, value)` over all profiles.

    Each section is flattened into metric rows with the value as text, so every
    profile fits one schema. The report is written as JSON under `out` (a new
    folder under the session's output folder by default) and read back. Beside it,
    each profile is a Parquet table of its own, named for its section.
    """
    from lanecast.session import output_dir

    out = out or output_dir(spark, "data_quality_audit")
    frames = []
    for section, df in audit_sections(spark, folder).items():
        df.write.mode("overwrite").parquet(f"{out}/{section}")
        df = spark.read.schema(df.schema).parquet(f"{out}/{section}")
        key_cols = [c for c in ("dataset", "column", "role", "rank") if c in df.columns]
        metric_cols = [c for c in df.columns if c not in key_cols]
        item_cols = [c for c in key_cols if c != "dataset"]
        item = F.concat_ws("|", *[F.col(c).cast("string") for c in item_cols]) if item_cols else F.lit(None).cast("string")
        dataset = F.col("dataset") if "dataset" in df.columns else F.lit(None).cast("string")
        structs = [
            F.struct(
                F.lit(m).alias("metric"),
                (F.to_json(F.col(m)) if dict(df.dtypes)[m].startswith("array") else F.col(m).cast("string")).alias(
                    "value"
                ),
            )
            for m in metric_cols
        ]
        frames.append(
            df.select(dataset.alias("dataset"), item.alias("item"), F.explode(F.array(*structs)).alias("_m")).select(
                F.lit(section).alias("section"), "dataset", "item", "_m.metric", "_m.value"
            )
        )
    report = frames[0]
    for f in frames[1:]:
        report = report.unionByName(f)
    report.write.mode("overwrite").json(f"{out}/audit_report")
    return spark.read.schema(report.schema).json(f"{out}/audit_report")
