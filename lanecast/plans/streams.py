"""Streaming jobs run to completion over a table: the stream sees the table's files as they stand.

`work` names the folder of the results and of the progress made. A job started again with the same folder goes on
where it stopped; without one, it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanecast.plans.modelling import final_model
from lanecast.session import output_dir
from lanecast.sources.tables import table_path
from lanecast.streaming import jobs


def stream_ingest_loads(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    out = work or output_dir(spark, "stream_ingest_loads")
    jobs.stream_ingest(spark, table_path(folder, "loads"), out, f"{out}/_checkpoint")
    typed, _ = jobs.read_ingested(spark, out)
    return typed


def stream_daily_market_index(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    out = work or output_dir(spark, "stream_daily_market_index")
    jobs.stream_daily_index(spark, table_path(folder, "loads"), f"{out}/daily", f"{out}/_checkpoint")
    return jobs.read_latest_version(spark, f"{out}/daily", jobs.DAILY_SCHEMA)


def stream_input_guards(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    out = work or output_dir(spark, "stream_input_guards")
    jobs.stream_guards(spark, table_path(folder, "loads"), f"{out}/guards", f"{out}/_checkpoint")
    return jobs.read_latest_version(spark, f"{out}/guards", jobs.GUARD_SCHEMA)


def stream_score_open_loads(
    spark: SparkSession, folder: str, work: str | None = None, bundle_path: str | None = None
) -> DataFrame:
    bundle = final_model(spark, folder, bundle_path)
    out = work or output_dir(spark, "stream_score_open_loads")
    jobs.stream_scores(spark, bundle, table_path(folder, "open_loads"), out, f"{out}/_checkpoint")
    return spark.read.schema(jobs.PREDICTION_SCHEMA).parquet(f"{out}/predictions")
