"""Streaming jobs over arriving load files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.functions.stats import count_if
from lanecast.operators.cleaning import GUARD_RULES, coerce_types, require_columns
from lanecast.sources.ingest import split_ingest
from lanecast.sources.tables import LOADS_SCHEMA, OPEN_LOADS_SCHEMA, REQUIRED_COLUMNS


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet stream with a declared schema over a folder of arriving files, or over one file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The files at `path` with the columns they hold; an empty table of `schema` while no file has arrived.

    A stream reads with the declared schema, which fills an absent column with nulls.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)


def _run(writer, once: bool = True):
    """Starts a query that processes all available input and stops; returns when it has stopped."""
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB and checkpoint only its changes.

    The session's own settings return afterwards. A query that goes on from an older checkpoint
    keeps the store that the checkpoint was begun with.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _versioned_writer(out: str):
    """foreachBatch sink that writes each batch's full result as a new version folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/version={batch_id:012d}")
    return write


def read_latest_version(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest version written by a versioned sink (empty when nothing was written yet)."""
    try:
        versions = spark.read.parquet(out)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    latest = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(latest), "version").drop("version")


# ---------------------------------------------------------------- ingest


def stream_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Typed ingest of arriving labelled loads with the batch ingest's guards and quarantine.

    Each micro-batch writes `typed/batch=N` and `quarantine/batch=N`; a replay of
    batch N after a failure overwrites exactly those folders.
    """
    require_columns(stored_rows(spark, source, LOADS_SCHEMA))
    stream = read_stream(spark, source, LOADS_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_ingest(batch)
        good.write.mode("overwrite").parquet(f"{out}/typed/batch={batch_id:012d}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id:012d}")

    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    typed = spark.read.schema(_typed_schema()).parquet(f"{out}/typed")
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch")
    return typed.drop("batch"), quarantine


def _typed_schema() -> T.StructType:
    fields = [T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType) for f in LOADS_SCHEMA.fields]
    return T.StructType(fields + [T.StructField("batch", T.StringType())])


# ---------------------------------------------------------------- daily market index


DAILY_SCHEMA = "date date, market_index_mean double, rows bigint"


def stream_daily_index(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Running mean market index per valid date; late rows count for their own date, nothing is dropped.

    The state is one sum and one count per date, kept in the checkpoint; it is
    bounded by the number of calendar days, not by the rows.
    """
    typed = coerce_types(read_stream(spark, source, LOADS_SCHEMA, files_per_batch)).filter(F.col("date").isNotNull())
    daily = typed.groupBy("date").agg(
        F.sum("market_index").alias("_sum"), F.count("market_index").cast("bigint").alias("rows")
    ).filter(F.col("rows") > 0).select("date", (F.col("_sum") / F.col("rows")).alias("market_index_mean"), "rows")
    return _run(
        daily.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out)).option("checkpointLocation", checkpoint)
    )


# ---------------------------------------------------------------- guard monitor


GUARD_SCHEMA = "dataset string, rule string, violations bigint"


def stream_guards(spark: SparkSession, source: str, out: str, checkpoint: str, dataset: str = "loads",
                  files_per_batch: int | None = None):
    """Running counts of guard violations of arriving rows, one row per rule."""
    from lanecast.functions.columns import nan_to_null, parse_date

    stream = read_stream(spark, source, LOADS_SCHEMA, files_per_batch)
    stored = stored_rows(spark, source, LOADS_SCHEMA).columns
    missing = sum(1 for c in REQUIRED_COLUMNS if c not in stored)
    counts = stream.agg(
        count_if(parse_date("date").isNull()).alias("invalid_date"),
        count_if(nan_to_null("distance") <= 0).alias("distance_not_positive"),
    ).withColumn("missing_column", F.lit(missing).cast("bigint"))
    structs = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in GUARD_RULES]
    long = counts.select(F.explode(F.array(*structs)).alias("_s")).select(
        F.lit(dataset).alias("dataset"), "_s.rule", "_s.violations"
    )
    return _run(long.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out)).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- scoring


def stream_scores(spark: SparkSession, bundle, source: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Prices arriving open loads once per load id into an exactly-once Parquet file sink.

    Seen ids are kept in the streaming deduplication state (partitioned by id),
    so a repeated or replayed row adds nothing. The ids never expire, so the state
    lies on the executors' disks rather than in their memory.
    """
    stream = coerce_types(read_stream(spark, source, OPEN_LOADS_SCHEMA, files_per_batch)).dropDuplicates(["load_id"])
    priced = bundle.score(stream).select("load_id", "predicted_rate")
    writer = priced.writeStream.format("parquet").option("path", f"{out}/predictions")
    with _state_on_disk(spark):
        return _run(writer.option("checkpointLocation", checkpoint).outputMode("append"))


PREDICTION_SCHEMA = "load_id string, predicted_rate double"
