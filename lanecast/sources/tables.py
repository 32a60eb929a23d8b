"""Declared schemas of the load-board tables and their readers.

Dates arrive as `yyyy-MM-dd` text and are parsed by the cleaning steps, so the
declared schemas keep them as strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOAD_FIELDS = [
    ("load_id", T.StringType()),
    ("pickup", T.StringType()),
    ("delivery", T.StringType()),
    ("pickup_lat", T.DoubleType()),
    ("pickup_lon", T.DoubleType()),
    ("delivery_lat", T.DoubleType()),
    ("delivery_lon", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("equipment", T.StringType()),
    ("weight", T.DoubleType()),
    ("date", T.StringType()),
    ("market_index", T.DoubleType()),
    ("quote_signal", T.DoubleType()),
]

OPEN_LOADS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _LOAD_FIELDS])
LOADS_SCHEMA = T.StructType(OPEN_LOADS_SCHEMA.fields + [T.StructField("posted_rate", T.DoubleType(), True)])

RATES_SCHEMA = T.StructType(
    [T.StructField("load_id", T.StringType(), True), T.StructField("predicted_rate", T.DoubleType(), True)]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType(), True),
        T.StructField("pickup", T.StringType(), True),
        T.StructField("delivery", T.StringType(), True),
        T.StructField("distance", T.LongType(), True),
        T.StructField("equipment", T.StringType(), True),
        T.StructField("weight", T.LongType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("predicted_rate", T.DoubleType(), True),
    ]
)

SCENARIO_SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name in ("distance", "weight") else f.dataType, True)
        for f in SCENARIO_SCHEMA.fields
    ]
)

SCHEMAS = {
    "loads": LOADS_SCHEMA,
    "open_loads": OPEN_LOADS_SCHEMA,
    "rate_template": RATES_SCHEMA,
    "rate_submissions": RATES_SCHEMA,
    "scenario_inputs": SCENARIO_SCHEMA,
    "scenario_submissions": SCENARIO_SUBMISSION_SCHEMA,
}

LOAD_COLUMNS = [f.name for f in LOADS_SCHEMA.fields]
REQUIRED_COLUMNS = ("date", "distance", "weight", "market_index", "equipment")


#: Columns of CSV tables that are never missing, so that no text in them stands for a missing value.
AS_WRITTEN = {"open_loads": ("load_id",), "rate_template": ("load_id",)}


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder: `<name>.parquet` as stored, or, where there is none, `<name>.csv`.

    Jobs read their tables several times, so large CSV files are better turned into Parquet once, by `stage_csv`.
    """
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException as absent:
        if absent.getCondition() != "PATH_NOT_FOUND" or name not in SCHEMAS:
            raise
        try:
            return read_csv(spark, csv_path(folder, name), SCHEMAS[name], AS_WRITTEN.get(name, ()))
        except AnalysisException:
            raise absent from None


def stage_csv(spark: SparkSession, folder: str, names: Iterable[str], out: str, as_written: bool = True) -> str:
    """Write the CSV tables of `folder` as Parquet under `out`, which is returned. An absent or unreadable one is an error.

    Without `as_written`, texts for missing values are missing in every column, ids included.
    """
    for name in names:
        kept = AS_WRITTEN.get(name, ()) if as_written else ()
        read_csv(spark, csv_path(folder, name), SCHEMAS[name], kept).write.parquet(table_path(out, name))
    return out


# Fields that stand for a missing value, besides empty ones.
MISSING_TEXTS = [
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def read_csv(spark: SparkSession, path: str, schema: T.StructType, as_written: Iterable[str] = ()) -> DataFrame:
    """Read headed, comma-separated UTF-8 files with the columns of `schema`, in that order.

    Quotes inside quoted fields are doubled, and such fields may hold line breaks, so one task reads a
    file: keep large tables in many files. Empty fields and those in `MISSING_TEXTS`, quoted or not,
    are null, but not in the columns `as_written`; other text is unchanged. An absent path, other columns, a row of another length and a
    number that isn't one raise an error.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = spark.read.schema(texts).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
    raw = reader.option("multiLine", True).option("lineSep", "\n").option("escape", '"').csv(path)

    def typed(field: T.StructField) -> Column:
        text = F.col(field.name)
        if field.name in as_written:
            return text
        return F.when(~text.isin("", *MISSING_TEXTS), text).cast(field.dataType).alias(field.name)

    return raw.select(*(typed(f) for f in schema.fields))


def dtype_name(data_type: T.DataType) -> str:
    """Spark's short type name as stored: string, double, bigint, int, date."""
    return data_type.simpleString()
