"""Storage order of Parquet rows without a single-partition sort.

Each row gets its file and its index within the file from Spark's hidden
`_metadata` column. A global position adds the row counts of the files that
sort before it, computed from one small per-file count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_position(df: DataFrame) -> DataFrame:
    """Adds `_file` (path) and `_row` (0-based index in that file) to a Parquet scan."""
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))


def with_global_position(df: DataFrame) -> DataFrame:
    """Adds `_position`, the 0-based place of each row in storage order (files by path, then rows)."""
    located = with_file_position(df)
    files = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    return (
        located.join(F.broadcast(offsets), "_file")
        .withColumn("_position", F.col("_offset") + F.col("_row"))
        .drop("_offset")
    )
