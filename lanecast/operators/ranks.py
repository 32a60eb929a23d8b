"""Exact ranks without a single-partition sort.

All rows are sorted across tasks and written once with the number of the task
that held them. A running count within each task's rows, plus the counts of the
tasks before it, gives every row its place. The number of ranges follows the
session's shuffle partitions, so it grows with the cluster and the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.session import output_dir


def counted_before(
    df: DataFrame, groups: list[str], order: list[Column], size: str | None = None, sizes: tuple[str, ...] = ()
) -> DataFrame:
    """Adds `_before`: how many rows, or how much of `size`, come earlier within the group.

    With `sizes` it adds `_before_<size>` for each of several columns instead, from the same sort.

    `order` has to be free of ties. The sorted rows are read back from files, since sorting them twice could cut
    the ranges in different places.
    """
    spark = df.sparkSession
    path = f"{output_dir(spark, 'sorted_rows')}/rows"
    df.orderBy(*groups, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    amounts = {f"_before_{s}": F.col(s) for s in sizes} or {"_before": F.col(size) if size else F.lit(1)}

    def running(partition: list[str], by: list, value: Column) -> Column:
        earlier = Window.partitionBy(*partition).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(earlier), F.lit(0))

    totals = rows.groupBy("_part", *groups).agg(*(F.sum(x).alias(f"_n{name}") for name, x in amounts.items()))
    offsets = totals.select(
        "_part", *groups, *(running(groups, ["_part"], F.col(f"_n{name}")).alias(f"_offset{name}") for name in amounts)
    )
    return (
        rows.withColumns({name: running(["_part", *groups], order, x) for name, x in amounts.items()})
        .join(offsets, ["_part", *groups])
        .withColumns({name: F.col(name) + F.col(f"_offset{name}") for name in amounts})
        .drop("_part", *(f"_offset{name}" for name in amounts))
    )
