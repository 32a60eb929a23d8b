"""Bringing repeated postings and differently spelled cities down to one of each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.sources.positions import with_file_position


def latest_postings(stored: DataFrame, load_id: str = "load_id") -> DataFrame:
    """The last stored row of every id, whole, with `postings`, the number of rows that had the id.

    `stored` must be a Parquet scan: its file names and row numbers tell the order of arrival.
    Rows without an id can't be told apart as shipments, so each stays.
    """
    placed = with_file_position(stored)
    row = F.struct(*(F.col(c) for c in stored.columns))
    latest = (
        placed.where(F.col(load_id).isNotNull())
        .groupBy(F.col(load_id).alias("_id"))
        .agg(F.max_by(row, F.struct("_file", "_row")).alias("_latest"), F.count(F.lit(1)).alias("postings"))
    )
    unnamed = stored.where(F.col(load_id).isNull()).withColumn("postings", F.lit(1).cast("bigint"))
    return latest.select("_latest.*", "postings").unionByName(unnamed)


def city_spellings(tables: list[DataFrame], roles: tuple[str, ...] = ("pickup", "delivery")) -> DataFrame:
    """`spelling`, `city` and `rows` of every distinct city text of the tables.

    Remarks in parentheses, extra white space and the case of letters don't make another city;
    it gets its most frequent spelling, the smallest of equals. A text of remarks only has no city.
    """
    texts = reduce(
        lambda x, y: x.unionByName(y),
        [t.select(F.explode(F.array(*roles)).alias("spelling")).where("spelling IS NOT NULL") for t in tables],
    )
    before_remark = F.substring_index("spelling", "(", 1)
    base = F.btrim(F.regexp_replace(before_remark, r"[ \t\r\n]+", " "))
    counted = (
        texts.groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_base", base)
        .withColumn("_same", F.lower("_base"))
    )
    names = (
        counted.where("_base != ''")
        .groupBy("_same", "_base")
        .agg(F.sum("rows").alias("_n"))
        .groupBy("_same")
        .agg(F.min(F.struct(-F.col("_n"), F.col("_base").alias("city"))).alias("_name"))
    )
    return counted.join(names, "_same", "left").select("spelling", "_name.city", "rows")
