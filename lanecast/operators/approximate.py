"""Approximate statistics for tables too large for exact percentiles or exact distinct counts.

Quantiles use Spark's Greenwald-Khanna sketch (`percentile_approx`), whose
memory does not grow with the row count and whose rank error is at most
count / accuracy; distinct counts use HyperLogLog++ (`approx_count_distinct`).
Both merge partial sketches, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.columns import finite
from lanecast.operators.explore import rate_per_mile
from lanecast.operators.profile import FLOAT_TYPES, numeric_fields

# Rank error bound of the quantile sketch: count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_numeric_summary(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count, mean, min, max and approximate quartiles of every numeric column."""
    fields = numeric_fields(df)
    values = df.select(
        *[
            (F.when(~F.isnan(f.name), F.col(f.name)) if isinstance(f.dataType, FLOAT_TYPES) else F.col(f.name))
            .cast("double").alias(f"_v{i}")
            for i, f in enumerate(fields)
        ]
    )
    aggs = []
    for i, _ in enumerate(fields):
        v = F.col(f"_v{i}")
        aggs += [
            F.count(v).alias(f"_c{i}"), F.avg(v).alias(f"_a{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}"),
        ]
    agg = values.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column"), F.col(f"_c{i}").cast("bigint").alias("count"), F.col(f"_a{i}").alias("mean"),
            F.col(f"_lo{i}").alias("min"), F.col(f"_q{i}")[0].alias("p25"), F.col(f"_q{i}")[1].alias("p50"),
            F.col(f"_q{i}")[2].alias("p75"), F.col(f"_hi{i}").alias("max"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def approx_distinct_routes(tables: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct directed routes per table and exact equipment value."""
    frames = []
    for name, df in tables.items():
        frames.append(
            df.groupBy("equipment").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.approx_count_distinct(F.struct("pickup", "delivery", F.col("pickup").isNull()), rsd).cast("bigint").alias("routes"),
            ).select(F.lit(name).alias("dataset"), "equipment", "rows", "routes")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_median_by_equipment(loads: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return (
        loads.filter(F.col("equipment").isNotNull())
        .groupBy("equipment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.percentile_approx(finite("posted_rate"), 0.5, accuracy).alias("median_rate"),
            F.percentile_approx(rate_per_mile(loads), 0.5, accuracy).alias("median_rate_per_mile"),
        )
        .orderBy(F.col("median_rate").asc_nulls_last(), "equipment")
    )
