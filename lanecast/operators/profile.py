"""Data-quality profiling of load-board tables.

Every profile is one wide aggregate per table, unpivoted into long rows, so a
table is scanned once however many columns it has. Tables are passed as a
mapping from dataset name to DataFrame and the results are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.functions.columns import nan_to_null, parse_date
from lanecast.functions.stats import count_if, round_half_even
from lanecast.operators.quantiles import exact_medians, exact_quantiles
from lanecast.operators.ranks import counted_before
from lanecast.sources.tables import dtype_name

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)
FLOAT_TYPES = (T.DoubleType, T.FloatType)
VALUE_COUNT_LIMIT = 100


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _is_missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _value(field: T.StructField) -> Column:
    """The column with NaN turned into null, as double for numeric types."""
    c = F.col(field.name)
    if isinstance(field.dataType, FLOAT_TYPES):
        return nan_to_null(c).cast("double")
    return c.cast("double")


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, column names and duplicate rows (rows minus distinct rows) per table."""
    frames = []
    for name, df in tables.items():
        counted = df.groupBy(*df.columns).count()
        frames.append(
            counted.agg(
                F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("_distinct"),
            ).select(
                F.lit(name).alias("dataset"),
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
                F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
                (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
            )
        )
    return _union(frames)


def missing_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: null (or NaN) count, its percentage to 4 places and the stored type."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[count_if(_is_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)],
        )
        structs = [
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"_m{i}").alias("missing_count"),
                F.col("_rows").alias("_rows"),
                F.lit(dtype_name(f.dataType)).alias("dtype"),
            )
            for i, f in enumerate(fields)
        ]
        frames.append(
            agg.select(F.explode(F.array(*structs)).alias("_s")).select(
                F.lit(name).alias("dataset"),
                F.col("_s.column").alias("column"),
                F.col("_s.missing_count").alias("missing_count"),
                round_half_even(F.try_divide(F.col("_s.missing_count") * 100.0, F.col("_s._rows")), 4).alias(
                    "missing_percentage"
                ),
                F.col("_s.dtype").alias("dtype"),
            )
        )
    return _union(frames)


def numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_summary(tables: dict[str, DataFrame], include_dataset: bool = True) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column, NaN as missing.

    The moments are one aggregate per table; the quartiles of every column of
    every table come from one run of the exact quantile operator over the
    values tagged by table and column.
    """
    frames, longs = [], []
    for name, df in tables.items():
        fields = numeric_fields(df)
        if not fields:
            continue
        values = df.select(*[_value(f).alias(f"_v{i}") for i, f in enumerate(fields)])
        aggs = []
        for i, _ in enumerate(fields):
            v = F.col(f"_v{i}")
            aggs += [
                F.count(v).alias(f"_c{i}"),
                F.avg(v).alias(f"_mean{i}"),
                F.stddev_samp(v).alias(f"_sd{i}"),
                F.min(v).alias(f"_min{i}"),
                F.max(v).alias(f"_max{i}"),
            ]
        structs = [
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"_c{i}").cast("bigint").alias("count"),
                F.col(f"_mean{i}").alias("mean"),
                F.col(f"_sd{i}").alias("std"),
                F.col(f"_min{i}").alias("min"),
                F.col(f"_max{i}").alias("max"),
            )
            for i, f in enumerate(fields)
        ]
        frames.append(
            values.agg(*aggs).select(F.explode(F.array(*structs)).alias("_s")).select(F.lit(name).alias("dataset"), "_s.*")
        )
        longs.append(
            values.select(
                F.lit(name).alias("dataset"),
                F.explode(F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"_v{i}").alias("_x"))
                                    for i, f in enumerate(fields)])).alias("_s"),
            ).select("dataset", "_s.column", "_s._x")
        )
    probs = [0.25, 0.5, 0.75]
    quartiles = (
        exact_quantiles(_union(longs), ["dataset", "column"], "_x", probs)
        .groupBy("dataset", "column").pivot("prob", probs).agg(F.first("quantile"))
        .toDF("dataset", "column", "p25", "p50", "p75")
    )
    out = _union(frames).join(quartiles, ["dataset", "column"], "left").select(
        "dataset", "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )
    return out if include_dataset else out.drop("dataset")


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ("date",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def value_counts(
    tables: dict[str, DataFrame], limit: int = VALUE_COUNT_LIMIT, uncapped: tuple[str, ...] = ("equipment",)
) -> DataFrame:
    """Most frequent values of each text column (null is a value), ranked by count then value.

    The top-k filter on a row_number lets Spark cut every group to k rows on the
    map side before the shuffle; uncapped columns keep every value.
    """
    frames = []
    for name, df in tables.items():
        cols = text_columns(df)
        if not cols:
            continue
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("_s")
        ).select("_s.column", "_s.value")
        order = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())

        def ranked(rows: DataFrame) -> DataFrame:
            counted = rows.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
            return counted.withColumn("rank", F.row_number().over(order).cast("int"))

        capped = ranked(long.filter(~F.col("column").isin(*uncapped))).filter(F.col("rank") <= limit)
        kept = sorted_ranks(
            long.filter(F.col("column").isin(*uncapped)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
        )
        frames.append(
            capped.unionByName(kept).select(
                F.lit(name).alias("dataset"), "column", "rank", "value", F.col("count").cast("bigint").alias("count")
            )
        )
    return _union(frames)


def sorted_ranks(counted: DataFrame) -> DataFrame:
    """`rank` 1, 2, ... within each column by count descending, then value with null first, for every value."""
    placed = counted_before(counted, ["column"], [F.col("count").desc(), F.col("value").asc_nulls_first()])
    return placed.select("column", "value", "count", (F.col("_before") + 1).cast("int").alias("rank"))


def date_coverage(tables: dict[str, DataFrame], date_column: str = "date") -> DataFrame:
    """First and last valid date, invalid or missing dates, rows and distinct valid dates per table."""
    frames = []
    for name, df in tables.items():
        d = parse_date(date_column)
        frames.append(
            df.select(d.alias("_d")).agg(
                F.lit(name).alias("dataset"),
                F.min("_d").alias("first_date"),
                F.max("_d").alias("last_date"),
                count_if(F.col("_d").isNull()).alias("invalid_dates"),
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_distinct("_d").cast("bigint").alias("distinct_dates"),
            )
        )
    return _union(frames)


def key_integrity(tables: dict[str, DataFrame], key: str = "load_id") -> DataFrame:
    """Distinct non-null ids, repeats of an earlier id (nulls as one shared value) and null ids."""
    frames = []
    for name, df in tables.items():
        k = F.col(key)
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(k).cast("bigint").alias("distinct_ids"),
            count_if(k.isNull()).alias("missing_ids"),
        )
        frames.append(
            agg.select(
                F.lit(name).alias("dataset"),
                "distinct_ids",
                (
                    F.col("_rows") - F.col("distinct_ids") - F.when(F.col("missing_ids") > 0, 1).otherwise(0)
                ).cast("bigint").alias("duplicate_ids"),
                "missing_ids",
            )
        )
    return _union(frames)


def measure_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Negative and zero weights, the largest weight and non-positive distances per table."""
    frames = []
    for name, df in tables.items():
        w = nan_to_null(F.col("weight").cast("double"))
        dist = nan_to_null(F.col("distance").cast("double"))
        frames.append(
            df.agg(
                F.lit(name).alias("dataset"),
                count_if(w < 0).alias("weight_negative"),
                count_if(w == 0).alias("weight_zero"),
                F.max(w).alias("weight_max"),
                count_if(dist <= 0).alias("distance_not_positive"),
            )
        )
    return _union(frames)


def target_profile(loads: DataFrame, target: str = "posted_rate") -> DataFrame:
    """Distribution and anomaly counts of the non-missing target."""
    y = nan_to_null(target)
    values = loads.select(y.alias("y")).filter(F.col("y").isNotNull())
    v = F.col("y")
    return _with_median(values, "y", values.agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.min(v).alias("min"),
        F.avg(v).alias("mean"),
        F.max(v).alias("max"),
        count_if(v < 0).alias("negative"),
        count_if(v == 0).alias("zero"),
        count_if(v > 5000).alias("above_5000"),
        count_if(v < 1000).alias("below_1000"),
    ), ["count", "min", "median", "mean", "max", "negative", "zero", "above_5000", "below_1000"])


def _with_median(values: DataFrame, column: str, agg: DataFrame, order: list[str]) -> DataFrame:
    """Adds the exact median of `column` to a one-row aggregate and orders the columns."""
    med = exact_medians(values, {"median": F.col(column)})
    return agg.join(med, how="left").select(*order)


def unit_rate_values(loads: DataFrame, target: str = "posted_rate") -> DataFrame:
    """Rate per mile over rows with a positive distance and a present rate."""
    dist = nan_to_null("distance")
    y = nan_to_null(target)
    return loads.select((y / dist).alias("rate_per_mile"), dist.alias("_d"), y.alias("_y")).filter(
        (F.col("_d") > 0) & F.col("_y").isNotNull()
    ).select("rate_per_mile")


def unit_rate_profile(loads: DataFrame) -> DataFrame:
    v = F.col("rate_per_mile")
    values = unit_rate_values(loads)
    return _with_median(values, "rate_per_mile", values.agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.min(v).alias("min"),
        F.avg(v).alias("mean"),
        F.max(v).alias("max"),
        count_if(v > 5).alias("above_5"),
        count_if(v < 1).alias("below_1"),
    ), ["count", "min", "median", "mean", "max", "above_5", "below_1"])


def unseen_categories(known: DataFrame, candidate: DataFrame, roles: tuple[str, ...] = ("pickup", "delivery")) -> DataFrame:
    """Distinct non-null values of each role column in `candidate` that never occur in that column of `known`."""
    frames = []
    for role in roles:
        seen = known.select(F.col(role).alias("city")).filter(F.col("city").isNotNull()).distinct()
        new = (
            candidate.select(F.col(role).alias("city"))
            .filter(F.col("city").isNotNull())
            .distinct()
            .join(seen, "city", "left_anti")
        )
        frames.append(new.select(F.lit(role).alias("role"), "city"))
    return _union(frames)


def route_overlap(known: DataFrame, candidate: DataFrame) -> DataFrame:
    """Distinct directed routes of both tables and the candidate rows on a route seen in the known table.

    Routes compare null-safely. The known side is reduced to its distinct
    routes before the join, so the join's build side is bounded by the route count.
    """
    ref_routes = known.select("pickup", "delivery").distinct()
    cand_routes = candidate.groupBy("pickup", "delivery").agg(F.count(F.lit(1)).alias("_n"))
    marked = ref_routes.select(F.col("pickup").alias("_p"), F.col("delivery").alias("_q"), F.lit(True).alias("_known"))
    joined = cand_routes.join(
        marked,
        F.col("pickup").eqNullSafe(F.col("_p")) & F.col("delivery").eqNullSafe(F.col("_q")),
        "left",
    )
    cand = joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("open_routes"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("_n"))), F.lit(0)).cast("bigint").alias("known_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("open_rows"),
    )
    ref = ref_routes.agg(F.count(F.lit(1)).cast("bigint").alias("train_routes"))
    return ref.crossJoin(cand).select(
        "train_routes",
        "open_routes",
        "known_rows",
        "open_rows",
        round_half_even(F.try_divide(F.col("known_rows") * 100.0, F.col("open_rows")), 4).alias("known_percentage"),
    )


def id_alignment(candidate: DataFrame, template: DataFrame, key: str = "load_id") -> DataFrame:
    """Whether two id columns agree in length, in their sets of distinct values, and position by position.

    Both inputs must be Parquet scans: positions come from storage order.
    """
    from lanecast.sources.positions import with_global_position

    a = with_global_position(candidate.select(key)).select(F.col(key).alias("_a"), "_position")
    b = with_global_position(template.select(key)).select(F.col(key).alias("_b"), "_position")
    counts = a.agg(F.count(F.lit(1)).alias("_na")).crossJoin(b.agg(F.count(F.lit(1)).alias("_nb")))
    da = candidate.select(F.col(key).alias("_id")).distinct()
    db = template.select(F.col(key).alias("_id")).distinct()
    set_diff = (
        da.select(F.col("_id").alias("_x"), F.lit(True).alias("_ina"))
        .join(db.select(F.col("_id").alias("_y"), F.lit(True).alias("_inb")), F.col("_x").eqNullSafe(F.col("_y")), "full_outer")
        .agg(count_if(F.col("_ina").isNull() | F.col("_inb").isNull()).alias("_set_mismatch"))
    )
    pairs = a.join(b, "_position", "full_outer").agg(count_if(~F.col("_a").eqNullSafe(F.col("_b"))).alias("_pos_mismatch"))
    return counts.crossJoin(set_diff).crossJoin(pairs).select(
        (F.col("_na") == F.col("_nb")).alias("same_length"),
        (F.col("_set_mismatch") == 0).alias("same_set"),
        ((F.col("_na") == F.col("_nb")) & (F.col("_pos_mismatch") == 0)).alias("same_order"),
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Per column, in column order: type, missing values and distinct values with missing counted as one."""
    fields = df.schema.fields
    # Each column is grouped on its own: a task then holds distinct values of one column, not of all.
    counted = []
    for i, f in enumerate(fields):
        value = nan_to_null(F.col(f.name)) if isinstance(f.dataType, FLOAT_TYPES) else F.col(f.name)
        distinct = df.select(value.alias("_v")).groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
        missing = F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        counted.append(
            distinct.agg(missing.alias("missing"), F.count(F.lit(1)).cast("bigint").alias("unique_values")).select(
                F.lit(i).alias("_order"), F.lit(f.name).alias("feature"), F.lit(dtype_name(f.dataType)).alias("dtype"),
                "missing", "unique_values",
            )
        )
    return reduce(DataFrame.unionAll, counted).orderBy("_order").drop("_order")
