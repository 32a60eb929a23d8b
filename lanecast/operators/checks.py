"""Output rules as data: every check returns `(rule, violations)` rows; `enforce` raises.

Each check is a few aggregates and one join on ids, so it runs at the size of
the tables it checks without collecting them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.columns import parse_date
from lanecast.functions.stats import count_if

PREDICTION_COLUMNS = ["load_id", "predicted_rate"]
PREDICTION_RULES = [
    "columns_mismatch",
    "row_count_mismatch",
    "null_id",
    "duplicate_id",
    "missing_id",
    "extra_id",
    "invalid_rate",
    "non_positive_rate",
]
# Ids that one task makes distinct, about 100 MB.
IDS_PER_TASK = 500_000
ID_SEQUENCE_RULES = ["bad_format", "not_ascending", "count_mismatch", "id_mismatch"]
SCENARIO_COLUMNS = ["scenario_id", "pickup", "delivery", "distance", "equipment", "weight", "date", "predicted_rate"]
# The scenario period: each day of December 2025 once.
SCENARIO_START = "2025-12-01"
SCENARIO_END = "2025-12-31"
SCENARIO_DAYS = 31
# Tolerances of "close": |a - b| <= ABS_TOL + REL_TOL * |b|.
ABS_TOL = 1e-8
REL_TOL = 1e-5


class RuleViolation(ValueError):
    """A checked table breaks one of its output rules."""


def enforce(checks: DataFrame) -> None:
    """Raises naming the first rule (in row order) with violations. Collects the small rule table only."""
    for row in checks.collect():
        if row["violations"]:
            raise RuleViolation(f"rule {row['rule']} failed with {row['violations']} violations")


def _stack(agg: DataFrame, rules: list[str]) -> DataFrame:
    structs = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules]
    return agg.select(F.explode(F.array(*structs)).alias("_s")).select("_s.rule", "_s.violations")


def bad_rate(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def check_predictions(submission: DataFrame, template: DataFrame, key: str = "load_id") -> DataFrame:
    """The eight rules of a priced file against its template, all present, in a fixed order."""
    columns_mismatch = 0 if submission.columns == PREDICTION_COLUMNS else 1
    rate = F.col("predicted_rate") if "predicted_rate" in submission.columns else F.lit(None).cast("double")
    sub = submission.select(F.col(key).alias("_id"), rate.alias("_rate"))
    sub_stats = sub.agg(
        F.count(F.lit(1)).alias("_rows"),
        count_if(F.col("_id").isNull()).alias("null_id"),
        (F.count("_id") - F.count_distinct("_id")).alias("duplicate_id"),
        count_if(bad_rate(F.col("_rate"))).alias("invalid_rate"),
        count_if(~bad_rate(F.col("_rate")) & (F.col("_rate") <= 0)).alias("non_positive_rate"),
    )
    tmpl_rows = template.agg(F.count(F.lit(1)).alias("_trows"))
    sub_ids = sub.filter(F.col("_id").isNotNull()).select("_id").distinct().withColumn("_s", F.lit(True))
    tmpl_ids = template.select(F.col(key).alias("_id")).filter(F.col("_id").isNotNull()).distinct().withColumn(
        "_t", F.lit(True)
    )
    ids = sub_ids.join(tmpl_ids, "_id", "full_outer").agg(
        count_if(F.col("_s").isNull()).alias("missing_id"), count_if(F.col("_t").isNull()).alias("extra_id")
    )
    agg = sub_stats.crossJoin(tmpl_rows).crossJoin(ids).withColumns(
        {
            "columns_mismatch": F.lit(columns_mismatch),
            "row_count_mismatch": F.abs(F.col("_rows") - F.col("_trows")),
        }
    )
    return _stack(agg, PREDICTION_RULES)


def prediction_summary(submission: DataFrame) -> DataFrame:
    """count, non-finite count, mean, sample std, min, exact quartiles and max of the finite rates."""
    r = F.col("predicted_rate")
    finite = F.when(~bad_rate(r), r)
    from lanecast.operators.quantiles import exact_quantiles

    values = submission.select(finite.alias("_r"), bad_rate(r).alias("_bad"))
    quartiles = (
        exact_quantiles(values, [], "_r", [0.25, 0.5, 0.75])
        .groupBy().pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("quantile")).toDF("p25", "p50", "p75")
    )
    return values.agg(
        F.count("_r").cast("bigint").alias("count"),
        count_if(F.col("_bad")).alias("non_finite"),
        F.avg("_r").alias("mean"),
        F.stddev_samp("_r").alias("std"),
        F.min("_r").alias("min"),
        F.max("_r").alias("max"),
    ).join(quartiles, how="left").select("count", "non_finite", "mean", "std", "min", "p25", "p50", "p75", "max")


def check_id_sequence(template: DataFrame, open_loads: DataFrame, key: str = "load_id", prefix: str = "TE-") -> DataFrame:
    """Template ids well formed, ascending in storage order within each file, and one for one with the open loads.

    `template` must be a Parquet scan: storage order comes from the file row index. Ids are so alike that a small
    file holds very many of them, so no step keeps the ids of a whole file in one task.
    """
    rows = template.agg(
        F.count(F.lit(1)).alias("_trows"),
        count_if(~F.coalesce(F.col(key).rlike(f"^{prefix}[0-9]+\\z"), F.lit(False))).alias("bad_format"),
    )
    ids = ids_by_table(template.select(key), open_loads.select(key)).agg(
        # Missing ids match nothing, not even each other.
        (count_if(F.col("_t") & (~F.col("_o") | F.col("_id").isNull()))
         + count_if(F.col("_o") & (~F.col("_t") | F.col("_id").isNull()))).alias("id_mismatch"),
        count_if(F.col("_o")).alias("_odistinct"),
    )
    agg = rows.crossJoin(_not_ascending(template, key)).crossJoin(ids)
    return _stack(agg.withColumn("count_mismatch", F.abs(F.col("_trows") - F.col("_odistinct"))), ID_SEQUENCE_RULES)


def ids_by_table(template: DataFrame, open_loads: DataFrame, ids_per_task: int = IDS_PER_TASK) -> DataFrame:
    """Every distinct `_id` of two one-column tables, and whether the first (`_t`) and the second (`_o`) hold it."""
    both = template.toDF("_id").withColumn("_open", F.lit(False)).union(open_loads.toDF("_id").withColumn("_open", F.lit(True)))
    dealt = both.repartition(1 + both.count() // ids_per_task, "_id")
    return dealt.groupBy("_id").agg(F.bool_or(~F.col("_open")).alias("_t"), F.bool_or("_open").alias("_o"))


def _not_ascending(template: DataFrame, key: str) -> DataFrame:
    """One row: how many rows have an id that is not greater than that of the row before them in their file.

    Neighbours are compared as the rows stream by. Only the first and last id of each batch are joined.
    """
    from lanecast.sources.positions import with_file_position

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            file, row, found = batch.columns
            follows = pc.and_(pc.equal(file[1:], file[:-1]), pc.equal(row[1:], pc.add(row[:-1], 1)))
            falls = pc.and_(follows, pc.less_equal(found[1:], found[:-1]))  # null beside a missing id
            gaps = np.flatnonzero(~follows.to_numpy(zero_copy_only=False).astype(bool))
            first, last = np.append(0, gaps + 1), np.append(gaps, batch.num_rows - 1)
            falling = np.append(pc.sum(falls).as_py() or 0, np.zeros(len(gaps), np.int64))
            columns = [file.take(first), row.take(first), found.take(first), row.take(last), found.take(last), pa.array(falling)]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "start", "first", "end", "last", "falling"])

    kind = template.schema[key].dataType.simpleString()
    located = with_file_position(template.select(key)).select("_file", "_row", key)
    runs = located.mapInArrow(compare, f"file string, start long, first {kind}, end long, last {kind}, falling long")
    before = runs.select("file", (F.col("end") + 1).alias("start"), F.col("last").alias("_previous"))
    return runs.join(before, ["file", "start"], "left").agg(
        (F.coalesce(F.sum("falling"), F.lit(0)) + count_if(F.col("first") <= F.col("_previous"))).alias("not_ascending")
    )


def _close(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(b)


def check_scenario(submission: DataFrame, inputs: DataFrame) -> DataFrame:
    """Rule violations per scenario of a completed scenario file against its inputs.

    Returns `(scenario_id, rule, violations)` for violations > 0, plus a
    `columns_mismatch` row (scenario_id null) when the columns differ from the
    rules. `submission` must be a Parquet scan, as sortedness is checked in
    storage order. Work is per scenario: a group-by and one window over each
    scenario's own rows.
    """
    from lanecast.sources.positions import with_global_position

    base = inputs.groupBy("scenario_id").agg(
        F.min("pickup").alias("_bp"), F.min("delivery").alias("_bd"), F.min("distance").cast("double").alias("_bdist"),
        F.min("equipment").alias("_be"), F.min("weight").cast("double").alias("_bw"),
    ).withColumn("_known", F.lit(True))
    rows = with_global_position(submission).withColumn("_d", parse_date("date"))
    order = Window.partitionBy("scenario_id").orderBy("_position")
    first_seen = Window.partitionBy("scenario_id", "_d").orderBy("_position")
    rows = rows.withColumns(
        {
            "_prev_valid": F.last("_d", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
            "_nth": F.row_number().over(first_seen),
        }
    )
    in_period = (F.col("_d") >= F.to_date(F.lit(SCENARIO_START))) & (F.col("_d") <= F.to_date(F.lit(SCENARIO_END)))
    rate = F.col("predicted_rate")
    per = rows.join(base, "scenario_id", "left").groupBy("scenario_id").agg(
        count_if(F.col("_known").isNull()).alias("unknown_scenario"),
        count_if(F.col("_d").isNull()).alias("invalid_date"),
        count_if(F.col("_d").isNotNull() & (F.col("_nth") > 1)).alias("duplicate_date"),
        F.count_distinct(F.when(in_period, F.col("_d"))).alias("_days"),
        count_if(F.col("_d").isNotNull() & ~in_period).alias("extra_date"),
        count_if(F.col("_known") & ~F.col("pickup").eqNullSafe(F.col("_bp"))).alias("pickup_changed"),
        count_if(F.col("_known") & ~F.col("delivery").eqNullSafe(F.col("_bd"))).alias("delivery_changed"),
        count_if(F.col("_known") & ~F.col("equipment").eqNullSafe(F.col("_be"))).alias("equipment_changed"),
        count_if(F.col("_known") & ~F.coalesce(_close(F.col("distance").cast("double"), F.col("_bdist")), F.lit(False))).alias("distance_not_close"),
        count_if(F.col("_known") & ~F.coalesce(_close(F.col("weight").cast("double"), F.col("_bw")), F.lit(False))).alias("weight_not_close"),
        count_if(bad_rate(rate) | (rate <= 0)).alias("invalid_rate"),
        count_if(F.col("_d").isNotNull() & (F.col("_d") < F.col("_prev_valid"))).alias("not_sorted"),
        F.max("_known").alias("_is_known"),
    )
    # Days are missing only for scenarios of the inputs; one absent from the submission misses all 31.
    every = base.select("scenario_id", F.lit(True).alias("_in_inputs")).join(per, "scenario_id", "full_outer").withColumn(
        "missing_date",
        F.when(F.col("_in_inputs"), F.lit(SCENARIO_DAYS) - F.coalesce(F.col("_days"), F.lit(0))).otherwise(F.lit(0)),
    )
    rules = ["unknown_scenario", "invalid_date", "duplicate_date", "missing_date", "extra_date", "pickup_changed",
             "delivery_changed", "equipment_changed", "distance_not_close", "weight_not_close", "invalid_rate",
             "not_sorted"]
    structs = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations")) for r in rules]
    long = every.select("scenario_id", F.explode(F.array(*structs)).alias("_s")).select(
        "scenario_id", "_s.rule", "_s.violations"
    ).filter(F.col("violations") > 0)
    if submission.columns != SCENARIO_COLUMNS:
        spark = submission.sparkSession
        long = long.unionByName(
            spark.createDataFrame([(None, "columns_mismatch", 1)], "scenario_id bigint, rule string, violations bigint")
        )
    return long


def summarise_checks(checks: DataFrame, submission: str) -> DataFrame:
    """One row: passed, sorted names of failed rules, total violations."""
    failed = checks.filter(F.col("violations") > 0)
    return checks.agg(
        F.lit(submission).alias("submission"),
        F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"),
    ).crossJoin(
        failed.agg(F.array_sort(F.collect_set("rule")).alias("failed_rules"))
    ).select(
        "submission", (F.col("violations") == 0).alias("passed"),
        F.coalesce(F.col("failed_rules"), F.array().cast("array<string>")).alias("failed_rules"), "violations",
    )

