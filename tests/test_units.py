"""Hand-computed cases for the building blocks, on small rows built here (odd rows included)."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from lanecast.functions.columns import distance_band, haversine_miles, parse_date, weight_band
from lanecast.functions.stats import median, quantiles
from lanecast.operators import checks, features, models, profile
from lanecast.operators.ranks import counted_before
from lanecast.sources.tables import LOADS_SCHEMA

NAN = float("nan")
INF = float("inf")


def load_row(**kw):
    base = dict(load_id="TR-1", pickup="A", delivery="B", pickup_lat=30.0, pickup_lon=-90.0, delivery_lat=31.0,
                delivery_lon=-91.0, distance=100.0, equipment="Dry Van", weight=1000.0, date="2025-03-01",
                market_index=1.0, quote_signal=1.5, posted_rate=500.0)
    base.update(kw)
    return tuple(base[f.name] for f in LOADS_SCHEMA.fields)


def loads(spark, rows):
    return spark.createDataFrame([load_row(**r) for r in rows], LOADS_SCHEMA)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = df.agg(median("x").alias("m"), quantiles("x", [0.25]).alias("q")).first()
    assert row["m"] == 2.5 and row["q"][0] == 1.75


def test_strict_date_parsing(spark):
    df = spark.createDataFrame([("2025-02-30",), ("2025-1-5",), ("",), (None,), ("2024-02-29",), (" 2025-01-01",)], "d string")
    got = [r[0] for r in df.select(parse_date("d")).collect()]
    assert got == [None, None, None, None, datetime.date(2024, 2, 29), None]


def test_haversine_and_geo_ratio(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 1.0, 1.0, 5.0), (0.0, 0.0, 0.0, 1.0, 70.0), (None, 0.0, 0.0, 1.0, 70.0)],
        "pickup_lat double, pickup_lon double, delivery_lat double, delivery_lon double, distance double",
    )
    rows = features.geo_features(df).collect()
    assert rows[0].haversine_distance == 0.0 and rows[0].distance_haversine_ratio is None
    assert math.isclose(rows[1].haversine_distance, 69.0934, abs_tol=1e-4)
    assert rows[2].haversine_distance is None
    assert df.select(haversine_miles("pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon")).count() == 3


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0.0, -5.0), (200.0, 10000.0), (200.1, 10000.5), (2000.0, None), (2000.1, 40001.0)],
                               "d double, w double")
    got = [(r[0], r[1]) for r in df.select(distance_band("d"), weight_band("w")).collect()]
    assert got == [(None, "<=10k"), ("<=200", "<=10k"), ("201-500", "10k-20k"), ("1501-2000", None), (">2000", ">40k")]


def test_cardinality_counts_missing_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "c string")
    row = profile.column_cardinality(df).first()
    assert row.unique_values == 2 and row.missing == 1


def test_equipment_indicators_are_exact(spark):
    df = spark.createDataFrame([("Dry Van",), ("dry van",), (None,), ("Dry Van ",)], "equipment string")
    rows = features.equipment_indicators(df).collect()
    assert [r.equipment_unknown for r in rows] == [0, 1, 1, 1]
    assert [r.equipment_dry_van for r in rows] == [1, 0, 0, 0]
    assert rows[2].equipment == "Unknown"
    assert all(r.equipment_dry_van + r.equipment_reefer + r.equipment_flatbed + r.equipment_unknown == 1 for r in rows)


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, b double")
    pre = models.FeaturePreprocessor.fit(df, ["a", "b"])
    assert pre.medians == {"a": 2.0, "b": 5.0}
    mean_a, scale_a = pre.scaling["a"]
    assert math.isclose(mean_a, 2.0) and math.isclose(scale_a, math.sqrt(2.0 / 3.0))
    assert pre.scaling["b"] == (5.0, 1.0)
    two = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    pre2 = models.FeaturePreprocessor.fit(two, ["a", "b"])
    vals = [list(r[0]) for r in pre2.transform(two).select(models.FEATURES_COL).collect()]
    assert vals == [[-1.0, 0.0], [1.0, 0.0]]


def test_prediction_rules_fire(spark):
    template = spark.createDataFrame([("TE-1", None), ("TE-2", None), ("TE-3", None), ("TE-4", None)], "load_id string, predicted_rate double")
    sub = spark.createDataFrame(
        [("TE-1", 10.0), ("TE-1", 11.0), ("TE-2", 0.0), ("TE-3", NAN), ("TE-9", INF), (None, 5.0)],
        "load_id string, predicted_rate double",
    )
    got = {r.rule: r.violations for r in checks.check_predictions(sub, template).collect()}
    assert got == {"columns_mismatch": 0, "row_count_mismatch": 2, "null_id": 1, "duplicate_id": 1,
                   "missing_id": 1, "extra_id": 1, "invalid_rate": 2, "non_positive_rate": 1}
    renamed = sub.withColumnRenamed("predicted_rate", "rate")
    assert {r.rule: r.violations for r in checks.check_predictions(renamed, template).collect()}["columns_mismatch"] == 1
    with pytest.raises(checks.RuleViolation):
        checks.enforce(checks.check_predictions(sub, template))


def test_value_ranks_have_no_gaps_when_spark_sorts_anew_for_each_use(spark):
    values = spark.range(200_000).select(F.lit("equipment").alias("column"), F.col("id").cast("string").alias("value"),
                                         (F.col("id") % 7).alias("count"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = profile.sorted_ranks(values).agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ranks) == (1, 200_000, 200_000)


def test_running_sums_of_several_columns_keep_groups_apart(spark):
    rows = [("a", 3.0, 2, 0), ("a", 1.0, 1, 5), ("a", 7.0, 4, 1), ("b", 2.0, 9, 9)]
    placed = counted_before(spark.createDataFrame(rows, "g string, x double, n int, m int"), ["g"], [F.col("x")], sizes=("n", "m"))
    got = {(r.g, r.x): (r._before_n, r._before_m) for r in placed.collect()}
    assert got == {("a", 1.0): (0, 0), ("a", 3.0): (1, 5), ("a", 7.0): (3, 5), ("b", 2.0): (0, 0)}


def test_id_order_is_checked_across_batches_and_files(spark, tmp_path):
    ids = [f"TE-{i:06d}" for i in range(25_000)]
    ids[10_000], ids[9_999] = ids[9_999], ids[10_000]  # at the border of two batches
    ids[30] = ids[29]
    for name, part in (("a", ids), ("b", ids[:3])):
        spark.createDataFrame([(x,) for x in part], "load_id string").coalesce(1).write.parquet(f"{tmp_path}/t/{name}")
    template = spark.read.parquet(f"{tmp_path}/t/a", f"{tmp_path}/t/b")
    open_loads = spark.createDataFrame([(x,) for x in [*ids[5:], "TE-x", None]], "load_id string")
    found = {r.rule: r.violations for r in checks.check_id_sequence(template, open_loads).collect()}
    assert found == {"bad_format": 0, "not_ascending": 2, "count_mismatch": 25_003 - (24_994 + 2), "id_mismatch": 5 + 2}


def test_more_ids_are_checked_by_more_tasks(spark):
    ids = spark.range(1000).select(F.col("id").cast("string"))
    assert checks.ids_by_table(ids, ids, ids_per_task=100).rdd.getNumPartitions() == 21
