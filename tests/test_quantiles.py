"""The bounded-memory exact quantiles equal a brute-force interpolated quantile, ties and odd groups included."""

import random

import numpy as np
import pytest

from lanecast.operators import quantiles
from lanecast.operators.quantiles import exact_medians, exact_order_statistics, exact_quantiles


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for _ in range(20000):  # one hot group with heavy ties at a cap and a long tail
        out.append(("hot", rng.choice([rng.gauss(0, 1), 47500.0, rng.expovariate(0.01), -3.0])))
    out += [("small", float(i % 5)) for i in range(7)]
    out += [("single", 42.0), ("empty", None), ("hot", None)]
    return out


@pytest.mark.parametrize("max_candidates,buckets", [(200_000, 4096), (40, 8)])
def test_matches_brute_force(spark, rows, max_candidates, buckets):
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, ["g"], "v", probs, max_candidates, buckets).collect()}
    assert {g for g, _ in got} == {"hot", "small", "single"}
    for g in ("hot", "small", "single"):
        values = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(values, p), rel=1e-12, abs=1e-12)


def test_medians_of_several_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 4.0), (3.0, 8.0), (10.0, None)], "a double, b double")
    row = exact_medians(df, {"a": df["a"], "b": df["b"]}).first()
    assert row["a"] == 2.5 and row["b"] == 6.0


def test_infinite_values_are_ranked_exactly(spark):
    rows = [(float(i),) for i in range(100)] + [(float("inf"),), (float("-inf"),)]
    df = spark.createDataFrame(rows, "v double")
    got = {r.prob: r.quantile for r in exact_quantiles(df, [], "v", [0.0, 0.5, 1.0], max_candidates=10, buckets=4).collect()}
    assert got[0.0] == float("-inf") and got[1.0] == float("inf") and got[0.5] == 49.5


def test_middle_values_either_side_of_a_wide_gap(spark):
    values = [i / 1000 for i in range(500)] + [1e12 + i for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, [], "v", [0.5], max_candidates=10, buckets=4).first()["quantile"]
    assert got == pytest.approx((0.499 + 1e12) / 2, rel=1e-12)


def test_order_statistics_are_values_of_the_table(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 31)], "v double")
    got = {r.prob: r.quantile for r in exact_order_statistics(df, [], "v", [0.1, 0.5, 0.7]).collect()}
    assert got == {0.1: 3.0, 0.5: 15.0, 0.7: 21.0}


def test_whole_columns_are_ranked_exactly_without_a_row_for_every_value(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.gauss(0, 1), float(i % 2), rng.choice([None, 7.0, rng.random()]), None) for i in range(60_001)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(4)
    exploded = []
    ranked = quantiles._ranked
    monkeypatch.setattr(quantiles, "_ranked", lambda values, brackets: exploded.extend(
        b.inside for b in brackets.values() if b.high - b.low < 0.5) or ranked(values, brackets))
    found = exact_medians(df, {c: df[c] for c in df.columns}).first()
    for i, c in enumerate("abc"):
        assert found[c] == np.median([r[i] for r in rows if r[i] is not None])
    assert found["d"] is None
    assert exploded and max(exploded) < 2000
    assert exact_medians(df, {"d": df["d"]}).count() == 0


def test_whole_columns_of_any_range(spark):
    rng = np.random.default_rng(5)
    columns = np.column_stack([
        rng.normal(-40, 1e-9, 30_000), np.exp(rng.uniform(-700, 700, 30_000)) * rng.choice([-1, 1], 30_000),
        rng.choice([-1.0, -0.0, 0.0, 2.0], 30_000), np.where(rng.random(30_000) < 0.6, -np.inf, 1.0),
    ])
    df = spark.createDataFrame(columns.tolist(), "a double, b double, c double, d double").repartition(5)
    wanted = [(df[c], p) for c in "abcd" for p in (0.0, 0.3, 0.5, 1.0)]
    expected = [np.quantile(columns[:, i], p, method=m) for i in range(4) for p, m in
                ((0.0, "lower"), (0.3, "linear" if i < 3 else "lower"), (0.5, "linear" if i < 3 else "lower"), (1.0, "lower"))]
    assert quantiles.column_quantiles(df, wanted) == pytest.approx(expected, rel=1e-12)
