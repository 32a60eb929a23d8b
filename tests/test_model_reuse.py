"""Penalties, left-out inputs and saved ensembles give the results of separate fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reference import sf_dir
from lanecast.operators import models
from lanecast.operators.gram import Products
from lanecast.plans import modelling


@pytest.fixture(scope="module")
def matrices(spark):
    """Standardised inputs and rates of both folds, and the names of the inputs."""
    fold = modelling.model_fold(spark, sf_dir("sf0.001"))
    pre = models.FeaturePreprocessor.fit(fold.train, fold.features)

    def collected(rows):
        table = np.array(pre.prepared(rows).select(*fold.features, "posted_rate").collect(), float)
        return table[:, :-1], table[:, -1]

    return *collected(fold.train), *collected(fold.holdout), fold.features


def scores(matrices, alpha, chosen=None):
    """MAE, RMSE and R2 on the holdout of the closed-form ridge."""
    x, rate, held, actual, names = matrices
    at = [i for i, n in enumerate(names) if chosen is None or n in chosen]
    x, held, y = x[:, at], held[:, at], np.log1p(rate)
    middle = x.mean(0)
    w = np.linalg.solve((x - middle).T @ (x - middle) + alpha * np.eye(len(at)), (x - middle).T @ (y - y.mean()))
    error = actual - np.maximum(np.expm1((held - middle) @ w + y.mean()), 1)
    return np.abs(error).mean(), np.sqrt((error**2).mean()), 1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum()


def test_tuning_scores_every_penalty(spark, matrices):
    rows = modelling.ridge_alpha_tuning(spark, sf_dir("sf0.001")).collect()
    assert [r.alpha for r in rows] == models.RIDGE_ALPHAS
    for r in rows:
        assert (r.mae, r.rmse, r.r2) == pytest.approx(scores(matrices, r.alpha), rel=1e-6)
    assert [r.best for r in rows] == [r.mae == min(x.mae for x in rows) for r in rows]


def test_ablation_refits_without_each_group(spark, matrices):
    rows = {r.left_out: r for r in modelling.feature_ablation(spark, sf_dir("sf0.001")).collect()}
    assert set(rows) == set(modelling.FEATURE_GROUPS)
    for group, parts in modelling.FEATURE_GROUPS.items():
        chosen = [n for n in matrices[-1] if not any(p in n for p in parts)]
        assert rows[group].features == len(chosen)
        found = rows[group].mae, rows[group].rmse, rows[group].r2
        assert found == pytest.approx(scores(matrices, models.FINAL_ALPHA, chosen), rel=1e-6)


def test_inputs_that_do_not_vary_or_repeat_others(spark):
    rows = spark.range(50).select(
        F.lit(2.0).alias("fixed"), (F.col("id") - 24.5).alias("a"), (F.col("id") - 24.5).alias("b"), (3 * F.col("id") + 1.0).alias("y")
    )
    fit = Products.of(rows, ["fixed", "a", "b"], "y").ridge(["fixed", "a", "b"], 0.0)
    assert fit.coefficients == pytest.approx([0, 1.5, 1.5]) and fit.intercept == pytest.approx(74.5)
    assert Products.of(rows.limit(0), ["a"], "y").ridge(["a"], 1.0).coefficients == [0.0]


def test_scaling_comes_with_the_products(spark):
    random = np.random.default_rng(4)
    x = np.column_stack([random.normal(1e6, 2, 300), random.exponential(5, 300), np.full(300, 7.0)])
    rows = spark.createDataFrame([(*map(float, r), float(r[1])) for r in x], ["a", "b", "fixed", "posted_rate"])
    pre, products = models.fit_products(rows, ["a", "b", "fixed"])
    deviations = np.where(x.std(0) > 0, x.std(0), 1.0)
    assert np.allclose([pre.scaling[n] for n in pre.features], np.column_stack([x.mean(0), deviations]), rtol=1e-9)
    scaled = (x - x.mean(0)) / deviations
    assert np.allclose(products.sums[:3, :3], scaled.T @ scaled, atol=1e-6)


def test_only_model_inputs_are_kept_while_fitting(spark):
    with models.kept_training_rows(modelling.model_fold(spark, sf_dir("sf0.001"))) as fold:
        assert fold.train.columns == ["posted_rate", *fold.features]


def test_error_sections_read_stored_errors(spark):
    files = modelling.holdout_error_analysis(spark, sf_dir("sf0.001")).inputFiles()
    assert files and all("/holdout_error_analysis/" in f for f in files)


def test_a_ridge_reads_its_table_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(x):
        read.add(1)
        return float(x % 17)

    rows = spark.range(5000, numPartitions=3).select(
        F.udf(counted, "double")("id").alias("a"), F.sqrt("id").alias("b"), (F.col("id") + 1.0).alias("posted_rate")
    )
    pre, _ = models.fit_products(rows, ["a", "b"])
    assert pre.medians["a"] == 8.0 and read.value == 5000


def test_prices_leave_the_inputs_as_they_are(spark):
    rows = spark.range(200).select((F.col("id") % 13.0).alias("a"), F.sqrt("id").alias("b"), (F.col("id") + 1.0).alias("posted_rate"))
    model = models.fit_ridge(rows, ["a", "b"], 1.0)
    found = np.array(model.predict(rows).select("a", "b", "posted_rate", "predicted_rate").collect())
    assert (found[:, :3] == np.array(rows.collect())).all()
    scale = np.array([model.preprocessor.scaling[n] for n in ("a", "b")])
    log = (found[:, :2] - scale[:, 0]) / scale[:, 1] @ model.linear.coefficients + model.linear.intercept
    assert np.allclose(found[:, 3], np.maximum(np.expm1(log), 1), rtol=1e-12)
