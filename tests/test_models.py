"""Models: ridge equals the closed form, bundles round-trip, outputs meet their rules, plans stay in the JVM."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reference import sf_dir
from lanecast.operators import checks, folds, models
from lanecast.plans import audit, modelling, submission
from lanecast.plans.common import coerced
from lanecast.sources.tables import read_table


@pytest.fixture(scope="module")
def fold(spark):
    loads = coerced(spark, sf_dir("sf0.01"))
    return models.prepare_fold(folds.model_training_rows(loads), folds.holdout_rows(loads))


@pytest.mark.parametrize("alpha", [0.01, 10.0, 1000.0])
def test_ridge_equals_closed_form(spark, fold, alpha):
    model = models.fit_ridge(fold.train, fold.features, alpha)
    design = model.preprocessor.transform(fold.train).select(models.FEATURES_COL, "posted_rate").collect()
    x = np.array([r[0].toArray() for r in design])
    y = np.log1p(np.array([r[1] for r in design]))
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w
    got = x @ np.array(model.linear.coefficients) + model.linear.intercept
    assert np.max(np.abs(got - (x @ w + b))) < 1e-6


def test_holdout_rows_do_not_change_fitted_statistics(spark):
    loads = coerced(spark, sf_dir("sf0.01"))
    train = folds.model_training_rows(loads)
    a = models.prepare_fold(train, folds.holdout_rows(loads))
    b = models.prepare_fold(train, folds.holdout_rows(loads).limit(10))
    assert (a.cleaning.weight_median, a.cleaning.market_index_median) == (b.cleaning.weight_median, b.cleaning.market_index_median)
    assert a.features == b.features


def test_bundle_round_trip_prices_identically(spark):
    result = modelling.model_roundtrip(spark, sf_dir("sf0.001"))
    rows = result.collect()
    assert rows and all(r.predicted_rate == r.reloaded_rate for r in rows)


def test_scoring_covers_the_template_with_finite_prices(spark):
    folder = sf_dir("odd")
    priced = modelling.score_open_loads(spark, folder)
    template = read_table(spark, folder, "rate_template")
    got = {r.rule: r.violations for r in checks.check_predictions(priced, template).collect()}
    assert all(v == 0 for v in got.values()), got
    assert priced.filter(~(F.col("predicted_rate") >= 1)).count() == 0


def test_scoring_refuses_a_table_without_a_feature(spark, fold):
    ridge = models.fit_ridge(fold.train, fold.features, 10.0)
    with pytest.raises(models.MissingFeatureError):
        ridge.predict(fold.holdout.drop("haversine_distance"))


def test_scenario_forecast_passes_the_scenario_check(spark):
    folder = sf_dir("sf0.01")
    forecast = modelling.december_scenario_forecast(spark, folder)
    inputs = read_table(spark, folder, "scenario_inputs")
    assert forecast.count() == inputs.count()
    assert forecast.columns == checks.SCENARIO_COLUMNS
    path = f"{spark.conf.get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()}/scenario-check-{id(forecast)}"
    forecast.write.mode("overwrite").parquet(path)
    violations = checks.check_scenario(spark.read.parquet(path), inputs).collect()
    assert violations == []


def test_scenario_check_fires_on_a_broken_table(spark):
    folder = sf_dir("sf0.01")
    got = {r.rule for r in submission.check_scenario(spark, folder).collect()}
    assert got and got <= {"unknown_scenario", "invalid_date", "duplicate_date", "missing_date", "extra_date",
                           "pickup_changed", "delivery_changed", "equipment_changed", "distance_not_close",
                           "weight_not_close", "invalid_rate", "not_sorted"}


def test_scans_read_only_needed_columns(spark):
    plan = audit.route_overlap(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pickup:string,delivery:string>" in plan


def test_robust_fit_finds_the_scale_of_reweighted_least_squares(spark, fold):
    model = models.fit_robust(fold.train, fold.features, 0.01)
    design = model.preprocessor.transform(fold.train).select(models.FEATURES_COL, "posted_rate").collect()
    x = np.column_stack([np.array([r[0].toArray() for r in design]), np.ones(len(design))])
    y = np.log1p(np.array([r[1] for r in design]))
    penalty = np.diag([1.0] * len(fold.features) + [0.0])
    bend, scale, weights = models.ROBUST_BEND, 1.0, np.ones(len(y))
    for _ in range(300):
        w = np.linalg.solve(x.T @ (x * weights[:, None]) + 0.01 * scale * penalty, x.T @ (weights * y))
        error = np.abs(y - x @ w)
        scale = np.sqrt(np.minimum(error**2, (bend * scale) ** 2).mean())
        weights = np.minimum(1.0, bend * scale / np.maximum(error, 1e-12))
    # The gradient search ends at its tolerance, a little before the minimum.
    assert model.linear.scale == pytest.approx(scale, rel=5e-3)


def test_error_analysis_uses_the_raw_distance_and_weight(spark):
    report = modelling.holdout_error_analysis(spark, sf_dir("sf0.001")).collect()
    for section in ("distance", "weight"):
        assert len([r for r in report if r.section == section]) > 2
    assert len([r for r in report if r.section == "worst_load"]) == 100
