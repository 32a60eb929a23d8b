"""Model comparison, tuning, final training, scoring and scenario pricing jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.functions.columns import floor_prediction
from lanecast.operators import evaluation, folds, market, models
from lanecast.operators.checks import check_predictions, check_scenario, enforce
from lanecast.operators.quantiles import exact_quantiles
from lanecast.plans.common import coerced
from lanecast.plans.evaluation import baseline_scores
from lanecast.session import output_dir
from lanecast.sources.sinks import write_csv, write_json
from lanecast.sources.tables import read_table


def model_fold(spark: SparkSession, folder: str) -> models.PreparedFold:
    """Training fold (before September, usable, positive rate) and holdout, prepared with training statistics."""
    loads = coerced(spark, folder)
    return models.prepare_fold(folds.model_training_rows(loads), folds.holdout_rows(loads))


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    fold = model_fold(spark, folder)
    return models.feature_medians(fold.train, fold.features)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    fold = model_fold(spark, folder)
    pre = models.FeaturePreprocessor.fit(fold.train, fold.features)
    return spark.createDataFrame(
        [(n, *pre.scaling[n]) for n in fold.features], "feature string, mean double, scale double"
    )


def ridge_log_target(spark: SparkSession, folder: str) -> DataFrame:
    fold = model_fold(spark, folder)
    model = models.fit_ridge(fold.train, fold.features, models.COMPARISON_ALPHA)
    return models.predictions(model, fold.holdout)


def _ensemble_predictions(spark: SparkSession, folder: str, learners: list) -> DataFrame:
    with models.kept_training_rows(model_fold(spark, folder), "load_id") as fold:
        model = models.fit_ensembles(fold.train, fold.features, {"model": learners})["model"]
    return models.predictions(model, fold.holdout)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _ensemble_predictions(spark, folder, models.random_forest())


def randomized_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _ensemble_predictions(spark, folder, models.randomized_forest())


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _ensemble_predictions(spark, folder, models.gradient_boosting())


def _ensembles(setting: str) -> dict[str, list]:
    return {
        "HistGradientBoosting": models.gradient_boosting(setting),
        "RandomForest": models.random_forest(setting),
        "ExtraTrees": models.randomized_forest(setting),
    }


def _scores(named_predictions: list[tuple[str, DataFrame]]) -> DataFrame:
    frames = [
        evaluation.regression_metrics(p).select(F.lit(name).alias("model"), "mae", "rmse", "r2")
        for name, p in named_predictions
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def temporal_model_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge, boosting, randomised trees and a forest on one prepared fold, ranked by holdout MAE."""
    with models.kept_training_rows(model_fold(spark, folder), "load_id") as fold:
        ridge = models.fit_ridge(fold.train, fold.features, models.COMPARISON_ALPHA)
        ensembles = models.fit_ensembles(fold.train, fold.features, _ensembles("default"), ridge.preprocessor)
    fitted = {"Ridge": ridge} | ensembles
    scores = _scores([(n, models.predictions(m, fold.holdout)) for n, m in fitted.items()])
    out = output_dir(spark, "temporal_model_validation")
    scores.orderBy("mae").write.mode("overwrite").parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison").orderBy("mae")


def model_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """The three baselines and the larger ensembles in one leaderboard, lowest MAE first."""
    with models.kept_training_rows(model_fold(spark, folder), "load_id") as fold:
        fitted = models.fit_ensembles(fold.train, fold.features, _ensembles("large"))
    scores = baseline_scores(spark, folder).unionByName(
        _scores([(n, models.predictions(m, fold.holdout)) for n, m in fitted.items()])
    )
    out = output_dir(spark, "model_experiments")
    scores.write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard").orderBy("mae", "model")


def ridge_alpha_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """One ridge per penalty on one prepared fold; the lowest holdout MAE (then the smaller alpha) is best."""
    fold = model_fold(spark, folder)
    path = models.fit_ridge_path(fold.train, fold.features, models.RIDGE_ALPHAS)
    scored = models.ridge_path_predictions(path, fold.holdout)
    metrics = scored.agg(
        *[
            F.struct(*evaluation.metric_columns(F.col("posted_rate"), F.col(f"prediction_{i}"))).alias(f"_m{i}")
            for i in range(len(path))
        ]
    )
    structs = [
        F.struct(F.lit(m.alpha).alias("alpha"), F.col(f"_m{i}.mae").alias("mae"), F.col(f"_m{i}.rmse").alias("rmse"),
                 F.col(f"_m{i}.r2").alias("r2"))
        for i, m in enumerate(path)
    ]
    scores = metrics.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
    out = output_dir(spark, "ridge_alpha_tuning")
    scores.write.mode("overwrite").parquet(f"{out}/tuning")
    best = Window.orderBy(F.col("mae").asc(), F.col("alpha").asc())
    return (
        spark.read.parquet(f"{out}/tuning")
        .withColumn("best", F.row_number().over(best) == 1)
        .orderBy("alpha")
    )


def chosen_ridge_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout errors of the chosen ridge fitted on the training fold, with the raw holdout inputs.

    Cleaning fills equipment and weight, and the model scales its inputs in place, so the raw values are
    carried beside them.
    """
    raw = ["equipment", "distance", "weight"]
    loads = coerced(spark, folder)
    holdout = folds.holdout_rows(loads).withColumn("_raw", F.struct(*raw))
    fold = models.prepare_fold(folds.model_training_rows(loads), holdout)
    ridge = models.fit_ridge(fold.train, fold.features, models.FINAL_ALPHA)
    scored = ridge.predict(fold.holdout)
    return evaluation.residuals(scored.withColumns({c: F.col("_raw")[c] for c in raw}).drop("_raw"))


def holdout_error_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout errors of the chosen ridge: overall, per segment, and the hundred worst loads.

    Returns one long table: `section` names the report (overall, equipment, distance, weight,
    month, new_city, worst_load) and `segment` the group within it, or the id of a load.
    """
    from lanecast.functions.columns import distance_band, weight_band

    train = folds.training_period(coerced(spark, folder))
    out = output_dir(spark, "holdout_error_analysis")
    evaluation.mark_new_cities(chosen_ridge_residuals(spark, folder), train).write.parquet(f"{out}/errors")
    res = spark.read.parquet(f"{out}/errors")  # every section reads them
    worst = evaluation.top_errors(res).select(
        F.lit("worst_load").alias("section"), F.col("load_id").alias("segment"), F.lit(1).cast("bigint").alias("rows"),
        F.col("absolute_error").alias("mae"), F.col("absolute_error").alias("rmse"),
        F.col("actual_rate").alias("actual_mean"), F.col("predicted_rate").alias("predicted_mean"),
    )
    overall = evaluation.error_overall(res).select(
        F.lit("overall").alias("section"), F.lit(None).cast("string").alias("segment"), "rows", "mae", "rmse",
        F.lit(None).cast("double").alias("actual_mean"), F.lit(None).cast("double").alias("predicted_mean"),
    )
    sections = [
        ("equipment", F.col("equipment")),
        ("distance", distance_band("distance")),
        ("weight", weight_band("weight")),
        ("month", F.month("date").cast("string")),
        ("new_city", F.col("new_city").cast("string")),
    ]
    frames = [overall] + [
        evaluation.segment_errors(res, expr).select(
            F.lit(name).alias("section"), F.col("segment").cast("string").alias("segment"),
            "rows", "mae", "rmse", "actual_mean", "predicted_mean",
        )
        for name, expr in sections
    ] + [worst]
    return reduce(lambda a, b: a.unionByName(b), frames)


def error_by_lane(spark: SparkSession, folder: str, min_rows: int = 10) -> DataFrame:
    """Holdout errors of the chosen ridge per directed route with at least `min_rows` loads, worst first."""
    return evaluation.lane_errors(chosen_ridge_residuals(spark, folder), min_rows)


# Groups of inputs by what the names of their features contain.
FEATURE_GROUPS = {
    "nothing": [],
    "calendar": ["day_of"],
    "coordinates": ["pickup", "delivery", "latitude", "longitude", "haversine"],
    "market": ["market"],
    "quote": ["quote"],
    "market and quote": ["market", "quote"],
    "weight": ["weight"],
    "equipment": ["equipment"],
}


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores of the chosen ridge refitted without each group of inputs, worst first."""
    fitted = {}
    fold = model_fold(spark, folder)
    pre, products = models.fit_products(fold.train, fold.features)
    for group, parts in FEATURE_GROUPS.items():
        kept = [n for n in fold.features if not any(part in n for part in parts)]
        linear = products.ridge(kept, models.FINAL_ALPHA)
        fitted[group] = models.RidgeLogModel(pre.only(kept), linear, models.FINAL_ALPHA)
    scores = _scores([(group, models.predictions(m, fold.holdout)) for group, m in fitted.items()])
    sizes = spark.createDataFrame([(g, len(m.preprocessor.features)) for g, m in fitted.items()], "model string, features int")
    return scores.join(sizes, "model").select(
        F.col("model").alias("left_out"), "features", "mae", "rmse", "r2"
    ).orderBy(F.col("mae").desc(), "left_out")


def improvement_trials(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen ridge against a robust fit, each with and without what the lane was paid before."""
    loads = coerced(spark, folder)
    train = folds.model_training_rows(loads).withColumn("_train", F.lit(True))
    rows = train.unionByName(folds.holdout_rows(loads).withColumn("_train", F.lit(False)))
    paid = F.when(F.col("_train"), market.paid_per_mile())
    out = output_dir(spark, "improvement_trials")
    market.with_lane_history(rows, paid).drop(*(f"{k}_loads" for k in market.HISTORY_KEYS)).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    fold = models.prepare_fold(rows.where("_train").drop("_train"), rows.where("NOT _train").drop("_train"))
    plain = [n for n in fold.features if n not in market.HISTORY_RATES]
    fitted = {}
    with models.kept_training_rows(fold) as fold:
        every, products = models.fit_products(fold.train, plain + market.HISTORY_RATES)
        for suffix, names in (("", plain), ("History", every.features)):
            pre, alpha = every.only(names), models.FINAL_ALPHA
            fitted[f"Ridge{suffix}"] = models.RidgeLogModel(pre, products.ridge(names, alpha), alpha)
            fitted[f"Robust{suffix}"] = models.fit_robust(fold.train, names, alpha, pre)
    scores = _scores([(name, models.predictions(m, fold.holdout)) for name, m in fitted.items()])
    sizes = spark.createDataFrame([(n, len(m.preprocessor.features)) for n, m in fitted.items()], "model string, features int")
    scores.join(sizes, "model").select("model", "features", "mae", "rmse", "r2").write.parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison").orderBy("mae")


def error_factors(errors: DataFrame, levels: tuple[float, float]) -> tuple[float, float]:
    """The two quantiles of actual over predicted rate."""
    factors = errors.select((F.col("actual_rate") / F.col("predicted_rate")).alias("_f"))
    found = {r["prob"]: r["quantile"] for r in exact_quantiles(factors, [], "_f", list(levels)).collect()}
    return found[levels[0]], found[levels[1]]


def price_ranges(spark: SparkSession, folder: str, levels: tuple[float, float] = (0.1, 0.9)) -> DataFrame:
    """A low and a high price beside every predicted one, as far apart as the model's holdout errors.

    Writes how many October loads fall inside the ranges that September's errors alone would give.
    """
    out = output_dir(spark, "price_ranges")
    errors = chosen_ridge_residuals(spark, folder).select("date", "actual_rate", "predicted_rate")
    errors.write.parquet(f"{out}/holdout_errors")
    errors = spark.read.parquet(f"{out}/holdout_errors")
    september, october = (errors.where(F.month("date") == month) for month in (9, 10))
    if not september.isEmpty():
        low, high = (F.greatest(F.col("predicted_rate") * f, F.lit(1.0)) for f in error_factors(september, levels))
        inside = F.avg(F.col("actual_rate").between(low, high).cast("double"))
        october.agg(F.count(F.lit(1)).alias("october_loads"), inside.alias("share_inside")).write.json(f"{out}/coverage")
    low, high = error_factors(errors, levels)
    priced = price_open_loads(fit_final_model(spark, folder), read_table(spark, folder, "open_loads"))
    return priced.withColumns(
        {
            "low_rate": floor_prediction(F.col("predicted_rate") * low),
            "high_rate": floor_prediction(F.col("predicted_rate") * high),
        }
    )


# ---------------------------------------------------------------- final model and scoring


def fit_final_model(spark: SparkSession, folder: str) -> models.PriceModelBundle:
    return models.fit_price_model(folds.final_training_rows(coerced(spark, folder)), models.FINAL_ALPHA)


def final_model(spark: SparkSession, folder: str, bundle_path: str | None) -> models.PriceModelBundle:
    """The model saved at `bundle_path`, or a newly fitted one if no path is given."""
    return models.PriceModelBundle.load(spark, bundle_path) if bundle_path else fit_final_model(spark, folder)


def metadata_frame(spark: SparkSession, bundle: models.PriceModelBundle) -> DataFrame:
    return spark.createDataFrame(
        [("Ridge", bundle.ridge.alpha, "log1p", "expm1", bundle.training_rows, len(bundle.features),
          bundle.features, bundle.training_start, bundle.training_end)],
        "model string, alpha double, target_transform string, inverse_transform string, training_rows bigint, "
        "feature_count int, features array<string>, training_start string, training_end string",
    ).withColumn("training_start", F.to_date("training_start")).withColumn("training_end", F.to_date("training_end"))


def train_final_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the final ridge on all usable labelled rows, saves the bundle and writes its metadata as JSON."""
    bundle = fit_final_model(spark, folder)
    out = output_dir(spark, "train_final_model")
    bundle.save(f"{out}/bundle")
    meta = metadata_frame(spark, bundle)
    write_json(meta, f"{out}/model_metadata")
    return meta


def price_open_loads(bundle: models.PriceModelBundle, open_loads: DataFrame) -> DataFrame:
    """One price per distinct load id. Rows sharing an id are copies with one price, so only ids and prices are shuffled."""
    from lanecast.operators.cleaning import coerce_types

    return bundle.score(coerce_types(open_loads)).select("load_id", "predicted_rate").dropDuplicates(["load_id"])


def score_open_loads(spark: SparkSession, folder: str, bundle_path: str | None = None) -> DataFrame:
    """Prices every open load with the final model, checks the ids against the template, writes the CSV."""
    bundle = final_model(spark, folder, bundle_path)
    out = output_dir(spark, "score_open_loads")
    priced = price_open_loads(bundle, read_table(spark, folder, "open_loads"))
    priced.write.mode("overwrite").parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    enforce(check_predictions(staged, read_table(spark, folder, "rate_template")))
    write_csv(staged.orderBy("load_id"), f"{out}/predictions_csv")
    return staged


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the final model, reloads it in a new session and prices the open loads with both."""
    bundle = fit_final_model(spark, folder)
    out = output_dir(spark, "model_roundtrip")
    bundle.save(f"{out}/bundle")
    fresh = spark.newSession()
    reloaded = models.PriceModelBundle.load(fresh, f"{out}/bundle")
    first = price_open_loads(bundle, read_table(spark, folder, "open_loads"))
    second = price_open_loads(reloaded, read_table(fresh, folder, "open_loads")).select(
        "load_id", F.col("predicted_rate").alias("reloaded_rate")
    )
    first.write.mode("overwrite").parquet(f"{out}/fitted")
    second.write.mode("overwrite").parquet(f"{out}/reloaded")
    return spark.read.parquet(f"{out}/fitted").join(spark.read.parquet(f"{out}/reloaded"), "load_id", "full_outer")


# ---------------------------------------------------------------- scenarios


def city_lookup(training_rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Coordinates of each city from the training load with the smallest id that starts there, else ends there.

    Training rows are first cut to the requested cities (a semi join against the
    small city list), then reduced by one group-by per role with `min` over a
    struct, which aggregates partially before the shuffle even for a hub city.
    """
    rows = training_rows.filter(F.col("load_id").isNotNull())
    out = cities.select("city").distinct()
    found = {}
    for role in ("pickup", "delivery"):
        candidates = rows.join(out.withColumnRenamed("city", role), role, "left_semi")
        found[role] = candidates.groupBy(F.col(role).alias("city")).agg(
            F.min(F.struct("load_id", F.col(f"{role}_lat").alias("lat"), F.col(f"{role}_lon").alias("lon"))).alias(
                f"_{role}"
            )
        )
    joined = out.join(found["pickup"], "city", "left").join(found["delivery"], "city", "left")
    return joined.select(
        "city",
        F.when(F.col("_pickup").isNotNull(), F.col("_pickup.lat")).otherwise(F.col("_delivery.lat")).alias("lat"),
        F.when(F.col("_pickup").isNotNull(), F.col("_pickup.lon")).otherwise(F.col("_delivery.lon")).alias("lon"),
        F.when(F.col("_pickup").isNotNull(), F.lit("pickup"))
        .when(F.col("_delivery").isNotNull(), F.lit("delivery"))
        .alias("found_as"),
    )


def scenario_cities(scenarios: DataFrame) -> DataFrame:
    return scenarios.select(F.col("pickup").alias("city")).union(scenarios.select(F.col("delivery").alias("city"))).distinct()


def city_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every scenario city; writes how many of them no training load touches."""
    cities = scenario_cities(read_table(spark, folder, "scenario_inputs"))
    out = output_dir(spark, "city_coordinates")
    return _looked_up(folds.final_training_rows(coerced(spark, folder)), cities, out)


def _looked_up(training_rows: DataFrame, cities: DataFrame, out: str) -> DataFrame:
    """The city lookup, written once, with the number of cities not found beside it."""
    spark = cities.sparkSession
    city_lookup(training_rows, cities).write.parquet(f"{out}/city_lookup")
    lookup = spark.read.parquet(f"{out}/city_lookup")
    lookup.agg(F.count_if(F.col("found_as").isNull()).alias("cities_not_found")).write.json(f"{out}/lookup_misses")
    return lookup


def market_defaults(training_rows: DataFrame) -> DataFrame:
    """One row: exact training medians of market index and quote signal."""
    from lanecast.operators.quantiles import exact_medians

    medians = exact_medians(training_rows, {"market_index": F.col("market_index"), "quote_signal": F.col("quote_signal")})
    return training_rows.sparkSession.range(1).join(medians, how="left").select("market_index", "quote_signal")


def default_absent_features(spark: SparkSession, folder: str) -> DataFrame:
    from lanecast.functions.columns import parse_date

    defaults = market_defaults(folds.final_training_rows(coerced(spark, folder)))
    return read_table(spark, folder, "scenario_inputs").crossJoin(F.broadcast(defaults)).select(
        "scenario_id", parse_date("date").alias("date"), "market_index", "quote_signal",
        F.lit(0).alias("market_index_missing"),
    )


SCENARIO_COLUMNS = ["scenario_id", "pickup", "delivery", "distance", "equipment", "weight", "date", "predicted_rate"]


def price_scenarios(
    bundle: models.PriceModelBundle, training_rows: DataFrame, scenarios: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Scenario rows priced with city coordinates from training rows and market inputs set to training medians."""
    from lanecast.functions.columns import parse_date

    pick = lookup.select(F.col("city").alias("pickup"), F.col("lat").alias("pickup_lat"), F.col("lon").alias("pickup_lon"))
    drop = lookup.select(F.col("city").alias("delivery"), F.col("lat").alias("delivery_lat"), F.col("lon").alias("delivery_lon"))
    rows = (
        scenarios.drop("predicted_rate")
        .join(pick, "pickup", "left")
        .join(drop, "delivery", "left")
        .crossJoin(F.broadcast(market_defaults(training_rows)))
        .withColumn("_date_text", F.col("date"))
        .withColumn("date", parse_date("date"))
        .withColumn("_distance", F.col("distance"))
        .withColumn("_weight", F.col("weight"))
        .withColumn("distance", F.col("distance").cast("double"))
        .withColumn("weight", F.col("weight").cast("double"))
    )
    priced = bundle.score(rows)
    return priced.select(
        "scenario_id", "pickup", "delivery", F.col("_distance").alias("distance"), "equipment",
        F.col("_weight").alias("weight"), "date", "predicted_rate",
    )


def december_scenario_forecast(spark: SparkSession, folder: str, bundle_path: str | None = None) -> DataFrame:
    """Prices every scenario lane for each December day, checks the result, writes the CSV and the chart data."""
    training = folds.final_training_rows(coerced(spark, folder))
    bundle = final_model(spark, folder, bundle_path)
    scenarios = read_table(spark, folder, "scenario_inputs")
    out = output_dir(spark, "december_scenario_forecast")
    lookup = _looked_up(training, scenario_cities(scenarios), out)
    priced = price_scenarios(bundle, training, scenarios, lookup)
    priced.orderBy("scenario_id", "date").write.mode("overwrite").parquet(f"{out}/priced")
    result = spark.read.parquet(f"{out}/priced")
    enforce(check_scenario(result, scenarios))
    write_csv(result.orderBy("scenario_id", "date"), f"{out}/scenarios_csv")
    chart = result.select("scenario_id", "date", "predicted_rate").orderBy("scenario_id", "date")
    chart.write.mode("overwrite").parquet(f"{out}/chart_data")
    return result.orderBy("scenario_id", "date")
