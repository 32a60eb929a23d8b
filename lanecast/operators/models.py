"""Price models as Spark ML jobs.

Preparation fits cleaning, feature medians and feature scaling on the training
fold only; each of these is one aggregate with a bounded result (two scalars,
one value per calendar day, one or two values per feature). Ridges are solved
from one distributed matrix of products of size features x features; the
ensembles are MLlib forests and boosted trees over the cached, assembled
training fold.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.columns import floor_prediction
from lanecast.functions.stats import count_if
from lanecast.operators.blocks import kept_blocks
from lanecast.operators.cleaning import CleaningStatistics, apply_cleaning, fit_cleaning
from lanecast.operators.ensemble_store import EnsembleStore, checksum
from lanecast.operators.features import build_features, model_feature_columns
from lanecast.operators.gram import LinearFit, Products

FEATURES_COL = "features_vector"

# Penalties tried by the ridge tuning, smallest first.
RIDGE_ALPHAS = [0.01, 0.1, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0]
COMPARISON_ALPHA = 10.0
FINAL_ALPHA = 0.01
SEED = 42


class MissingFeatureError(ValueError):
    """A model input is absent from the table to be scored."""


@dataclass
class PreparedFold:
    train: DataFrame
    holdout: DataFrame
    features: list[str]
    cleaning: CleaningStatistics


def featurise(df: DataFrame, stats: CleaningStatistics) -> DataFrame:
    return build_features(apply_cleaning(df, stats))


def prepare_fold(train_rows: DataFrame, holdout_rows: DataFrame) -> PreparedFold:
    """Cleaning fitted on training rows only; both folds featurised with the training feature list."""
    stats = fit_cleaning(train_rows)
    train = featurise(train_rows, stats)
    names = model_feature_columns(train)
    holdout = featurise(holdout_rows, stats)
    require_features(holdout, names)
    return PreparedFold(train, holdout, names, stats)


@contextmanager
def kept_training_rows(fold: PreparedFold, *others: str) -> Iterator[PreparedFold]:
    """Keep the training features, rates and `others` while models are fitted that read them several times.

    Ridges don't need this: they read the table once.
    """
    train = fold.train.select(*others, "posted_rate", *fold.features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield replace(fold, train=train)
    finally:
        train.unpersist()


def require_features(df: DataFrame, names: list[str]) -> None:
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise MissingFeatureError(f"model features absent from the table: {', '.join(absent)}")


def feature_medians(df: DataFrame, names: list[str]) -> DataFrame:
    """One row per feature in order: position, feature, exact median and null count."""
    from lanecast.operators.quantiles import exact_medians

    medians = exact_medians(df, {f"_m{i}": F.col(n).cast("double") for i, n in enumerate(names)})
    nulls = df.agg(*[count_if(F.col(n).isNull()).alias(f"_n{i}") for i, n in enumerate(names)])
    agg = nulls.join(medians, how="left")
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(n).alias("feature"),
            F.col(f"_m{i}").alias("median"),
            F.col(f"_n{i}").alias("null_count"),
        )
        for i, n in enumerate(names)
    ]
    return agg.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def assemble(df: DataFrame, names: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=names, outputCol=FEATURES_COL, handleInvalid="error").transform(df)


@dataclass
class FeaturePreprocessor:
    """Training medians and scaling of the model features, fitted once and applied anywhere."""

    features: list[str]
    medians: dict[str, float]
    scaling: dict[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, names: list[str], scale: bool = True) -> "FeaturePreprocessor":
        """Per feature the exact median, and the mean and population deviation after filling with it."""
        if scale:
            return _scaled_products(train, names, F.lit(0.0))[0]
        from lanecast.operators.quantiles import column_quantiles

        found = column_quantiles(train, [(F.col(n), 0.5) for n in names])
        return cls(list(names), {n: 0.0 if m is None else m for n, m in zip(names, found)})

    def unscaled(self) -> "FeaturePreprocessor":
        """The same fill values without scaling."""
        return FeaturePreprocessor(self.features, self.medians)

    def only(self, names: list[str]) -> "FeaturePreprocessor":
        """The same preparation for some of the features."""
        return FeaturePreprocessor(
            names, {n: self.medians[n] for n in names}, {n: self.scaling[n] for n in names if n in self.scaling}
        )

    def inputs(self) -> list[Column]:
        """Every feature as a double, filled with its training median, and scaled if there is scaling."""
        filled = {n: F.coalesce(F.col(n).cast("double"), F.lit(self.medians[n])) for n in self.features}
        if not self.scaling:
            return list(filled.values())
        return [(x - F.lit(self.scaling[n][0])) / F.lit(self.scaling[n][1]) for n, x in filled.items()]

    def prepared(self, df: DataFrame) -> DataFrame:
        """The features filled, and scaled if there is scaling, as columns."""
        require_features(df, self.features)
        return df.withColumns(dict(zip(self.features, self.inputs())))

    def transform(self, df: DataFrame) -> DataFrame:
        return assemble(self.prepared(df), self.features)

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "medians": self.medians, "scaling": self.scaling})

    @classmethod
    def from_json(cls, text: str) -> "FeaturePreprocessor":
        d = json.loads(text)
        return cls(d["features"], d["medians"], {k: tuple(v) for k, v in d["scaling"].items()})


@dataclass
class RidgeLogModel:
    """Ridge on ln(1 + rate) over median-filled, standardised features; predicts max(exp(p) - 1, 1)."""

    preprocessor: FeaturePreprocessor
    linear: LinearFit
    alpha: float

    def predict(self, df: DataFrame, out: str = "predicted_rate") -> DataFrame:
        """Adds the predicted rate; the features stay as they are."""
        return with_linear_rates(df, self.preprocessor, {out: self.linear})


def with_linear_rates(df: DataFrame, pre: FeaturePreprocessor, fits: dict[str, LinearFit]) -> DataFrame:
    """Adds the rate of every linear fit under its name. All fits are to the features prepared by `pre`.

    The sums are taken in numpy. As column expressions they make the code that Spark generates for a row longer than
    the JVM compiles, and as functions over arrays they are interpreted; both take several times as long.
    """
    require_features(df, pre.features)
    features = len(pre.features)
    weights = [(np.array(fit.coefficients), fit.intercept) for fit in fits.values()]

    @F.arrow_udf("array<double>")
    def logs(inputs: pa.Array) -> pa.Array:
        x = inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), features)
        if np.isnan(x).any():
            raise ValueError("no price can be predicted: a model feature is not a number")
        # Summed row by row, so that a load's price doesn't depend on the loads beside it.
        found = np.column_stack([(x * w).sum(axis=1) + b for w, b in weights])
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(weights), found.ravel())

    rates = {out: floor_prediction(F.expm1(F.get("_logs", F.lit(i)))) for i, out in enumerate(fits)}
    return df.withColumn("_logs", logs(F.array(*pre.inputs()))).withColumns(rates).drop("_logs")


def fit_products(train: DataFrame, names: list[str]) -> tuple[FeaturePreprocessor, Products]:
    """The preparation of the features, and the products from which ridges with any penalty and inputs are solved."""
    return _scaled_products(train, names, F.log1p("posted_rate"))


def _scaled_products(train: DataFrame, names: list[str], target: Column) -> tuple[FeaturePreprocessor, Products]:
    """The preparation of the features and the products of the prepared rows with each other and the target.

    The table itself is read once. Means and deviations come from the same pass as the products. It takes the
    features less their medians, which are within one deviation of the means, so that no digits are lost.
    """
    from lanecast.operators.quantiles import block_quantiles

    with kept_blocks(train, [*map(F.col, names), target]) as blocks:
        medians = [m or 0.0 for m in block_quantiles(blocks, [(i, 0.5) for i in range(len(names))])]
        products, means, deviations = Products.of_blocks(blocks, names, medians).standardised()
    scaling = {n: (m + mean, sd) for n, m, mean, sd in zip(names, medians, means, deviations)}
    return FeaturePreprocessor(list(names), dict(zip(names, medians)), scaling), products


def fit_ridge_path(train: DataFrame, names: list[str], alphas: list[float]) -> list[RidgeLogModel]:
    """One ridge per alpha, all from one pass over the prepared rows."""
    pre, products = fit_products(train, names)
    return [RidgeLogModel(pre, products.ridge(names, alpha), alpha) for alpha in alphas]


def fit_ridge(train: DataFrame, names: list[str], alpha: float) -> RidgeLogModel:
    return fit_ridge_path(train, names, [alpha])[0]


# Errors beyond this many scales count linearly in the robust fit.
ROBUST_BEND = 1.35


def fit_robust(
    train: DataFrame, names: list[str], alpha: float, preprocessor: FeaturePreprocessor | None = None
) -> RidgeLogModel:
    """Like the ridge, with Huber's loss and a fitted scale in place of squared errors."""
    pre = preprocessor or FeaturePreprocessor.fit(train, names)
    design = pre.transform(train).select(FEATURES_COL, F.log1p("posted_rate").alias("_label"))
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # MLlib halves and averages the loss and halves the penalty, so the penalty is divided by the rows.
        learner = LinearRegression(
            featuresCol=FEATURES_COL, labelCol="_label", predictionCol="_log_prediction", loss="huber",
            epsilon=ROBUST_BEND, regParam=alpha / design.count(), standardization=True,
        )
        model = learner.fit(design)
        return RidgeLogModel(pre, LinearFit(model.coefficients.tolist(), model.intercept, model.scale), alpha)
    finally:
        design.unpersist()


# Tree ensemble settings: (trees or rounds, depth, minimum rows per leaf).
FOREST_SETTINGS = {"default": (250, 18, 3), "large": (350, 20, 3)}
RANDOMIZED_SETTINGS = {"default": (250, 20, 3), "large": (350, 24, 2)}
BOOSTING_SETTINGS = {"default": 300, "large": 400}
BOOSTING_RATE = 0.05
BOOSTING_MIN_LEAF = 20
# Depth 5 gives at most 32 leaves, the closest depth limit to a 31-leaf tree.
BOOSTING_DEPTH = 5
BOOSTING_BINS = 255
# Memory for split statistics per task.
TREE_MEMORY_MB = 128
# Every task keeps split statistics for all nodes of a pass, which outweigh the rows themselves. A forest is
# therefore fitted as several smaller ones side by side, each over few, well-filled partitions.
FOREST_PARTS = 10
ROWS_PER_PARTITION = 200_000


@dataclass
class TreeModel:
    """Tree ensembles on the raw rate over median-filled features; their mean is the prediction."""

    preprocessor: FeaturePreprocessor
    models: list

    def predict(self, df: DataFrame, out: str = "predicted_rate") -> DataFrame:
        design = self.preprocessor.transform(df)
        columns = [f"_raw_prediction_{i}" for i in range(len(self.models))]
        for column, model in zip(columns, self.models):
            design = model.copy().setPredictionCol(column).transform(design)
        mean = reduce(lambda a, b: a + b, map(F.col, columns)) / len(columns)
        return design.withColumn(out, mean).drop(FEATURES_COL, *columns)


def _tree_design(train: DataFrame, pre: FeaturePreprocessor) -> DataFrame:
    """The assembled training rows, cached, in a layout that depends on the rows only.

    Tree learners draw their samples by partition, so the layout must not follow the number of cores.
    """
    design = pre.transform(train).select(FEATURES_COL, F.col("posted_rate").alias("_label"), "load_id")
    partitions = 1 + train.count() // ROWS_PER_PARTITION
    design = design.repartition(partitions, "load_id", "_label").sortWithinPartitions("load_id", "_label")
    return design.drop("load_id").persist(StorageLevel.MEMORY_AND_DISK)


def fit_ensembles(
    train: DataFrame, names: list[str], ensembles: dict[str, list], preprocessor: FeaturePreprocessor | None = None
) -> dict[str, TreeModel]:
    """Fit every ensemble, given as the learners of its parts, on one design.

    Boosting is a long chain of short steps, forests are a few heavy ones. Beside boosting, forest parts leave one
    core free, so that it need not queue behind them; the models do not depend on the order. Finished ensembles
    are saved in the shared work folder, and an equal fit takes them from there.
    """
    from lanecast.session import work_root

    saved = f"{work_root(train.sparkSession)}/ensembles"
    learners = [learner for parts in ensembles.values() for learner in parts]
    at_once = len(learners)
    if any(isinstance(learner, GBTRegressor) for learner in learners):
        at_once = max(1, train.sparkSession.sparkContext.defaultParallelism - 1)
    pre = (preprocessor or FeaturePreprocessor.fit(train, names, scale=False)).unscaled()
    design = _tree_design(train, pre)
    try:
        store = EnsembleStore(saved, checksum(design, FEATURES_COL, "_label"))
        with ThreadPoolExecutor(1) as chain, ThreadPoolExecutor(at_once) as forests:
            running = {
                name: [(chain if isinstance(e, GBTRegressor) else forests).submit(store.fit, e, design) for e in parts]
                for name, parts in ensembles.items()
            }
            return {name: TreeModel(pre, [job.result() for job in jobs]) for name, jobs in running.items()}
    finally:
        design.unpersist()


def _parts(forest: RandomForestRegressor, trees: int) -> list[RandomForestRegressor]:
    """A forest of `trees` trees as equal parts with seeds of their own."""
    return [forest.copy().setNumTrees(trees // FOREST_PARTS).setSeed(SEED + i) for i in range(FOREST_PARTS)]


def random_forest(setting: str = "default") -> list[RandomForestRegressor]:
    """Bagged forest: bootstrap samples, every feature considered at each split."""
    trees, depth, leaf = FOREST_SETTINGS[setting]
    est = RandomForestRegressor(
        featuresCol=FEATURES_COL, labelCol="_label", predictionCol="_raw_prediction",
        maxDepth=depth, minInstancesPerNode=leaf, featureSubsetStrategy="all",
        bootstrap=True, subsamplingRate=1.0, maxBins=32, seed=SEED, checkpointInterval=10,
        maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True,
    )
    return _parts(est, trees)


def randomized_forest(setting: str = "default") -> list[RandomForestRegressor]:
    """Unbagged forest whose randomness comes from a random third of the features per split.

    MLlib has no random split thresholds, so this stands in for extremely
    randomised trees: every tree sees all rows, as there.
    """
    trees, depth, leaf = RANDOMIZED_SETTINGS[setting]
    est = RandomForestRegressor(
        featuresCol=FEATURES_COL, labelCol="_label", predictionCol="_raw_prediction",
        maxDepth=depth, minInstancesPerNode=leaf, featureSubsetStrategy="onethird",
        bootstrap=False, maxBins=32, seed=SEED, checkpointInterval=10,
        maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True,
    )
    return _parts(est, trees)


def gradient_boosting(setting: str = "default") -> list[GBTRegressor]:
    """Boosted trees with squared loss, shrinkage 0.05, depth-limited trees and 255 bins."""
    return [GBTRegressor(
        featuresCol=FEATURES_COL, labelCol="_label", predictionCol="_raw_prediction",
        maxIter=BOOSTING_SETTINGS[setting], stepSize=BOOSTING_RATE, maxDepth=BOOSTING_DEPTH,
        minInstancesPerNode=BOOSTING_MIN_LEAF, maxBins=BOOSTING_BINS, lossType="squared",
        seed=SEED, checkpointInterval=10,
    )]


def ridge_path_predictions(path: list[RidgeLogModel], df: DataFrame) -> DataFrame:
    """Adds `prediction_<i>` (floored rate) for every ridge of a path sharing one preprocessor, in one pass."""
    return with_linear_rates(df, path[0].preprocessor, {f"prediction_{i}": m.linear for i, m in enumerate(path)})


def predictions(model, holdout: DataFrame) -> DataFrame:
    """load_id, actual_rate and predicted_rate (floored at 1) of a model over holdout rows."""
    return model.predict(holdout).select(
        "load_id", F.col("posted_rate").alias("actual_rate"), floor_prediction("predicted_rate").alias("predicted_rate")
    )


# ---------------------------------------------------------------- bundle


@dataclass
class PriceModelBundle:
    """Everything scoring needs: cleaning statistics, feature order, fill and scale values, the ridge."""

    cleaning: CleaningStatistics
    ridge: RidgeLogModel
    training_rows: int = 0
    training_start: str | None = None
    training_end: str | None = None

    @property
    def features(self) -> list[str]:
        return self.ridge.preprocessor.features

    def score(self, df: DataFrame) -> DataFrame:
        """Cleans, featurises, checks the feature list, predicts. Keeps the input columns."""
        return self.ridge.predict(featurise(df, self.cleaning))

    def save(self, path: str) -> None:
        spark = self.cleaning.daily.sparkSession
        self.cleaning.save(f"{path}/cleaning")
        meta = {
            "preprocessor": self.ridge.preprocessor.to_json(),
            "linear": asdict(self.ridge.linear),
            "alpha": self.ridge.alpha,
            "training_rows": self.training_rows,
            "training_start": self.training_start,
            "training_end": self.training_end,
        }
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{path}/metadata"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModelBundle":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        pre = FeaturePreprocessor.from_json(meta["preprocessor"])
        ridge = RidgeLogModel(pre, LinearFit(**meta["linear"]), meta["alpha"])
        return cls(
            CleaningStatistics.load(spark, f"{path}/cleaning"),
            ridge,
            meta["training_rows"],
            meta["training_start"],
            meta["training_end"],
        )


def fit_price_model(train_rows: DataFrame, alpha: float = FINAL_ALPHA) -> PriceModelBundle:
    """Fits cleaning, fill, scaling and the log-target ridge on coerced training rows."""
    stats = fit_cleaning(train_rows)
    table = featurise(train_rows, stats)
    ridge = fit_ridge(table, model_feature_columns(table), alpha)
    return PriceModelBundle(stats, ridge, stats.rows, stats.first_date, stats.last_date)

