"""Linear regression and random forest models that predict the USD price from daily features.

*Examples* are rows of ``operators.activity.daily_features`` with the label ``value_usd``. Training
scans them repeatedly, so pass a materialized table rather than a lazy query over the ledger.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring

from ledgerloom.plans.frames import run_concurrently

LABEL = "value_usd"
PREDICTIONS = {"linear": "linear_prediction", "forest": "forest_prediction"}
DEFAULT_SEED = 42

# Maps each daily feature column to the short name used in reports.
FEATURE_NAMES = {
    "number_transactions": "transactions",
    "volume_transacted_btc": "volume",
    "blocks_average_difficulty_per_day": "average_difficulty",
    "combined_block_difficulty_per_day": "combined_difficulty",
    "number_blocks": "blocks",
}
LINEAR_FEATURES = tuple(FEATURE_NAMES)
FOREST_FEATURES = tuple(
    name for name in FEATURE_NAMES if name != "combined_block_difficulty_per_day"
)

# Random forests sample per partition, so fixed partitioning keeps them reproducible on any cluster.
_TRAINING_PARTITIONS = 4


def is_test_day(seed: int | None = None, train_percent: int = 80) -> Column:
    """Return whether ``date`` is in the test set, using MD5 to be independent of partitioning."""
    hash_key = concat_ws(":", lit(seed).cast("string"), col("date").cast("string"))
    hash_value = conv(substring(md5(hash_key), 1, 8), 16, 10).cast("bigint")
    return hash_value % 100 >= train_percent


def train_test_split(
    examples: DataFrame, seed: int | None = None, train_percent: int = 80
) -> DataFrame:
    """Add the ``is_test`` flag that defines the train/test split shared by all models."""
    return examples.withColumn("is_test", is_test_day(seed, train_percent))


def build_feature_assembler(
    features: Sequence[str] = LINEAR_FEATURES,
) -> VectorAssembler:
    """Build the stage that assembles the given columns into the ``features`` vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def linear_pipeline(
    features: Sequence[str] = LINEAR_FEATURES,
    penalty: float = 0.3,
    l1_share: float = 0.8,
    max_iterations: int = 10,
) -> Pipeline:
    """Build an elastic-net regression pipeline with an intercept and standardised features."""
    # Centring makes a constant feature exactly zero, so its coefficient is zero.
    scaler = StandardScaler(
        inputCol="features", outputCol="standardised", withMean=True
    )
    regression = LinearRegression(
        featuresCol="standardised",
        labelCol=LABEL,
        predictionCol=PREDICTIONS["linear"],
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
    )
    return Pipeline(stages=[build_feature_assembler(features), scaler, regression])


def forest_pipeline(
    features: Sequence[str] = FOREST_FEATURES,
    trees: int = 100,
    depth: int = 4,
    bins: int = 32,
    seed: int = DEFAULT_SEED,
) -> Pipeline:
    """Build a random forest regression pipeline using variance impurity.

    The model cannot extrapolate beyond the range of prices in the training data.
    """
    forest = RandomForestRegressor(
        labelCol=LABEL,
        predictionCol=PREDICTIONS["forest"],
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        seed=seed,
    )
    return Pipeline(stages=[build_feature_assembler(features), forest])


def fit_linear(train: DataFrame, **settings) -> PipelineModel:
    """Fit ``linear_pipeline``."""
    return linear_pipeline(**settings).fit(train)


def fit_forest(train: DataFrame, **settings) -> PipelineModel:
    """Fit ``forest_pipeline``. The result is deterministic for a given training set and seed."""
    partitioned_df = train.repartition(
        _TRAINING_PARTITIONS, "date"
    ).sortWithinPartitions("date", LABEL)
    pipeline = forest_pipeline(**settings)
    model = pipeline.fit(partitioned_df)
    trees = model.stages[-1]._java_obj.trees()
    if all(tree.rootNode().impurityStats().count() for tree in trees):
        return model
    # On a tiny training set, a tree can get an empty bootstrap sample and predict a price of zero.
    # Refit without bootstrapping in that case.
    return pipeline.fit(partitioned_df, {pipeline.getStages()[-1].bootstrap: False})


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's prediction column to ``df``."""
    return model.transform(df).select(*df.columns, model.stages[-1].getPredictionCol())


def get_linear_terms(model: PipelineModel) -> list[tuple[str, float, float]]:
    """Return unscaled ``(term, weight, training mean)`` for each feature and the intercept."""
    assembler, scaler, regression = model.stages
    means = scaler.mean.toArray()
    stds = scaler.std.toArray()
    weights = regression.coefficients.toArray() / np.where(stds > 0, stds, 1.0)
    intercept = float(regression.intercept - weights @ means)
    terms = zip(
        _get_short_feature_names(assembler),
        weights.tolist(),
        means.tolist(),
        strict=True,
    )
    return [*terms, ("intercept", intercept, 1.0)]


def get_forest_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return each feature's importance as its share of the forest's variance reduction."""
    assembler, forest = model.stages
    importances = forest.featureImportances.toArray().tolist()
    return list(zip(_get_short_feature_names(assembler), importances, strict=True))


def resolve_model_features(
    extra_features: Sequence[str] = (),
    linear: Mapping | None = None,
    forest: Mapping | None = None,
) -> dict[str, list[str]]:
    """Return each model's configured features, or else its defaults plus ``extra_features``."""
    model_configs = (
        ("linear", linear, LINEAR_FEATURES),
        ("forest", forest, FOREST_FEATURES),
    )
    return {
        name: list(
            dict.fromkeys(
                (settings or {}).get("features") or [*defaults, *extra_features]
            )
        )
        for name, settings, defaults in model_configs
    }


@dataclass(frozen=True)
class PriceModels:
    """The fitted linear and random forest models, each with its own feature list."""

    linear: PipelineModel
    forest: PipelineModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        seed: int = DEFAULT_SEED,
        extra_features: Sequence[str] = (),
        linear: Mapping | None = None,
        forest: Mapping | None = None,
    ) -> "PriceModels | None":
        """Fit both models concurrently. Return None if the training set is empty.

        ``linear`` and ``forest`` hold arguments for ``linear_pipeline`` and ``forest_pipeline``.
        A model without explicit ``features`` uses its defaults plus ``extra_features``.
        """
        if train.isEmpty():
            return None
        features = resolve_model_features(extra_features, linear, forest)
        linear = {**(linear or {}), "features": features["linear"]}
        forest = {"seed": seed, **(forest or {}), "features": features["forest"]}
        tasks = (
            partial(fit_linear, train, **linear),
            partial(fit_forest, train, **forest),
        )
        return cls(*run_concurrently(train.sparkSession, *tasks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModels":
        """Load models written by ``save``."""
        tasks = (partial(PipelineModel.load, f"{path}/{name}") for name in PREDICTIONS)
        return cls(*run_concurrently(spark, *tasks))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both models under ``path``, which must not already contain saved models."""
        tasks = (
            partial(getattr(self, name).save, f"{path}/{name}") for name in PREDICTIONS
        )
        run_concurrently(spark, *tasks)


def score(models: PriceModels | None, df: DataFrame) -> DataFrame:
    """Add both prediction columns to ``df``. They are null if ``models`` is None."""
    if models is None:
        return df.withColumns(
            {name: lit(None).cast("double") for name in PREDICTIONS.values()}
        )
    return predict(models.forest, predict(models.linear, df))


def _get_short_feature_names(assembler: VectorAssembler) -> list[str]:
    return [FEATURE_NAMES.get(name, name) for name in assembler.getInputCols()]
