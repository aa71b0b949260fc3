"""Holdout evaluation, coefficients and feature importances for the same-day price models.

Randomly held-out days lie between training days, so these metrics measure interpolation. For
out-of-time evaluation, see ``ledgerloom.models.forecasts``.
"""

from functools import partial
from statistics import fmean

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    lead,
    lit,
    row_number,
    struct,
    var_pop,
    when,
    xxhash64,
)

from ledgerloom.functions.metrics import mean_squared_error, r_squared
from ledgerloom.models import price
from ledgerloom.models.price import LABEL, PREDICTIONS, PriceModels
from ledgerloom.operators.series import series_window
from ledgerloom.plans.frames import run_concurrently, create_literal_df
from ledgerloom.plans.scratch import materialize, materialize_counted

# Hyperparameter grid of (penalty, L1 ratio) pairs for cross-validation.
PENALTY_GRID = (
    (0.0, 0.0),
    *((p, ratio) for p in (0.03, 0.3, 3.0) for ratio in (0.2, 0.8)),
)


def held_out_errors(scored_df: DataFrame) -> DataFrame:
    """Return one row of ``is_test`` metrics per model, with the training mean as a baseline."""
    is_test = col("is_test")
    masked_df = scored_df.select(
        when(is_test, col(LABEL)).alias("test_label"),
        when(~is_test, col(LABEL)).alias("train_label"),
        *PREDICTIONS.values(),
    )
    bias = avg("test_label") - avg("train_label")
    metrics = (
        struct(
            lit(model).alias("model"),
            count("train_label").alias("train_days"),
            count("test_label").alias("test_days"),
            (var_pop("test_label") + bias * bias).alias("baseline_mse"),
            mean_squared_error("test_label", prediction_col).alias("mse"),
            r_squared("test_label", prediction_col).alias("r2"),
        )
        for model, prediction_col in PREDICTIONS.items()
    )
    return masked_df.agg(array(*metrics).alias("errors")).select(inline("errors"))


def compare_models(examples: DataFrame) -> DataFrame:
    """Fit both models on the shared train/test split and return their ``held_out_errors``."""
    split_df = materialize(price.train_test_split(examples))
    models = PriceModels.fit(split_df.filter(~col("is_test")))
    return held_out_errors(price.score(models, split_df))


def linear_coefficients(examples: DataFrame) -> DataFrame:
    """Return the linear model's weights and intercept, or zeros if the training set is empty."""
    train, num_days = _materialize_training_days(examples)
    default_terms = [(term, 0.0, None) for term in price.FEATURE_NAMES.values()]
    default_terms.append(("intercept", 0.0, 1.0))
    terms = (
        price.get_linear_terms(price.fit_linear(train)) if num_days else default_terms
    )
    return create_literal_df(
        train.sparkSession, terms, "term string, weight double, train_mean double"
    )


def forest_feature_importance(examples: DataFrame) -> DataFrame:
    """Compute impurity-based and permutation feature importances, ranked by the former.

    ``importance`` is the feature's share of the forest's variance reduction during training.
    ``mse_increase`` is the increase in test MSE when the feature is permuted across days.
    """
    spark = examples.sparkSession
    split_df = materialize(price.train_test_split(examples))
    train = split_df.filter(~col("is_test"))
    test = split_df.filter("is_test")
    if train.isEmpty():
        schema = "rank int, feature string, importance double, mse_increase double"
        return create_literal_df(spark, [], schema)
    forest = price.fit_forest(train)
    importances = sorted(
        price.get_forest_importances(forest), key=lambda item: (-item[1], item[0])
    )
    ranked_rows = [(rank, *item) for rank, item in enumerate(importances, 1)]

    baseline_df = price.predict(forest, test).withColumnRenamed(
        PREDICTIONS["forest"], "intact"
    )
    mse_increase = mean_squared_error(
        LABEL, PREDICTIONS["forest"]
    ) - mean_squared_error(LABEL, "intact")
    permutation_importances = (
        price.predict(forest, _permute_each_feature(baseline_df))
        .groupBy("feature")
        .agg(mse_increase.alias("mse_increase"))
    )
    return (
        create_literal_df(
            spark, ranked_rows, "rank int, feature string, importance double"
        )
        .join(permutation_importances, "feature", "left")
        .select("rank", "feature", "importance", "mse_increase")
    )


def tune_linear_model(examples: DataFrame, num_folds: int = 3) -> DataFrame:
    """Cross-validate ``PENALTY_GRID``, assigning days to folds round-robin in date order.

    ``cv_mse`` is averaged over folds with non-empty training and validation sets, and is null if
    there are no such folds.
    """
    row_index = row_number().over(series_window("date")) - 1
    folds_df, num_days = materialize_counted(
        examples.withColumn("fold", row_index % num_folds)
    )
    errors = _cross_validate(folds_df, num_days)
    results = list(zip(errors, PENALTY_GRID, strict=True))
    _, best_params = min(results)
    return create_literal_df(
        examples.sparkSession,
        [
            (*params, num_days, error, params == best_params)
            for error, params in results
        ],
        "penalty double, l1_share double, days bigint, cv_mse double, is_best boolean",
    )


def _materialize_training_days(examples: DataFrame) -> tuple[DataFrame, int]:
    return materialize_counted(examples.filter(~price.is_test_day()))


def _permute_each_feature(df: DataFrame) -> DataFrame:
    """Return one row per day and forest ``feature``, with that feature permuted across days."""
    window = series_window(xxhash64("date"), "date")
    values = struct(*price.FOREST_FEATURES)
    short_names = {
        column: price.FEATURE_NAMES[column] for column in price.FOREST_FEATURES
    }
    permuted_cols = {
        column: when(col("feature") == name, col("other")[column]).otherwise(
            col(column)
        )
        for column, name in short_names.items()
    }
    return (
        df.withColumn(
            "other", coalesce(lead(values).over(window), first(values).over(window))
        )
        .withColumn("feature", explode(lit(list(short_names.values()))))
        .withColumns(permuted_cols)
    )


def _cross_validate(folds_df: DataFrame, num_days: int) -> list[float | None]:
    """Return the mean validation MSE for each parameter pair in ``PENALTY_GRID``."""
    *preprocessing_stages, regression = price.linear_pipeline(
        max_iterations=100
    ).getStages()

    def prepare_fold(fold: int) -> tuple[DataFrame, DataFrame]:
        train = folds_df.filter(col("fold") != fold)
        test = folds_df.filter(col("fold") == fold)
        preprocessor = Pipeline(stages=preprocessing_stages).fit(train)
        return preprocessor.transform(train), preprocessor.transform(test)

    def evaluate(penalty: float, l1_share: float) -> float | None:
        param_map = {regression.regParam: penalty, regression.elasticNetParam: l1_share}
        scored_folds = (
            regression.fit(train, param_map).transform(test) for train, test in splits
        )
        mse = mean_squared_error(LABEL, PREDICTIONS["linear"])
        return (
            fmean(test.agg(mse).first()[0] for test in scored_folds) if splits else None
        )

    fold_sizes = sorted(folds_df.groupBy("fold").count().collect())
    splits = [prepare_fold(fold) for fold, size in fold_sizes if size < num_days]
    return run_concurrently(
        folds_df.sparkSession, *(partial(evaluate, *p) for p in PENALTY_GRID)
    )
