"""Build labelled tables, models and predictions from saved daily features and a price file."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from ledgerloom.models import price
from ledgerloom.models.evaluation import held_out_errors
from ledgerloom.models.price import LABEL, PREDICTIONS, PriceModels
from ledgerloom.operators.activity import DAILY_FEATURE_SCHEMA
from ledgerloom.operators.market import attach_prices
from ledgerloom.operators.series import add_external_features
from ledgerloom.plans.files import validate_output_path
from ledgerloom.plans.frames import run_concurrently
from ledgerloom.plans.scratch import materialize
from ledgerloom.sources.csv_files import read_csv, write_csv
from ledgerloom.sources.exports import ADJUSTED_CLOSE_INDEX, price_layout, read_export
from ledgerloom.sources.tuple_text import read_tuple_text, write_tuple_text

logger = logging.getLogger(__name__)

MODEL_TABLE_SCHEMA = f"{DAILY_FEATURE_SCHEMA}, {LABEL} double"


@dataclass(frozen=True)
class ModelReport:
    """Predictions for all examples, linear model weights, and test errors per model."""

    predictions: DataFrame
    linear_weights: dict[str, float]
    test_errors: list[dict]


def read_daily_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily features written by ``reports.save_daily_features``."""
    return read_tuple_text(spark, path, DAILY_FEATURE_SCHEMA)


def read_model_table(
    spark: SparkSession, path: str, features: Sequence[str] = ()
) -> DataFrame:
    """Read ``save_model_table`` output, or the date, price and given features from any CSV."""
    if not features:
        return read_csv(spark, path, MODEL_TABLE_SCHEMA)
    if {"date", LABEL} & set(features):
        raise ValueError(f"neither date nor {LABEL} can be a feature")
    numeric_fields = (f"`{name}` double" for name in dict.fromkeys([*features, LABEL]))
    return read_csv(spark, path, ", ".join(["date date", *numeric_fields]))


def save_model_table(
    spark: SparkSession,
    features: str,
    prices: str,
    output: str,
    price_index: int = ADJUSTED_CLOSE_INDEX,
    mode: str = "error",
) -> DataFrame:
    """Join daily features to same-day prices, save as CSV sorted by date, and reload the table."""
    validate_output_path(spark, output, mode)
    write_csv(
        _read_examples(spark, features, prices, price_index).orderBy("date"),
        output,
        mode,
    )
    return read_model_table(spark, output)


def save_extended_model_table(
    features: DataFrame,
    prices: DataFrame,
    external_series: Sequence[DataFrame],
    output: str,
    mode: str = "error",
) -> None:
    """Save a CSV of the days with a price, daily features and a value in every external series."""
    validate_output_path(features.sparkSession, output, mode)
    complete_df = (
        add_external_features(features, *external_series)
        .filter("is_complete")
        .drop("is_complete")
    )
    write_csv(attach_prices(complete_df, prices).orderBy("date"), output, mode)


def evaluate_price_models(
    spark: SparkSession,
    features: str,
    prices: str,
    output: str,
    seed: int = price.DEFAULT_SEED,
    price_index: int = ADJUSTED_CLOSE_INDEX,
    mode: str = "error",
    **settings: Mapping,
) -> ModelReport:
    """Run ``evaluate_examples`` on saved daily features joined to a price file."""
    examples = _read_examples(spark, features, prices, price_index)
    return evaluate_examples(examples, output, seed, mode, **settings)


def evaluate_model_table(
    spark: SparkSession,
    table: str,
    output: str,
    seed: int = price.DEFAULT_SEED,
    mode: str = "error",
    extra_features: Sequence[str] = (),
    **settings: Mapping,
) -> ModelReport:
    """Run ``evaluate_examples`` on a CSV, dropping rows with a missing date, price or feature.

    Only the features selected by ``price.resolve_model_features`` are read, by header name.
    """
    features = price.resolve_model_features(extra_features, **settings)
    examples = read_model_table(
        spark, table, features["linear"] + features["forest"]
    ).dropna()
    return evaluate_examples(examples, output, seed, mode, extra_features, **settings)


def evaluate_examples(
    examples: DataFrame,
    output: str,
    seed: int = price.DEFAULT_SEED,
    mode: str = "error",
    extra_features: Sequence[str] = (),
    **settings: Mapping,
) -> ModelReport:
    """Fit both models using an 80/20 train/test split by day, and save the test predictions.

    The earliest day is always in the training set. ``settings`` are passed to ``PriceModels.fit``.

    ``output/linear`` is a CSV of prediction, price, features and date. ``output/forest`` holds
    ``(price, prediction, date)`` as tuple text.
    """
    spark = examples.sparkSession
    for model_name in PREDICTIONS:
        validate_output_path(spark, f"{output}/{model_name}", mode)
    examples = materialize(examples)
    is_after_first_day = col("date") > examples.agg(F.min("date")).first()[0]
    split_df = examples.withColumn(
        "is_test", price.is_test_day(seed) & is_after_first_day
    )
    models = PriceModels.fit(
        split_df.filter(~col("is_test")), seed, extra_features, **settings
    )
    scored_df = price.score(models, split_df)

    test_df = scored_df.filter("is_test")
    linear_df = test_df.select(
        col(PREDICTIONS["linear"]).alias("prediction"),
        LABEL,
        array(
            *price.resolve_model_features(extra_features, **settings)["linear"]
        ).alias("features"),
        "date",
    )
    forest_df = test_df.select(LABEL, PREDICTIONS["forest"], "date")
    errors, *_ = run_concurrently(
        spark,
        held_out_errors(scored_df).collect,
        lambda: write_csv(linear_df, f"{output}/linear", mode),
        lambda: write_tuple_text(forest_df, f"{output}/forest", mode),
    )
    terms = price.get_linear_terms(models.linear) if models else []
    report = ModelReport(
        predictions=scored_df.select("date", LABEL, "is_test", *PREDICTIONS.values()),
        linear_weights={term: weight for term, weight, _ in terms},
        test_errors=[row.asDict() for row in errors],
    )
    logger.info(
        "linear weights: %s; test errors: %s", report.linear_weights, report.test_errors
    )
    return report


def train_models(
    features: DataFrame,
    prices: DataFrame,
    output: str,
    cutoff: date,
    seed: int = price.DEFAULT_SEED,
) -> PriceModels | None:
    """Fit and save both models on the labelled days on or before the cutoff, if there are any."""
    spark = features.sparkSession
    validate_output_path(spark, output, "error")
    train_df = materialize(
        attach_prices(features, prices).filter(col("date") <= cutoff)
    )
    models = PriceModels.fit(train_df, seed)
    if models:
        models.save(spark, output)
    return models


def score_after_cutoff(
    models: PriceModels | None,
    features: DataFrame,
    prices: DataFrame,
    output: str,
    cutoff: date,
    mode: str = "error",
) -> DataFrame:
    """Score days after the cutoff, labelled or not, then save and reload the predictions as CSV.

    The result is empty if ``models`` is None.
    """
    validate_output_path(features.sparkSession, output, mode)
    after_cutoff_df = features.filter(col("date") > cutoff).join(
        prices.select("date", LABEL), "date", "left"
    )
    scored_df = price.score(
        models, after_cutoff_df if models else after_cutoff_df.limit(0)
    )
    predictions = scored_df.select("date", LABEL, *PREDICTIONS.values())
    write_csv(predictions.orderBy("date"), output, mode)
    return read_csv(features.sparkSession, output, predictions.schema)


def _read_examples(
    spark: SparkSession, features: str, prices: str, price_index: int
) -> DataFrame:
    quotes = read_export(spark, prices, price_layout(price_index))
    return attach_prices(read_daily_features(spark, features), quotes)
