"""Out-of-time backtests: train on historical data and evaluate on later dates.

Examples are split by their *label* date, so future prices cannot leak into training.
``features`` is the output of ``operators.activity.daily_features``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    log,
    max_by,
    month,
    ntile,
    sequence,
    when,
    year,
)

from ledgerloom.functions.metrics import mean_squared_error, squared_error
from ledgerloom.models.least_squares import with_fitted_values
from ledgerloom.models.price import LABEL, PREDICTIONS, PriceModels, score
from ledgerloom.operators.market import attach_later_prices, price_volatility
from ledgerloom.operators.series import add_external_features, series_window
from ledgerloom.plans.frames import create_literal_df, union_by_name
from ledgerloom.plans.scratch import materialize

# Default training cutoff: the last date whose price a backtest may train on.
CUTOFF = date(2013, 9, 30)

# Input features and minimum training set size for the log-linear forecasts.
LOG_FEATURES = (
    "number_transactions",
    "volume_transacted_btc",
    "blocks_average_difficulty_per_day",
)
MIN_TRAINING_DAYS = 10


def forecast_error_by_horizon(
    features: DataFrame,
    prices: DataFrame,
    cutoff: date = CUTOFF,
    lead_days: int = 1,
    bucket_days: int = 30,
) -> DataFrame:
    """Compute both models' MSE per period after the cutoff, with a last-known-price baseline."""
    examples = materialize(attach_later_prices(features, prices, [lead_days]))
    days_after = datediff("label_date", lit(cutoff))
    train = examples.filter(days_after <= 0)
    last_known_price = train.agg(max_by(LABEL, "label_date")).scalar()
    return (
        _fit_and_forecast(train, examples.filter(days_after > 0))
        .withColumn("naive_prediction", last_known_price)
        .groupBy(floor((days_after - 1) / bucket_days).cast("int").alias("bucket"))
        .agg(
            count("*").alias("days"),
            avg(LABEL).alias("mean_price_usd"),
            *_mse_columns(),
        )
    )


def error_by_volatility(
    features: DataFrame,
    prices: DataFrame,
    cutoff: date = CUTOFF,
    window_days: int = 30,
    buckets: int = 4,
) -> DataFrame:
    """Compute the same-day models' MSE after the cutoff by volatility quantile (1 is lowest)."""
    market_df = price_volatility(prices, window_days).withColumn(
        "naive_prediction", lag(LABEL).over(series_window("date"))
    )
    examples = materialize(features.join(market_df, "date"))
    is_test = col("date") > cutoff
    return (
        _fit_and_forecast(
            examples.filter(~is_test),
            examples.filter(is_test & isnotnull("volatility")),
        )
        .withColumn(
            "quartile", ntile(buckets).over(series_window("volatility", "date"))
        )
        .groupBy("quartile")
        .agg(
            count("*").alias("days"),
            avg("volatility").alias("mean_volatility"),
            *_mse_columns(),
        )
    )


def forecast_error_by_lead(
    features: DataFrame,
    prices: DataFrame,
    leads: Sequence[int] = (1, 7, 30, 90),
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute the log-linear forecast error for each lead time, in days."""
    examples = _build_log_examples(features, prices, leads, LOG_FEATURES)
    fitted_df = _fit_log_model(
        examples, "lead_days", col("label_date") <= cutoff, _log_columns(LOG_FEATURES)
    )
    groups_df = create_literal_df(
        features.sparkSession, [[lead] for lead in leads], "lead_days int"
    )
    return _compute_log_errors(groups_df, fitted_df)


def external_feature_gain(
    features: DataFrame,
    prices: DataFrame,
    sources: Sequence[DataFrame],
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compare next-day error without (``ledger``) and with (``extended``) external daily features.

    Both models use the same training and test days.
    """
    external_cols = [
        name for source in sources for name in source.columns if name != "date"
    ]
    extended_df = add_external_features(features, *sources)
    feature_sets = ["ledger", "extended"]
    examples = _build_log_examples(
        extended_df, prices, [1], [*LOG_FEATURES, *external_cols]
    ).withColumn("feature_set", explode(lit(feature_sets)))
    # Constant features get zero weight, so masking with 0 excludes them from the ledger-only model.
    masked_cols = [
        when(col("feature_set") == "extended", x).otherwise(0)
        for x in _log_columns(external_cols)
    ]
    feature_cols = [*_log_columns(LOG_FEATURES), *masked_cols]
    fitted_df = _fit_log_model(
        examples, "feature_set", col("label_date") <= cutoff, feature_cols
    )
    groups_df = create_literal_df(
        features.sparkSession, [[name] for name in feature_sets], "feature_set string"
    )
    return _compute_log_errors(groups_df, fitted_df)


def compute_walk_forward_forecast(
    features: DataFrame, prices: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast next-day prices after the cutoff month, refitting monthly on all earlier labels."""
    label_date = col("label_date")
    months_after = (
        12 * (year(label_date) - cutoff.year) + month(label_date) - cutoff.month
    )
    last_month = F.max(months_after).over(series_window(label_date.desc()))
    # Expanding window: each example is test data for its own month and training data afterwards.
    examples = (
        _build_log_examples(features, prices, [1], LOG_FEATURES)
        .withColumn("last_month", last_month)
        .filter(col("last_month") >= 1)
        .withColumn(
            "fit", explode(sequence(greatest(months_after, lit(1)), "last_month"))
        )
    )
    fitted_df = _fit_log_model(
        examples, "fit", months_after < col("fit"), _log_columns(LOG_FEATURES)
    )
    return fitted_df.filter(~col("is_train") & isnotnull("fitted")).select(
        label_date.alias("date"),
        LABEL,
        col("train_rows").alias("train_days"),
        exp("fitted").alias("prediction"),
    )


def _fit_and_forecast(train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit both models and score ``test``. Return no rows if ``train`` is empty."""
    models = PriceModels.fit(train)
    return score(models, test if models else test.limit(0))


def _mse_columns() -> list[Column]:
    forecasts = {"naive": "naive_prediction", **PREDICTIONS}
    return [
        mean_squared_error(LABEL, column).alias(f"{name}_mse")
        for name, column in forecasts.items()
    ]


def _log_columns(columns: Sequence[str]) -> list[Column]:
    return [log(name) for name in columns]


def _build_log_examples(
    features: DataFrame,
    prices: DataFrame,
    leads: Sequence[int],
    feature_cols: Sequence[str],
) -> DataFrame:
    """Build examples whose features and label are all positive, as the log transform requires."""
    examples = attach_later_prices(
        features.select("date", *feature_cols), prices, leads
    )
    for name in (*feature_cols, LABEL):
        examples = examples.filter(col(name) > 0)
    return examples


def _fit_log_model(
    examples: DataFrame,
    group_col: str,
    is_train: Column,
    feature_cols: Sequence[Column],
) -> DataFrame:
    split_df = examples.withColumn("is_train", is_train)
    return with_fitted_values(
        split_df, group_col, feature_cols, log(LABEL), MIN_TRAINING_DAYS
    )


def _compute_log_errors(groups_df: DataFrame, fitted_df: DataFrame) -> DataFrame:
    """Compute log-scale train and test MSE for each requested group, even if it has no examples."""
    error = squared_error("observed", "fitted")
    is_train = col("is_train")
    return (
        union_by_name(groups_df, fitted_df)
        .groupBy(*groups_df.columns)
        .agg(
            count_if(is_train).alias("train_days"),
            count_if(~is_train).alias("test_days"),
            avg(when(is_train, error)).alias("train_log_mse"),
            avg(when(~is_train, error)).alias("test_log_mse"),
        )
    )
