"""Price series analysis and joins between prices and daily features."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lag,
    lit,
    log,
    max_by,
    sequence,
    stddev_samp,
    year,
)

from ledgerloom.functions.metrics import correlation, mean_squared_error, r_squared
from ledgerloom.operators.series import trailing_days_window, series_window
from ledgerloom.plans.frames import create_literal_df


def attach_prices(features: DataFrame, prices: DataFrame) -> DataFrame:
    """Label each day with ``value_usd``. Unpriced days are dropped; duplicate quotes fan out."""
    return features.join(_get_non_null_prices(prices), "date")


def attach_later_prices(
    features: DataFrame, prices: DataFrame, lead_days: Sequence[int]
) -> DataFrame:
    """Label each day with the ``value_usd`` of ``label_date``, exactly ``lead_days`` later."""
    features_by_lead = features.withColumn(
        "lead_days", explode(lit(list(lead_days)))
    ).withColumn("label_date", date_add("date", "lead_days"))
    return features_by_lead.join(
        _get_non_null_prices(prices).withColumnRenamed("date", "label_date"),
        "label_date",
    )


def price_volatility(prices: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute log returns of consecutive positive prices and their rolling standard deviation."""
    quotes = (
        _get_non_null_prices(prices)
        .filter(col("value_usd") > 0)
        .withColumn("year", year("date"))
    )
    yearly_closes = quotes.groupBy("year").agg(
        max_by("value_usd", "date").alias("close")
    )
    previous_closes = yearly_closes.select(
        "year", lag("close").over(series_window("year")).alias("carried")
    )
    year_window = Window.partitionBy("year").orderBy("date")
    previous_price = coalesce(lag("value_usd").over(year_window), "carried")
    returns = quotes.join(previous_closes, "year").select(
        "date", "value_usd", log(col("value_usd") / previous_price).alias("log_return")
    )
    trailing_window = _yearly_trailing_window(window_days - 1)
    metrics = {
        "return_count": count("log_return").over(trailing_window),
        "volatility": stddev_samp("log_return").over(trailing_window),
    }
    return _with_yearly_window_columns(returns, window_days - 1, metrics)


def baseline_forecast_errors(prices: DataFrame) -> DataFrame:
    """Compute yearly error metrics for previous-day and moving-average price forecasts."""
    lookback_days = {"previous_day": 1, "week_mean": 7, "month_mean": 30}
    moving_averages = {
        model: avg("value_usd").over(_yearly_trailing_window(days, 1))
        for model, days in lookback_days.items()
    }
    forecasts = _with_yearly_window_columns(
        _get_non_null_prices(prices), max(lookback_days.values()), moving_averages
    )
    return (
        forecasts.filter(col("previous_day").isNotNull())
        .unpivot(["date", "value_usd"], list(lookback_days), "model", "prediction")
        .groupBy("model", year("date").alias("year"))
        .agg(
            count("*").alias("days"),
            mean_squared_error("value_usd", "prediction").alias("mse"),
            r_squared("value_usd", "prediction").alias("r2"),
        )
    )


def feature_price_correlations(
    features: DataFrame,
    prices: DataFrame,
    feature_names: Mapping[str, str],
    lead_days: Sequence[int] = (0, 1, 7, 30),
) -> DataFrame:
    """Compute the Pearson correlation of each feature with the price ``lead_days`` later.

    ``feature_names`` maps the feature columns to their names in the result.
    """
    correlations = (
        attach_later_prices(
            features.withColumnsRenamed(dict(feature_names)), prices, lead_days
        )
        .unpivot(
            ["lead_days", "value_usd"], list(feature_names.values()), "feature", "value"
        )
        .groupBy("feature", "lead_days")
        .agg(
            count("*").alias("days"),
            correlation("value", "value_usd").alias("correlation"),
        )
    )
    feature_lead_pairs = create_literal_df(
        features.sparkSession,
        product(feature_names.values(), lead_days),
        "feature string, lead_days int",
    )
    return feature_lead_pairs.join(
        correlations, ["feature", "lead_days"], "left"
    ).fillna(0, ["days"])


def _yearly_trailing_window(max_days_back: int, min_days_back: int = 0) -> WindowSpec:
    return trailing_days_window(max_days_back, min_days_back).partitionBy("_year")


def _with_yearly_window_columns(
    series: DataFrame, overlap_days: int, columns: dict[str, Column]
) -> DataFrame:
    """Add columns computed over ``_yearly_trailing_window``.

    Each year's partition includes the preceding ``overlap_days`` so windows can span years.
    """
    years = sequence(year("date"), year(date_add("date", overlap_days)))
    extended = series.withColumn("_year", explode(years)).withColumns(columns)
    return extended.filter(col("_year") == year("date")).drop("_year")


def _get_non_null_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(col("value_usd").isNotNull()).select("date", "value_usd")
