"""Queries that evaluate price forecasts across horizons and market conditions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import forecasts
from ledgerloom.models.forecasts import CUTOFF
from ledgerloom.operators import market
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import build_ledger_features
from ledgerloom.sources.tables import Tables


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and their trailing 30-day volatility."""
    return market.price_volatility(Tables(spark, data_dir).prices)


PRICE_VOLATILITY_SQL = f"""
WITH {sql.QUOTES_CTE},
returns AS (
  SELECT *, ln(value_usd / lag(value_usd) OVER (ORDER BY date)) AS log_return
  FROM quotes WHERE value_usd > 0)
SELECT *, count(log_return) OVER w AS return_count, stddev_samp(log_return) OVER w AS volatility
FROM returns WINDOW w AS (ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly errors of naive price forecasts as a baseline for trained models."""
    return market.baseline_forecast_errors(Tables(spark, data_dir).prices)


BASELINE_FORECAST_ERRORS_SQL = f"""
WITH {sql.QUOTES_CTE},
scored AS (
  SELECT *, unnest(['previous_day', 'week_mean', 'month_mean']) AS model, unnest([1, 7, 30]) AS span
  FROM quotes WHERE date - 1 IN (SELECT date FROM quotes)),
errors AS (
  SELECT *, value_usd - (
    SELECT avg(value_usd) FROM quotes WHERE date BETWEEN scored.date - span AND scored.date - 1
  ) AS error
  FROM scored)
SELECT model, year(date)::INT AS year, count(*) AS days, avg(error * error) AS mse,
       1 - mse / nullif(var_pop(value_usd), 0) AS r2
FROM errors GROUP BY 1, 2
"""


def forecast_error_by_horizon(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    lead_days: int = 1,
    bucket_days: int = 30,
) -> DataFrame:
    """Compute both models' forecast error, bucketed by time since the training cutoff."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_error_by_horizon(
        build_ledger_features(tables), tables.prices, cutoff, lead_days, bucket_days
    )


def error_by_volatility(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, buckets: int = 4
) -> DataFrame:
    """Compute the price models' error by volatility bucket."""
    tables = Tables(spark, data_dir)
    features = build_ledger_features(tables)
    return forecasts.error_by_volatility(
        features, tables.prices, cutoff, buckets=buckets
    )


def forecast_error_by_lead(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute price forecast error at lead times of 1, 7, 30 and 90 days."""
    tables = Tables(spark, data_dir)
    return forecasts.forecast_error_by_lead(
        build_ledger_features(tables), tables.prices, cutoff=cutoff
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a next-day forecast, refitting monthly on an expanding window."""
    tables = Tables(spark, data_dir)
    return forecasts.compute_walk_forward_forecast(
        build_ledger_features(tables), tables.prices
    )


def external_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether trading volume and exchange rate features improve the next-day forecast."""
    tables = Tables(spark, data_dir)
    sources = [tables.prices.select("date", "market_volume_usd"), tables.fx_rates]
    return forecasts.external_feature_gain(
        build_ledger_features(tables), tables.prices, sources
    )
