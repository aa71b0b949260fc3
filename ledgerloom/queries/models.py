"""Queries that train and evaluate same-day price models on the loaded ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import modelling
from ledgerloom.models import evaluation, price
from ledgerloom.models.forecasts import CUTOFF
from ledgerloom.operators import market
from ledgerloom.plans.scratch import materialize, scratch_path
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import build_ledger_features
from ledgerloom.sources.tables import Tables


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the daily features with the same-day price and flag the test set rows."""
    return price.train_test_split(_build_examples(spark, data_dir))


TRAIN_TEST_SPLIT_SQL = f"""
WITH {sql.daily_features_cte()}, {sql.QUOTES_CTE}
SELECT *, ('0x' || md5(date::VARCHAR)[:8])::BIGINT % 100 >= 80 AS is_test
FROM features JOIN quotes USING (date)
"""


def feature_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each daily feature with same-day and future prices."""
    tables = Tables(spark, data_dir)
    features = build_ledger_features(tables)
    return market.feature_price_correlations(
        features, tables.prices, price.FEATURE_NAMES
    )


FEATURE_PRICE_CORRELATIONS_SQL = f"""
WITH {sql.daily_features_cte()}, {sql.QUOTES_CTE},
wanted AS (
  SELECT feature, unnest([0, 1, 7, 30]) AS lead_days
  FROM (VALUES ('transactions'), ('volume'), ('average_difficulty'), ('blocks'),
               ('combined_difficulty')) AS names (feature)),
named (date, transactions, volume, average_difficulty, blocks, combined_difficulty) AS (
  FROM features),
pairs AS (
  SELECT feature, lead_days, value, value_usd
  FROM (UNPIVOT named ON * EXCLUDE (date) INTO NAME feature VALUE value) AS days
  JOIN wanted USING (feature) JOIN quotes ON quotes.date = days.date + lead_days)
SELECT feature, lead_days, count(value) AS days,
       if(min(value) < max(value) AND min(value_usd) < max(value_usd), corr(value, value_usd), NULL)
         AS correlation
FROM wanted LEFT JOIN pairs USING (feature, lead_days) GROUP BY ALL
"""


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and intercept of the linear price model."""
    return evaluation.linear_coefficients(_build_examples(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the random forest price model."""
    return evaluation.forest_feature_importance(_build_examples(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the linear and random forest models on the same test set."""
    return evaluation.compare_models(_build_examples(spark, data_dir))


def tune_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's cross-validation error for each regularization setting."""
    return evaluation.tune_linear_model(_build_examples(spark, data_dir))


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the models, then score the days after September 2013."""
    tables = Tables(spark, data_dir)
    features = materialize(build_ledger_features(tables))
    model_path = scratch_path(spark, "models")
    output_path = scratch_path(spark, "predictions")
    trained = modelling.train_models(features, tables.prices, model_path, CUTOFF)
    loaded_models = price.PriceModels.load(spark, model_path) if trained else None
    return modelling.score_after_cutoff(
        loaded_models, features, tables.prices, output_path, CUTOFF
    )


def train_from_model_table(
    spark: SparkSession, data_dir: str, seed: int = price.DEFAULT_SEED
) -> DataFrame:
    """Train and score both models on a saved table extended with market volume and FX rate."""
    tables = Tables(spark, data_dir)
    table_path = scratch_path(spark, "model-table")
    output_path = scratch_path(spark, "predictions")
    sources = {"market_volume_usd": tables.prices, "gbp_per_usd": tables.fx_rates}
    series = [source.select("date", name) for name, source in sources.items()]
    modelling.save_extended_model_table(
        build_ledger_features(tables), tables.prices, series, table_path
    )
    report = modelling.evaluate_model_table(
        spark, table_path, output_path, seed, extra_features=[*sources]
    )
    return report.predictions


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return market.attach_prices(build_ledger_features(tables), tables.prices)
