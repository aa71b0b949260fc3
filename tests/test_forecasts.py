"""Tests for out-of-sample forecasts, checked against pandas and NumPy reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, log

from ledgerloom.models.forecasts import CUTOFF, LOG_FEATURES
from ledgerloom.models.least_squares import with_fitted_values
from ledgerloom.operators.series import add_external_features
from ledgerloom.plans.frames import create_literal_df
from ledgerloom.queries import forecasts
from ledgerloom.queries.activity import EXTERNAL_FEATURES_SQL
from tests.comparison import assert_same_rows, connect, predict_least_squares, mse

LEDGER_FEATURES = list(LOG_FEATURES)
EXTENDED_FEATURES = [*LEDGER_FEATURES, "market_volume_usd", "gbp_per_usd"]
CUTOFF_TIMESTAMP = pd.Timestamp(CUTOFF)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_labelled_days(data_dir, lead_days, positive_cols=()):
    """Load daily features with ``label`` set to the price on ``label_date``, ``lead_days`` later."""
    conditions = " AND ".join(
        ["label IS NOT NULL", *(f"{name} > 0" for name in positive_cols)]
    )
    with connect(data_dir) as connection:
        return connection.sql(
            f"""SELECT days.*, price_date AS label_date, adj_close_usd AS label
            FROM ({EXTERNAL_FEATURES_SQL}) AS days JOIN prices ON price_date = date + {lead_days}
            WHERE {conditions} ORDER BY date"""
        ).df()


def fit_log_regression(train, days, features):
    log_inputs = (
        np.log(data.astype(float))
        for data in (train[features], train.label, days[features])
    )
    return predict_least_squares(*log_inputs)


def compute_log_model_errors(days, features):
    train = days[days.label_date <= CUTOFF_TIMESTAMP]
    test = days[days.label_date > CUTOFF_TIMESTAMP]
    errors = [
        (
            mse(np.log(split.label), fit_log_regression(train, split, features))
            if len(train) >= 10 and len(split)
            else None
        )
        for split in (train, test)
    ]
    return len(train), len(test), *errors


def test_error_by_lead(spark, data_dir):
    expected = [
        (
            lead,
            *compute_log_model_errors(
                load_labelled_days(data_dir, lead, [*LEDGER_FEATURES, "label"]),
                LEDGER_FEATURES,
            ),
        )
        for lead in (1, 7, 30, 90)
    ]
    assert_same_rows(forecasts.forecast_error_by_lead(spark, data_dir), expected)


def test_external_feature_gain(spark, data_dir):
    days = load_labelled_days(data_dir, 1, [*EXTENDED_FEATURES, "label"])
    expected = [
        ("ledger", *compute_log_model_errors(days, LEDGER_FEATURES)),
        ("extended", *compute_log_model_errors(days, EXTENDED_FEATURES)),
    ]
    assert_same_rows(forecasts.external_feature_gain(spark, data_dir), expected)


def test_walk_forward_uses_only_earlier_months(spark, data_dir):
    days = load_labelled_days(data_dir, 1, [*LEDGER_FEATURES, "label"])
    expected = []
    for month, rows in days.groupby(days.label_date.dt.to_period("M")):
        train = days[days.label_date < month.start_time]
        if month.start_time > CUTOFF_TIMESTAMP and len(train) >= 10:
            predictions = np.exp(fit_log_regression(train, rows, LEDGER_FEATURES))
            for row, prediction in zip(rows.itertuples(), predictions, strict=True):
                expected.append(
                    (row.label_date.date(), row.label, len(train), prediction)
                )
    assert expected
    assert_same_rows(forecasts.walk_forward_forecast(spark, data_dir), expected)


def assert_errors_within_bounds(result, labels, train_labels):
    """Assert that the linear MSE is finite and the random forest MSE is within bounds.

    The bounds follow from forest predictions staying within the range of the training labels.
    """
    low, high = train_labels.min(), train_labels.max()
    max_mse = np.maximum((labels - low) ** 2, (labels - high) ** 2).mean()
    assert np.isfinite(result.linear_mse)
    assert mse(labels, labels.clip(low, high)) <= result.forest_mse <= max_mse


def test_error_by_horizon(spark, data_dir):
    days = load_labelled_days(data_dir, 1)
    train = days[days.label_date <= CUTOFF_TIMESTAMP]
    test = days[days.label_date > CUTOFF_TIMESTAMP]
    buckets = test.groupby(
        ((test.label_date - CUTOFF_TIMESTAMP).dt.days - 1) // 30
    ).label
    results = sorted(forecasts.forecast_error_by_horizon(spark, data_dir).collect())
    for result, (bucket, labels) in zip(results, buckets, strict=True):
        naive_mse = mse(labels, train.label.iloc[-1])
        assert result[:4] == pytest.approx(
            (bucket, len(labels), labels.mean(), naive_mse)
        )
        assert_errors_within_bounds(result, labels, train.label)


def test_error_by_volatility(spark, data_dir):
    with connect(data_dir) as connection:
        market = connection.sql(forecasts.PRICE_VOLATILITY_SQL).order("date").df()
    market["previous"] = market.value_usd.shift()
    days = load_labelled_days(data_dir, 0, ["label"]).merge(market, on="date")
    test = days[(days.date > CUTOFF_TIMESTAMP) & days.volatility.notna()]
    quartiles = np.array_split(test.sort_values(["volatility", "date"]).index, 4)
    results = sorted(forecasts.error_by_volatility(spark, data_dir).collect())
    for result, index in zip(results, quartiles, strict=True):
        rows = days.loc[index]
        naive_mse = mse(rows.label, rows.previous)
        assert result[1:4] == pytest.approx(
            (len(rows), rows.volatility.mean(), naive_mse)
        )
        assert_errors_within_bounds(
            result, rows.label, days[days.date <= CUTOFF_TIMESTAMP].label
        )


def test_least_squares_handles_collinear_and_constant_features(spark):
    df = spark.range(20).withColumns({"fit": lit(1), "is_train": col("id") < 15})
    x = log(col("id") + 1)
    fitted_df = with_fitted_values(
        df, "fit", [x, 2 * x + 1, lit(0.1)], 3 * x - 7, min_rows=10
    )
    assert all(row.fitted == pytest.approx(row.observed) for row in fitted_df.collect())


def test_rejects_external_series_with_duplicate_dates(spark):
    days_df = create_literal_df(spark, [[date(2013, 1, 1)]], "date date")
    series_df = create_literal_df(
        spark, [(date(2012, 5, 5), 1.0)] * 2, "date date, gold double"
    )
    with pytest.raises(PySparkException, match="gold repeats the date 2012-05-05"):
        add_external_features(days_df, series_df).collect()
