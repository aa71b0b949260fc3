"""Tests that constant columns are detected when merging moments from any number of partitions."""

import random

import pytest
from pyspark.sql.functions import col, lit, log1p

from ledgerloom.functions.metrics import correlation, r_squared
from ledgerloom.models.least_squares import with_fitted_values
from ledgerloom.plans.frames import create_literal_df
from tests.comparison import predict_least_squares


@pytest.fixture(params=[1, 2, 3, 8])
def days(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [(n, 2954.0, 112.67, rng.random(), rng.random()) for n in range(260)]
    schema = "n int, difficulty double, price double, x double, y double"
    return create_literal_df(session, rows, schema).repartition(request.param, "n")


def test_correlation_and_r_squared_are_null(days):
    metrics = (
        correlation("x", "price"),
        correlation("price", "x"),
        r_squared("price", "x"),
    )
    assert days.agg(*metrics).first() == (None, None, None)


def test_constant_feature_has_zero_weight(days):
    is_test = col("n") >= 213
    examples_df = days.withColumns({"fit": lit(0), "is_train": ~is_test})
    features = [log1p(col("difficulty") + is_test.cast("int")), col("price"), col("x")]
    fitted = with_fitted_values(
        examples_df, "fit", features, col("y"), min_rows=5
    ).toPandas()
    train = fitted[fitted.is_train]
    expected = predict_least_squares(train[["x"]], train.y, fitted[["x"]])
    assert fitted.fitted.to_numpy() == pytest.approx(expected)
