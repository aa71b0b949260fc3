"""Test training both price models from a saved table with user-selected features."""

import json
import math
from datetime import date, timedelta

import numpy as np
import pytest

from ledgerloom.cli import main
from ledgerloom.jobs.modelling import read_model_table
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.models import train_from_model_table
from tests.comparison import fetch, predict_least_squares, mse

EXAMPLES_SQL = f"""
WITH {sql.daily_features_cte()}, {sql.RATES_CTE}
SELECT features.*, volume_usd, gbp_per_usd, adj_close_usd
FROM features JOIN rates USING (date) JOIN prices ON price_date = date
WHERE volume_usd IS NOT NULL AND adj_close_usd IS NOT NULL ORDER BY date
"""


def test_models_train_on_ledger_and_external_features(spark, sample_dir):
    scored_rows = sorted(train_from_model_table(spark, sample_dir).collect())
    examples = fetch(EXAMPLES_SQL, sample_dir)
    assert [row[:2] for row in scored_rows] == [
        (day, price) for day, *_, price in examples
    ]
    train_mask = np.array([not row.is_test for row in scored_rows])
    assert 0.7 <= train_mask.mean() <= 0.9
    assert all(math.isfinite(value) for row in scored_rows for value in row[3:])

    train_data = np.array([row[1:] for row in examples], float)[train_mask]
    features = train_data[:, :-1]
    prices = train_data[:, -1]
    linear_predictions, forest_predictions = np.array([row[3:] for row in scored_rows])[
        train_mask
    ].T
    ols_mse = mse(prices, predict_least_squares(features, prices, features))
    assert linear_predictions.mean() == pytest.approx(prices.mean())
    assert mse(prices, linear_predictions) - ols_mse < 0.05 * prices.var()
    assert mse(prices, forest_predictions) < prices.var()
    assert (
        prices.min() <= forest_predictions.min()
        and forest_predictions.max() <= prices.max()
    )


def test_each_model_uses_its_own_feature_columns(spark, tmp_path, capsys):
    # Synthetic data: the price is 7 * mood, and the unused column has missing values.
    mood_by_date = {date(2014, 1, 1) + timedelta(n): n % 9 for n in range(90)}
    csv_lines = (
        f"{mood},,{day},{7 * mood},{mood**3}" for day, mood in mood_by_date.items()
    )
    (tmp_path / "table.csv").write_text(
        "\n".join(["mood,unused,date,value_usd,hype", *csv_lines])
    )
    model_args = "--linear-features mood --forest-features hype --linear penalty=0 --forest trees=5"
    main(
        f"table-models --examples {tmp_path}/table.csv {model_args} --output {tmp_path}/out".split()
    )
    report = json.loads(capsys.readouterr().out)
    assert report["linear_weights"] == pytest.approx(
        {"mood": 7, "intercept": 0}, abs=1e-6
    )
    assert all(metrics["r2"] > 0.9 for metrics in report["test_errors"])


def test_label_column_is_rejected_as_feature(spark, tmp_path):
    with pytest.raises(ValueError, match="value_usd"):
        read_model_table(spark, str(tmp_path), ["value_usd"])
