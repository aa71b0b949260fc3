"""Test the same-day price models against NumPy reference results and on held-out days."""

import ast
import csv
import json
from datetime import date, timedelta

import numpy as np
import pytest

from ledgerloom.jobs import modelling
from ledgerloom.models import evaluation, price
from ledgerloom.models.forecasts import CUTOFF
from ledgerloom.models.price import LABEL, LINEAR_FEATURES, PriceModels
from ledgerloom.plans.frames import create_literal_df
from ledgerloom.plans.scratch import materialize
from ledgerloom.queries import models as queries
from ledgerloom.queries.common import unpack_exports
from ledgerloom.queries.reports import MODEL_TABLE_SQL, price_models
from ledgerloom.sources.exports import PRICES
from ledgerloom.sources.tuple_text import write_tuple_text
from tests.comparison import (
    assert_same_rows,
    fetch,
    predict_least_squares,
    read_part_file_lines,
    mse,
)

FEATURES = list(LINEAR_FEATURES)


@pytest.fixture(scope="module")
def split(spark, larger_sample_dir):
    return materialize(queries.train_test_split(spark, larger_sample_dir))


@pytest.fixture(scope="module")
def examples(split):
    return split.drop("is_test")


@pytest.fixture(scope="module")
def days(split):
    return split.toPandas().sort_values("date", ignore_index=True)


def create_synthetic_examples(spark, num_days):
    """Create examples with price linear in transaction count, noise volume and the rest constant."""
    rows = [
        (
            date(2013, 1, 1) + timedelta(n),
            n,
            float(n * 37 % 11),
            1234.567,
            3,
            3703.701,
            5.0 * n,
        )
        for n in range(num_days)
    ]
    return create_literal_df(spark, rows, modelling.MODEL_TABLE_SCHEMA)


def test_both_models_outperform_mean_baseline_on_test_set(examples, days):
    train = days[~days.is_test]
    test = days[days.is_test]
    results = evaluation.compare_models(examples).collect()
    assert [row.model for row in results] == ["linear", "forest"]
    for row in results:
        assert (row.train_days, row.test_days) == (len(train), len(test))
        assert row.baseline_mse == pytest.approx(mse(test[LABEL], train[LABEL].mean()))
        assert row.mse < row.baseline_mse
        assert row.r2 == pytest.approx(1 - row.mse / test[LABEL].var(ddof=0))


def test_linear_coefficients_use_original_feature_scale(examples, days):
    train = days[~days.is_test]
    terms, weights, means = zip(
        *evaluation.linear_coefficients(examples).collect(), strict=True
    )
    assert terms == (*price.FEATURE_NAMES.values(), "intercept")
    assert means == pytest.approx([*train[FEATURES].mean(), 1])
    assert np.dot(weights, means) == pytest.approx(train[LABEL].mean())
    model_mse = mse(
        train[LABEL], train[FEATURES] @ np.array(weights[:-1]) + weights[-1]
    )
    ols_mse = mse(
        train[LABEL],
        predict_least_squares(train[FEATURES], train[LABEL], train[FEATURES]),
    )
    assert 0 <= (model_mse - ols_mse) / train[LABEL].var(ddof=0) < 0.1


@pytest.mark.parametrize("count", [1, 2, 60])
def test_constant_features_have_zero_weight(spark, count):
    train_df = create_synthetic_examples(spark, count)
    models = PriceModels.fit(train_df)
    assert [weight for _, weight, _ in price.get_linear_terms(models.linear)[2:5]] == [
        0,
        0,
        0,
    ]
    scored_pdf = price.score(models, train_df).toPandas()
    assert scored_pdf.linear_prediction.mean() == pytest.approx(
        scored_pdf[LABEL].mean()
    )
    assert scored_pdf.forest_prediction.between(0, scored_pdf[LABEL].max()).all()


def test_feature_importance_identifies_predictive_feature(spark):
    rows = sorted(
        evaluation.forest_feature_importance(
            create_synthetic_examples(spark, 300)
        ).collect()
    )
    assert [row.feature for row in rows[:2]] == ["transactions", "volume"]
    assert rows[0].importance > 0.8 and rows[0].mse_increase > 20 * abs(
        rows[1].mse_increase
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert [(row.importance, row.mse_increase) for row in rows[2:]] == [(0, 0), (0, 0)]


def test_unregularized_cross_validation_matches_least_squares(examples, days):
    fold_errors = []
    for fold in range(3):
        train = days[days.index % 3 != fold]
        test = days[days.index % 3 == fold]
        predictions = predict_least_squares(
            train[FEATURES], train[LABEL], test[FEATURES]
        )
        fold_errors.append(mse(test[LABEL], predictions))
    rows = sorted(evaluation.tune_linear_model(examples).collect())
    assert [(row.penalty, row.l1_share) for row in rows] == list(
        evaluation.PENALTY_GRID
    )
    assert (rows[0].days, rows[0].cv_mse) == (
        len(days),
        pytest.approx(np.mean(fold_errors)),
    )
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.cv_mse)
    ]


def test_predictions_are_stable_across_reload_and_repartitioning(
    spark, examples, tmp_path
):
    models = PriceModels.fit(examples)
    expected = price.score(models, examples).collect()
    models.save(spark, str(tmp_path))
    reloaded = PriceModels.load(spark, str(tmp_path))
    assert_same_rows(price.score(reloaded, examples), expected, rel_tol=0)
    refitted = PriceModels.fit(materialize(examples.repartition(7)))
    assert_same_rows(price.score(refitted, examples), expected, rel_tol=1e-6)


def test_saved_models_train_up_to_cutoff_and_score_all_later_days(
    spark, larger_sample_dir, days
):
    scored_pdf = queries.score_saved_models(spark, larger_sample_dir).toPandas()
    train = days[days.date <= CUTOFF]
    assert scored_pdf.date.min() > CUTOFF and scored_pdf[LABEL].isna().any()
    assert scored_pdf.forest_prediction.between(
        train[LABEL].min(), train[LABEL].max()
    ).all()
    holdout = days.merge(scored_pdf, on=["date", LABEL])
    assert len(holdout) == len(days) - len(train)
    prediction_at_means = predict_least_squares(
        holdout[FEATURES], holdout.linear_prediction, [train[FEATURES].mean()]
    )
    assert prediction_at_means == pytest.approx([train[LABEL].mean()])


def test_predictions_from_raw_exports(spark, sample_dir):
    scored_pdf = price_models(spark, sample_dir).toPandas().sort_values(["date", LABEL])
    expected_rows = sorted(fetch(MODEL_TABLE_SQL, sample_dir))
    assert scored_pdf[["date", LABEL]].values.tolist() == [
        [row[0], row[-1]] for row in expected_rows
    ]
    assert 0.1 < scored_pdf.is_test.mean() < 0.3
    assert (scored_pdf.groupby("date").is_test.nunique() == 1).all()

    features = [row[1:-1] for row in expected_rows]
    affine_fit = predict_least_squares(features, scored_pdf.linear_prediction, features)
    assert affine_fit == pytest.approx(scored_pdf.linear_prediction.to_numpy())
    train = scored_pdf[~scored_pdf.is_test]
    test = scored_pdf[scored_pdf.is_test]
    assert scored_pdf.forest_prediction.between(
        train[LABEL].min(), train[LABEL].max()
    ).all()
    assert mse(train[LABEL], train.linear_prediction) < train[LABEL].var(ddof=0)
    assert mse(test[LABEL], test.forest_prediction) < mse(
        test[LABEL], train[LABEL].mean()
    )


def test_model_report_matches_saved_predictions(spark, sample_dir, examples, tmp_path):
    write_tuple_text(examples.drop(LABEL), f"{tmp_path}/features")
    [prices] = unpack_exports(spark, sample_dir, PRICES)
    report = modelling.evaluate_price_models(
        spark, f"{tmp_path}/features", prices, f"{tmp_path}/o"
    )
    linear_metrics, forest_metrics = report.test_errors

    forest_rows = map(ast.literal_eval, read_part_file_lines(tmp_path / "o/forest"))
    labels, predictions, _ = zip(*forest_rows, strict=True)
    assert len(labels) == forest_metrics["test_days"]
    assert mse(labels, predictions) == pytest.approx(forest_metrics["mse"])

    header, *rows = csv.reader(read_part_file_lines(tmp_path / "o/linear"))
    assert header == ["prediction", "value_usd", "features", "date"]
    linear_rows = [map(json.loads, row[:3]) for row in rows if row != header]
    predictions, labels, features = zip(*linear_rows, strict=True)
    *weights, intercept = report.linear_weights.values()
    assert np.dot(features, weights) + intercept == pytest.approx(predictions)
    assert mse(labels, predictions) == pytest.approx(linear_metrics["mse"])


@pytest.mark.parametrize(("count", "error"), [(1, None), (2, 25.0)])
def test_cross_validation_averages_only_scorable_folds(spark, count, error):
    rows = sorted(
        evaluation.tune_linear_model(create_synthetic_examples(spark, count)).collect()
    )
    assert [(row.cv_mse, row.is_best) for row in rows] == [
        (error, n == 0) for n in range(7)
    ]


def test_weights_are_zero_for_empty_training_set(spark):
    terms = evaluation.linear_coefficients(
        create_synthetic_examples(spark, 0)
    ).collect()
    assert [term[1:] for term in terms] == [(0, None)] * 5 + [(0, 1)]


def test_trains_on_first_day_when_split_holds_out_all_days(spark, tmp_path):
    holdout_df = create_synthetic_examples(spark, 20).where(
        price.is_test_day(price.DEFAULT_SEED)
    )
    report = modelling.evaluate_examples(holdout_df, str(tmp_path))
    first_row, *later_rows = sorted(report.predictions.collect())
    assert not first_row.is_test
    assert {row[2:] for row in later_rows} == {
        (True, first_row[LABEL], first_row[LABEL])
    }
