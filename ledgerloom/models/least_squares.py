"""Grouped least-squares regression using a single aggregation.

The coefficients depend only on the means and covariances of the data. Spark computes these for all
groups at once; the driver then solves one linear system per group, with one equation per feature.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, covar_pop

from ledgerloom.functions.metrics import varies
from ledgerloom.plans.frames import create_literal_df
from ledgerloom.plans.scratch import materialize

# Relative singular value cutoff below which features are treated as exactly collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def with_fitted_values(
    examples: DataFrame,
    group_col: str,
    features: Sequence[Column],
    label: Column,
    min_rows: int,
) -> DataFrame:
    """Fit a linear regression with an intercept on the ``is_train`` rows of each group.

    Adds ``train_rows``, ``observed`` and ``fitted`` to every row. ``fitted`` is null in groups
    with fewer than ``min_rows`` training rows. ``group_col`` should have low cardinality, such as
    months, because one row of moments per group is collected to the driver.
    """
    examples = materialize(examples.withColumn("_values", array(*features, label)))
    values = [col("_values")[index] for index in range(len(features) + 1)]
    pairs = [(a, b) for index, a in enumerate(values) for b in values[index:]]
    moments = (
        examples.filter("is_train")
        .groupBy(group_col)
        .agg(
            count("*").alias("rows"),
            array(*map(avg, values)).alias("means"),
            array(*map(varies, values)).alias("varying"),
            array(*(covar_pop(a, b) for a, b in pairs)).alias("covariances"),
        )
    )
    coefficients_df = create_literal_df(
        examples.sparkSession,
        [
            (
                group[group_col],
                group.rows,
                _solve_coefficients(group) if group.rows >= min_rows else None,
            )
            for group in moments.collect()
        ],
        f"{group_col} {dict(examples.dtypes)[group_col]}, train_rows bigint, _weights array<double>",
    )
    *inputs, observed = values
    weights = col("_weights")
    fitted = sum(
        (weights[index] * value for index, value in enumerate(inputs, 1)), weights[0]
    )
    return (
        examples.join(coefficients_df, group_col, "left")
        .fillna(0, ["train_rows"])
        .withColumns({"observed": observed, "fitted": fitted})
        .drop("_values", "_weights")
    )


def _solve_coefficients(moments: Row) -> list[float]:
    """Return ``[intercept, *weights]``, using the minimum-norm solution if it is not unique."""
    means = np.array(moments.means)
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = moments.covariances
    covariance += np.triu(covariance, 1).T
    covariance *= np.outer(moments.varying, moments.varying)
    stds = np.sqrt(np.diag(covariance)[:-1])
    stds[stds == 0] = 1.0
    correlation = covariance[:-1, :-1] / np.outer(stds, stds)
    scaled_weights = np.linalg.lstsq(
        correlation, covariance[:-1, -1] / stds, rcond=_COLLINEARITY_TOLERANCE
    )[0]
    weights = scaled_weights / stds * moments.varying[:-1]
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]
