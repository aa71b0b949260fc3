"""Regression evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def squared_error(label: str, prediction: str) -> Column:
    """Return the squared residual of each row."""
    return F.pow(col(label) - col(prediction), 2)


def mean_squared_error(label: str, prediction: str) -> Column:
    """Aggregate: return the mean squared error (MSE)."""
    return avg(squared_error(label, prediction))


def r_squared(label: str, prediction: str) -> Column:
    """Aggregate: return R-squared (1 - MSE / label variance), or null for constant labels.

    The result is negative for predictions worse than the mean, which ``regr_r2`` would hide.
    """
    unexplained_ratio = try_divide(
        mean_squared_error(label, prediction), var_pop(label)
    )
    return when(varies(label), 1 - unexplained_ratio)


def correlation(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation of non-null columns, null if either is constant."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(varies(x) & varies(y), coefficient)


def varies(column: Column | str) -> Column:
    """Aggregate: return whether a column has at least two distinct values.

    Variance is unreliable here: floating-point error from merging per-partition moments can give
    a constant column a tiny nonzero variance.
    """
    return F.min(column) < F.max(column)
