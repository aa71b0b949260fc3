"""Independent reference results from DuckDB and NumPy, and assertions to compare against them."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id, struct, to_json

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_part_file_lines(folder: Path) -> list[str]:
    """Read the lines of a directory's part files in file name order."""
    part_files = sorted(folder.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


def predict_least_squares(train_features, labels, test_features) -> np.ndarray:
    """Fit ordinary least squares with an intercept and predict on ``test_features``."""
    x_train, labels, x_test = (
        np.asarray(rows, float) for rows in (train_features, labels, test_features)
    )
    mean = x_train.mean(axis=0)
    std = x_train.std(axis=0)
    weights = np.linalg.lstsq(
        (x_train - mean) / std, labels - labels.mean(), rcond=None
    )[0]
    return labels.mean() + (x_test - mean) / std @ weights


def mse(labels, predictions) -> float:
    """Return the mean squared error."""
    return float(np.mean((np.asarray(labels) - np.asarray(predictions)) ** 2))


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    row_count = count(to_json(struct(*df.columns)))
    return [
        size for _, size in df.groupBy(spark_partition_id()).agg(row_count).collect()
    ]


def assert_same_rows(actual, expected, rel_tol: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        rows_match = len(got) == len(wanted) and all(
            map(_values_match, got, wanted, [rel_tol] * len(got))
        )
        assert rows_match, f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(sql_type).lower() for sql_type in expected.types]
        types = [_SPARK_TYPE_NAMES.get(name, name) for name in types]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result, expected.fetchall())


def _values_match(got, wanted, rel_tol: float) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=rel_tol, abs_tol=1e-14)
    return got == wanted


def _row_sort_key(row: tuple) -> list:
    """Sort by non-float columns first so that floating-point error cannot misalign rows."""
    float_values = [value for value in row if isinstance(value, float)]
    exact_values = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    return [exact_values, float_values]
