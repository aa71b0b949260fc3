"""Daily and monthly time series.

Their size is bounded by the date range, regardless of ledger size (see
``ledgerloom.functions.dates``). Ordered, unpartitioned windows are used only on such series.
"""

import functools
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    concat,
    count,
    date_add,
    date_sub,
    day,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from ledgerloom.functions.dates import (
    FIRST_DAY,
    LAST_DAY,
    first_day_of_month,
    format_month,
)


def series_window(*columns: Column | str) -> WindowSpec:
    """Return an unpartitioned window ordered by the given columns."""
    return Window.orderBy(*columns)


def trailing_days_window(max_days_back: int, min_days_back: int = 0) -> WindowSpec:
    """Return a window from ``max_days_back`` to ``min_days_back`` calendar days before ``date``."""
    return Window.orderBy(unix_date("date")).rangeBetween(
        -max_days_back, -min_days_back
    )


def build_date_range(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``date`` row for every day of an inclusive range."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias("date"))


def build_month_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Return one ``month`` row for every month of an inclusive ``yyyy-MM`` range."""
    days = build_date_range(spark, first_day_of_month(start), first_day_of_month(end))
    return days.filter(day("date") == 1).select(
        format_month(col("date")).alias("month")
    )


def align_daily(*series: DataFrame, how: str = "inner") -> DataFrame:
    """Join daily series on ``date``. By default, keep only dates present in every series."""
    return functools.reduce(lambda left, right: left.join(right, "date", how), series)


def require_unique_dates(series: DataFrame) -> DataFrame:
    """Drop rows with a null date. Any action on the result fails if a date is duplicated."""
    value_columns = [name for name in series.columns if name != "date"]
    error_message = concat(
        lit(f"the series of {', '.join(value_columns)} repeats the date "), "date"
    )
    return (
        series.filter(col("date").isNotNull())
        .groupBy("date")
        .agg(
            count("*").alias("_rows"),
            *(first(name).alias(name) for name in value_columns),
        )
        .filter(assert_true(col("_rows") == 1, error_message).isNull())
        .drop("_rows")
    )


def add_external_features(features: DataFrame, *sources: DataFrame) -> DataFrame:
    """Left join other daily series on ``date``, preserving the rows of ``features``.

    ``is_complete`` is true if all added values are non-null. Duplicate source dates cause an error.
    """
    joined = align_daily(features, *map(require_unique_dates, sources), how="left")
    is_complete = lit(True)
    for name in joined.columns[len(features.columns) :]:
        is_complete &= col(name).isNotNull()
    return joined.withColumn("is_complete", is_complete)


def join_as_of(df: DataFrame, series: DataFrame, column: str) -> DataFrame:
    """Add the latest non-null ``column`` of a series on or before each row's ledger ``date``.

    The series is forward-filled to at most one row per day of the supported ledger date range,
    which bounds the size of the broadcast lookup table.
    """
    valid_until = lead(date_sub("date", 1)).over(series_window("date", column))
    intervals = series.filter(col(column).isNotNull() & col("date").isNotNull()).select(
        greatest("date", lit(FIRST_DAY)).alias("first"),
        least(valid_until, lit(LAST_DAY)).alias("last"),
        column,
    )
    daily_lookup = intervals.filter(col("first") <= col("last")).select(
        explode(sequence(unix_date("first"), unix_date("last"))).alias("_day"), column
    )
    return df.join(
        broadcast(daily_lookup), unix_date("date") == col("_day"), "left"
    ).drop("_day")
