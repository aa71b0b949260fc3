"""Test column expressions against Python reference results. Malformed numbers are synthetic."""

import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from ledgerloom.functions import amounts, dates, metrics, parsing
from ledgerloom.functions.ordering import first_by
from ledgerloom.plans.frames import create_literal_df
from tests.ledgers import to_epoch_seconds

EDGE_CASE_NUMBERS = [
    *(
        "5",
        "+5",
        "-5",
        "05",
        "5.",
        ".5",
        ".",
        "",
        " 5 ",
        "\t5",
        "5 ",
        "5 5",
        "٥",
        "1_0",
    ),
    *(
        "NaN",
        "Infinity",
        "null",
        "1f",
        "1d",
        "0x10",
        "1e",
        "e1",
        "5.46e-05",
        "1E+3",
        "1e400",
    ),
    *(
        "0e999",
        "1e-99999999",
        "-1e-400",
        "-0",
        "-0.0",
        "-0.5",
        "0.000000005",
        "-0.000000005",
    ),
    *(
        "0.0000000049",
        "99999999.99999999",
        "99999999.999999995",
        "100000000",
        "0" * 60 + "7",
    ),
    *(
        "4294967295.999999999999",
        "4294967296",
        "1230767999." + "9" * 40,
        "1.2307680005e9",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ),
    "9" * 5000,
]


def expected_values(text):
    """Return the expected int, long, double, amount and epoch parser results for the text."""
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return (None,) * 5
    number = Decimal(text)
    is_integer = not re.search("[.eE]", text)
    amount = (
        number.quantize(Decimal("1e-8"), ROUND_HALF_UP)
        if -1e9 < number < 1e9
        else number
    )
    return (
        int(number) if is_integer and -(2**31) <= number < 2**31 else None,
        int(number) if is_integer and -(2**63) <= number < 2**63 else None,
        float(text) if math.isfinite(float(text)) else None,
        amount if -1e8 < amount < 1e8 else None,
        int(number) if 0 <= number < 2**32 else None,
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@example(EDGE_CASE_NUMBERS)
@given(st.lists(st.text("0159.eE+- ", max_size=9), min_size=60, max_size=100))
def test_number_parsers_match_python_reference(spark, texts):
    parsers = (
        parsing.parse_int,
        parsing.parse_long,
        parsing.parse_double,
        parsing.parse_amount,
        parsing.parse_epoch,
    )
    df = create_literal_df(
        spark, [[text] for text in texts], "text string"
    ).repartition(1)
    for text, *values in df.select(
        "text", *(parse(df.text) for parse in parsers)
    ).collect():
        assert tuple(values) == expected_values(text), text


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2013-02-29",
        "2013-2-3",
        " 2013-02-03",
        "2013-02-03T00",
        "2013",
        "0000-01-01",
        "",
    ]
    df = create_literal_df(
        spark, [[text] for text in ("2012-02-29", *invalid_dates)], "text string"
    )
    parsed = [row[0] for row in df.select(parsing.parse_date(df.text)).collect()]
    assert parsed == [date(2012, 2, 29), *[None] * len(invalid_dates)]


def test_split_fields_ignores_quoting_and_keeps_empty_fields(spark):
    [fields] = spark.range(1).select(parsing.split_fields(lit('"a,b",,'))).first()
    assert fields == ['"a', 'b"', "", ""]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_date_functions_use_utc_regardless_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [
        0,
        to_epoch_seconds("1995-01-01", -1),
        to_epoch_seconds("2009-01-01"),
        to_epoch_seconds("2009-02-01"),
        2**32 - 1,
    ]
    df = create_literal_df(session, [[ts] for ts in timestamps], "time bigint").select(
        dates.utc_day("time"),
        dates.utc_month("time"),
        dates.within_months("time", "1994-12", "2009-01"),
    )
    assert df.collect() == [
        (dates.FIRST_DAY, "1970-01", False),
        (date(1994, 12, 31), "1994-12", True),
        (date(2009, 1, 1), "2009-01", True),
        (date(2009, 2, 1), "2009-02", False),
        (dates.LAST_DAY, "2106-02", False),
    ]


def test_multiply_amount_preserves_eight_decimal_places(spark):
    df = create_literal_df(
        spark,
        [(Decimal("1234.00000007"), 3 * 10**11 + 1)],
        f"amount {amounts.TOTAL_TYPE}, count bigint",
    )
    [product] = df.select(amounts.multiply_amount("amount", "count")).first()
    assert product == Decimal("370200000022234.00000007")


def test_first_by_orders_nulls_last_for_every_sort_key(spark):
    df = create_literal_df(
        spark, [(None, "a"), (1, None), (1, "z"), (2, "b")], "x int, y string"
    )
    assert df.agg(first_by(["x", "y"], "x", "y")).first()[0] == (1, "z")


def test_error_metrics(spark):
    pairs = [(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)]
    df = create_literal_df(spark, pairs, "label double, guess double").withColumn(
        "flat", lit(0.1)
    )
    metrics_df = df.agg(
        metrics.mean_squared_error("label", "guess"),
        metrics.r_squared("label", "guess"),
        metrics.r_squared("flat", "guess"),
        metrics.correlation("flat", "label"),
    )
    assert metrics_df.first() == pytest.approx((1.5, 4 / 7, None, None))


def test_day_count_sketch_is_exact_with_one_entry_per_day(spark):
    day_col = (
        when(col("id") % 5 > 0, col("id") % dates.MAX_DAYS).cast("int").alias("day")
    )
    days_df = spark.range(0, 4 * dates.MAX_DAYS, numPartitions=40).select(day_col)
    day_counts = days_df.agg(dates.day_count_sketch("day")).first()[0]
    assert len(day_counts) == dates.MAX_DAYS + 1
    assert dict(day_counts) == dict(days_df.groupBy("day").count().collect())
