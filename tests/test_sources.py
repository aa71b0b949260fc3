"""Tests for readers and writers, using synthetic malformed lines and edge-case strings."""

import ast
import gzip
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler

from ledgerloom.plans.frames import create_literal_df
from ledgerloom.sources import exports, text
from ledgerloom.sources.csv_files import read_csv, write_csv
from ledgerloom.sources.tuple_text import read_tuple_text, write_tuple_text
from tests.comparison import assert_same_rows, read_part_file_lines

SCHEMA = "day date, name string, count bigint, amount decimal(26,8), level double"
ROWS = [
    (date(2009, 1, 1), "{A}", 2, Decimal("20"), 1.5),
    (
        date(2009, 1, 2),
        'it\'s (a, b) "c" \\n \\',
        -1,
        Decimal("0.00000001"),
        1.2345678901e-7,
    ),
    (date(2009, 1, 3), " \t\0é\U0001f4b0 ", 2**63 - 1, Decimal(0), 0.1 + 0.2),
    (None, None, None, None, None),
    (date(2009, 1, 4), "", 0, Decimal("100.5"), 1e22),
    (date(2009, 1, 5), "None", 0, Decimal("-3"), 0.0),
]


def test_first_line_reads_first_non_empty_file_by_name(spark, tmp_path):
    export_dir = tmp_path / "an export"
    export_dir.mkdir()
    (export_dir / "part-0").write_text("")
    (export_dir / "part-1 [a]%20").write_text("first\n")
    (export_dir / "part-2").write_text("a much larger file\n" * 1000)
    assert text.first_line(spark, str(export_dir)) == "first"
    assert text.first_line(spark, str(export_dir / "part-0")) is None


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 3) for line_no in range(1, 3001)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:200]) + "\n")
    (tmp_path / "b.csv").write_text("\r\n".join(lines[200:2500]) + "\r\n")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(("\n".join(lines[2500:]) + "\n").encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    assert_same_rows(
        text.scan_numbered_lines(session, str(tmp_path)), enumerate(lines, 1)
    )
    assert text.first_line(session, str(tmp_path / "b.csv")) == lines[200]


def test_write_lines_sorts_by_line_number(spark, tmp_path):
    numbered_lines = [(30, "c"), (-1, "a"), (7, "")]
    lines_df = create_literal_df(
        spark, numbered_lines, "line_no bigint, raw_line string"
    )
    text.write_lines(lines_df, str(tmp_path / "out"))
    assert read_part_file_lines(tmp_path / "out") == ["a", "", "c"]


@pytest.mark.parametrize("order", ["all", "first", "none"])
def test_round_trip_preserves_byte_order_mark_on_every_line(spark, tmp_path, order):
    numbered_lines = [(line_no, f"\ufeff{line_no}") for line_no in range(40, 0, -1)]
    lines_df = create_literal_df(
        spark, numbered_lines, "line_no bigint, raw_line string"
    )
    text.write_lines(lines_df, f"{tmp_path}/out", order)
    assert_same_rows(
        text.scan_lines(spark, f"{tmp_path}/out"), [row[1:] for row in numbered_lines]
    )
    assert order == "none" or text.first_line(spark, f"{tmp_path}/out") == "\ufeff1"


def test_lines_matching_first_line_are_classified_as_headers_even_if_valid(
    spark, tmp_path
):
    (tmp_path / "tx.csv").write_text(
        "t0,b,5,1,1\nt1,b,6.9,x,\nt0,b,5,1,1\nt2,b,-1,1,1\n\n"
    )
    classified_df = exports.classify_export(spark, str(tmp_path), exports.TRANSACTIONS)
    outcomes = [row.outcome for row in classified_df.collect()]
    assert outcomes == ["header", "ok", "header", "bad_value", "field_count"]
    assert exports.valid_rows(classified_df).collect() == [
        ("t1", "b", 6, None, None, "1970-01")
    ]


def test_price_field_is_configurable(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("header\n2009-01-01,1,2,3,4,5,6,extra\n")
    for layout, expected_price in (
        (exports.PRICES, 5.0),
        (exports.price_layout(4), 4.0),
    ):
        prices_df = exports.read_export(spark, str(tmp_path), layout)
        assert prices_df.collect() == [(date(2009, 1, 1), expected_price)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_tuple_text_writes_python_literals_and_round_trips_exactly(
    spark, tmp_path, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rows = [*ROWS, (None, "two\r\nlines", 1, None, None)]
    path = str(tmp_path / "out")
    write_tuple_text(create_literal_df(session, rows, SCHEMA), path)
    written_lines = read_part_file_lines(tmp_path / "out")
    assert written_lines[0] == "('2009-01-01', '{A}', 2, 20.0, 1.5)"
    assert [ast.literal_eval(line)[1] for line in written_lines] == [
        row[1] for row in rows
    ]
    assert_same_rows(read_tuple_text(session, path, SCHEMA), rows, rel_tol=0)


def test_read_tuple_text_parses_python_repr(spark, tmp_path):
    (tmp_path / "part").write_text(repr(("2009-01-01", "it's", 2, 1e-05, 1e16)) + "\n")
    expected = (date(2009, 1, 1), "it's", 2, Decimal("0.00001"), 1e16)
    assert read_tuple_text(spark, str(tmp_path), SCHEMA).collect() == [expected]


@pytest.mark.parametrize(
    "line", ["('2009-01-01',)", "('2009-01-01', 'many')", "(1, 2, 3)"]
)
def test_read_tuple_text_raises_on_schema_mismatch(spark, tmp_path, line):
    (tmp_path / "part").write_text(line)
    with pytest.raises(PySparkException, match="not a tuple of"):
        read_tuple_text(spark, str(tmp_path), "day date, count bigint").collect()


def test_csv_round_trips_exactly_and_resolves_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(create_literal_df(spark, ROWS, SCHEMA), path)
    assert_same_rows(read_csv(spark, path, SCHEMA), ROWS, rel_tol=0)
    reordered_df = read_csv(spark, path, "level double, day date")
    assert_same_rows(reordered_df, [(row[4], row[0]) for row in ROWS])


def test_write_csv_serializes_vectors_as_lists(spark, tmp_path):
    input_df = create_literal_df(spark, [(1.0, 2.5)], "a double, b double")
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        input_df
    )
    write_csv(features_df.select("features"), str(tmp_path / "out"))
    assert read_part_file_lines(tmp_path / "out") == ["features", '"[1.0,2.5]"']
