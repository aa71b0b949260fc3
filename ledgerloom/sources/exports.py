"""Layouts and validating readers for the raw CSV exports.

Spark's CSV reader is unsuitable here. It applies quoting rules that these files do not follow,
and column pruning makes its detection of missing fields depend on which columns a query reads.
"""

from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from ledgerloom.functions import parsing
from ledgerloom.functions.dates import utc_month
from ledgerloom.sources.text import first_line, scan_lines

# Line validation outcomes, in order of precedence.
HEADER = "header"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
OK = "ok"

# Zero-based index of the adjusted close in a daily price file.
ADJUSTED_CLOSE_INDEX = 5


@dataclass(frozen=True)
class Field:
    """A positional CSV field, read as a raw string unless it has a parser."""

    name: str
    index: int
    parse: Callable[[Column], Column] | None = None
    required: bool = False

    def read(self, raw_fields: Column) -> Column:
        """Extract this field's typed value from a line's array of raw fields."""
        raw_value = get(raw_fields, self.index)
        return (self.parse(raw_value) if self.parse else raw_value).alias(self.name)


@dataclass(frozen=True)
class Layout:
    """The record layout of an export.

    A line is valid if it has an allowed number of fields and all required fields parse.
    """

    name: str
    field_count: int
    fields: tuple[Field, ...]
    starts_with_header: bool = False
    allows_extra_fields: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [field.name for field in self.fields]


def price_layout(price_index: int = ADJUSTED_CLOSE_INDEX) -> Layout:
    """Build a layout that reads the date and the price at ``price_index`` from a price file.

    The file's fields are date, open, high, low, close, adjusted close and volume.
    """
    if price_index < 1:
        raise ValueError(
            "price_index must name a field after the date, which is field 0"
        )
    fields = (
        Field("date", 0, parsing.parse_date, required=True),
        Field("value_usd", price_index, parsing.parse_double, required=True),
    )
    return Layout(
        "price_lines", 7, fields, starts_with_header=True, allows_extra_fields=True
    )


TRANSACTIONS = Layout(
    "tx_lines",
    5,
    (
        Field("tx_hash", 0),
        Field("block_hash", 1),
        Field("tx_time", 2, parsing.parse_epoch, required=True),
        Field("input_count", 3, parsing.parse_int),
        Field("output_count", 4, parsing.parse_int),
        Field("month", 2, lambda epoch: utc_month(parsing.parse_epoch(epoch))),
    ),
    starts_with_header=True,
)
OUTPUTS = Layout(
    "vout_lines",
    4,
    (
        Field("hash", 0),
        Field("value_btc", 1, parsing.parse_amount, required=True),
        Field("n", 2, parsing.parse_int, required=True),
        Field("address", 3),
    ),
)
INPUTS = Layout(
    "vin_lines",
    3,
    (
        Field("txid", 0),
        Field("tx_hash", 1),
        Field("vout", 2, parsing.parse_int, required=True),
    ),
)
BLOCKS = Layout(
    "block_lines",
    4,
    (
        Field("height", 0, parsing.parse_long, required=True),
        Field("block_hash", 1),
        Field("block_time", 2, parsing.parse_epoch, required=True),
        Field("difficulty", 3, parsing.parse_double, required=True),
    ),
    starts_with_header=True,
)
PRICES = price_layout()


def classify_lines(
    lines: DataFrame, layout: Layout, header: Column | str | None = None
) -> DataFrame:
    """Parse ``raw_line`` into the layout's typed columns and add a validation ``outcome``.

    Supports batch and streaming input. Any line equal to ``header`` is classified as a header,
    regardless of its position.
    """
    raw_fields = col("_fields")
    required_fields = [field for field in layout.fields if field.required]
    # The generator blocks predicate pushdown, so each line is split and parsed only once. With a
    # plain projection, a pushed-down outcome filter would repeat both for every field it tests.
    parsed_df = lines.withColumn("_fields", parsing.split_fields("raw_line")).select(
        "*",
        inline(array(struct(*(field.read(raw_fields) for field in required_fields)))),
    )
    field_count_diff = size(raw_fields) - layout.field_count
    has_bad_value = lit(False)
    for field in required_fields:
        has_bad_value |= isnull(field.name)
    outcome = (
        when(col("raw_line") == header, HEADER)
        .when(
            (
                field_count_diff < 0
                if layout.allows_extra_fields
                else field_count_diff != 0
            ),
            FIELD_COUNT,
        )
        .when(has_bad_value, BAD_VALUE)
        .otherwise(OK)
    )
    typed_cols = [
        field.name if field.required else field.read(raw_fields)
        for field in layout.fields
    ]
    return parsed_df.select(*lines.columns, *typed_cols, outcome.alias("outcome"))


def classify_numbered_lines(numbered_lines: DataFrame, layout: Layout) -> DataFrame:
    """Apply ``classify_lines``, taking the header (if any) from the lowest ``line_no``."""
    header = numbered_lines.agg(min_by("raw_line", "line_no")).scalar()
    return classify_lines(
        numbered_lines, layout, header if layout.starts_with_header else None
    )


def classify_export(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read an export from text files and apply ``classify_lines``."""
    header = first_line(spark, path) if layout.starts_with_header else None
    return classify_lines(scan_lines(spark, path), layout, header)


def is_rejected() -> Column:
    """Return a predicate matching classified lines that are neither valid nor headers."""
    return col("outcome").isin(FIELD_COUNT, BAD_VALUE)


def valid_rows(classified_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return classified_df.filter(col("outcome") == OK).drop("raw_line", "outcome")


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return ``(raw_line, reason)`` for each rejected line."""
    return classified_df.filter(is_rejected()).select(
        "raw_line", col("outcome").alias("reason")
    )


def read_export(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read an export's text files as typed rows, skipping headers and invalid lines."""
    return valid_rows(classify_export(spark, path, layout))


@dataclass(frozen=True)
class LineCounts:
    """An export's line counts by validation outcome."""

    ok: int
    header: int
    field_count: int
    bad_value: int

    @property
    def rejected(self) -> int:
        """The number of lines that were neither valid nor headers."""
        return self.field_count + self.bad_value


class CountedExport:
    """An export reader that collects line counts as observed metrics, without an extra scan.

    The counts are for monitoring: a stage retried after executor loss may count its lines again.
    The rows are never affected.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.layout = layout
        self._unobserved = classify_export(spark, path, layout)
        self._observation = Observation()
        self._counters = [
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (OK, HEADER, FIELD_COUNT, BAD_VALUE)
        ]
        self.lines = self._unobserved.observe(self._observation, *self._counters)
        self.rows = valid_rows(self.lines)

    def rows_containing(self, substring: str) -> DataFrame:
        """Return the valid rows whose raw line contains ``substring``.

        Only matching lines are parsed, and the line counts are not updated.
        """
        return valid_rows(self._unobserved.filter(col("raw_line").contains(substring)))

    def line_counts(self) -> LineCounts:
        """Return the line counts, blocking until an action on ``rows`` or ``lines`` completes."""
        try:
            return LineCounts(**self._observation.get)
        except Py4JJavaError:
            # Spark prunes the scan and its observed metrics once it knows the result is empty.
            return LineCounts(**self._unobserved.agg(*self._counters).first().asDict())
