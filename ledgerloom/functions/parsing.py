"""Strict parsers for the fields of raw exports. Each returns null for invalid input.

Spark's casts alone are too lenient: they accept ``NaN``, ``1f``, hexadecimal and partial dates.
Each parser therefore validates the text against a regex before casting it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split, substring_index, when

from ledgerloom.functions.amounts import AMOUNT_TYPE
from ledgerloom.functions.dates import EPOCH_LIMIT

# Possessive quantifiers keep matching linear on very long lines.
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_PLAIN_NUMBER_PATTERN = r"^[0-9]++\.?[0-9]*+\z"
_NEGATIVE_PATTERN = r"^ *+-[0.]*+[1-9]"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column | str) -> Column:
    """Split a line on every comma, keeping empty fields. Quotes have no special meaning."""
    return split(line, ",")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with no decimal point or exponent."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite double."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_amount(text: Column) -> Column:
    """Parse a coin amount, rounding half up to eight decimal places."""
    return when(
        text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE)
    ).otherwise(_parse_decimal(text, AMOUNT_TYPE))


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds in the range 0 to 2^32 - 1, truncating fractional seconds."""
    seconds = when(
        text.rlike(_PLAIN_NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast("bigint"),
    ).when(
        ~text.rlike(_NEGATIVE_PATTERN),
        _parse_decimal(text, "decimal(38,28)").cast("bigint"),
    )
    return when(seconds < EPOCH_LIMIT, seconds)


def parse_date(text: Column) -> Column:
    """Parse a calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # The decimal cast rejects 0e999 and takes minutes on 1e-99999999, so treat both as zero.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    number = when(is_near_zero, lit("0")).otherwise(text).try_cast(decimal_type)
    return when(text.rlike(_NUMBER_PATTERN), number)
