"""Exact arithmetic on coin amounts, so that totals do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

AMOUNT_TYPE = "decimal(16,8)"
TOTAL_TYPE = "decimal(26,8)"
UNITS_PER_COIN = 10**8


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate: return the exact sum of the amounts, or zero if there are none."""
    return coalesce_zero(F.sum(amount))


def sum_if(condition: Column, amount_col: str) -> Column:
    """Aggregate: return the exact sum of the amounts in rows that match the condition."""
    return total(when(condition, col(amount_col)))


def to_units(amount: Column) -> Column:
    """Convert an amount to an integer number of base units, the coin's smallest denomination."""
    return (amount * UNITS_PER_COIN).cast("decimal(26,0)")


def from_units(units: Column) -> Column:
    """Convert base units to a coin amount. Inverse of ``to_units``."""
    return (units.cast("decimal(26,0)") * lit(1 / Decimal(UNITS_PER_COIN))).cast(
        TOTAL_TYPE
    )


def multiply_amount(amount_col: str, count_col: str) -> Column:
    """Multiply an amount by a row count without losing precision.

    Spark reduces the decimal scale when a product could exceed 38 digits, so the product is
    computed in integer base units.
    """
    product = from_units(to_units(col(amount_col)) * col(count_col))
    return when(col(count_col) == 1, col(amount_col).cast(TOTAL_TYPE)).otherwise(
        product
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles, returning null where the denominator is zero."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
