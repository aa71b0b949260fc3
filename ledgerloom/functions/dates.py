"""Convert epoch seconds to UTC days and months.

No expression here converts to a timestamp, so results are independent of the session time zone.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    substring,
    try_divide,
)

SECONDS_PER_DAY = 86_400

# Ledger times are unsigned 32-bit integers. That bounds every daily series at 49,711 rows and
# every monthly series at 1,634, regardless of ledger size.
EPOCH_LIMIT = 2**32
FIRST_DAY = date(1970, 1, 1)
LAST_DAY = FIRST_DAY + timedelta(seconds=EPOCH_LIMIT - 1)
MAX_DAYS = (LAST_DAY - FIRST_DAY).days + 1


def utc_day(epoch: Column | str) -> Column:
    """Convert a column of epoch seconds to a UTC date."""
    return date_from_unix_date(
        floor(try_divide(epoch, lit(SECONDS_PER_DAY))).cast("int")
    )


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, len("yyyy-MM"))


def utc_month(epoch: Column | str) -> Column:
    """Convert a column of epoch seconds to a ``yyyy-MM`` UTC month."""
    return format_month(utc_day(epoch))


def first_day_of_month(month: str) -> date:
    """Return the first day of a ``yyyy-MM`` month."""
    return date.fromisoformat(f"{month}-01")


def last_day_of_month(month: str) -> date:
    """Return the last day of a ``yyyy-MM`` month."""
    first_day = first_day_of_month(month)
    return first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )


def within_days(
    epoch_col: str, start: date | None = None, end: date | None = None
) -> Column:
    """Return whether a time is non-null and in an inclusive UTC date range with optional bounds.

    The raw column is compared with literals, so the predicate can be pushed down to Parquet.
    """
    time = col(epoch_col)
    condition = time.isNotNull()
    if start is not None:
        condition &= time >= (start - FIRST_DAY).days * SECONDS_PER_DAY
    if end is not None:
        condition &= time < ((end - FIRST_DAY).days + 1) * SECONDS_PER_DAY
    return condition


def within_months(epoch_col: str, start: str, end: str) -> Column:
    """Return whether a time is in an inclusive range of ``yyyy-MM`` UTC months."""
    return within_days(epoch_col, first_day_of_month(start), last_day_of_month(end))


def day_count_sketch(day_number_col: str) -> Column:
    """Aggregate: return one ``(item, count)`` per distinct day number, including null.

    The sketch starts small but has capacity for every possible ledger day, so counts are exact
    and memory is bounded.
    """
    return call_function("approx_top_k", col(day_number_col), *[lit(MAX_DAYS + 1)] * 2)
