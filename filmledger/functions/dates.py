"""Date and timestamp_ntz helpers. All expressions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    make_dt_interval,
    pmod,
    substring,
    to_date,
    trunc,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000

_YEAR = r"(?!0000)\d{4}"
_FULL_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_FULL_OR_PARTIAL_DATE = rf"(?s)\A{_YEAR}(-\d\d(-\d\d([ T].*)?)?)?\z"


def parse_date(text: Column) -> Column:
    """Parse yyyy-mm-dd (ignoring any time part), yyyy-mm or yyyy as a date; null if invalid."""
    return when(
        text.rlike(_FULL_OR_PARTIAL_DATE), substring(text, 1, 10).try_cast("date")
    )


def is_full_date(text: Column) -> Column:
    """Check whether the string is a valid date in exactly the yyyy-mm-dd format."""
    return text.rlike(_FULL_DATE) & text.try_cast("date").isNotNull()


def decade(date: Column | str) -> Column:
    """Return the year rounded down to a multiple of 10."""
    return year(date) - pmod(year(date), lit(10))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(to_date(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which shifts hours that fall in a DST gap."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def epoch_micros(column: str) -> Column:
    """Convert a timestamp_ntz column to microseconds since 1970-01-01 00:00."""
    elapsed = col(column) - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")
