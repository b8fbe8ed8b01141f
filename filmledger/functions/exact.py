"""Exact decimal arithmetic on values stored as doubles.

In floating point, 12.35 / 40 falls just below 0.30875 and sums depend on evaluation order.
Published figures are therefore computed on the decimal representation of each double, rounded half
away from zero, and only the result is converted back. Monetary amounts have two decimal places, so
they use fixed-point (whole hundredths), which is several times faster than a decimal type. Doubles
represent these integers and their sums exactly up to 2^53; larger values only lose precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    log2,
    nullifzero,
    rint,
    signum,
    try_divide,
    when,
)

_DOLLARS_PER_HUNDREDTH = 10_000
_SCORE_TYPE = "decimal(38,18)"
# Summing up to 10^14 scores below this bound does not overflow the decimal type.
_MAX_EXACT_SCORE = 1e6


def millions_to_hundredths(column: str) -> Column:
    """Convert an amount in millions (at most two decimal places) to whole hundredths."""
    return rint(col(column) * 100)


def hundredths_to_millions(amount: Column) -> Column:
    """Convert an amount in hundredths back to millions."""
    return amount / 100


def dollars_to_millions(dollars: Column) -> Column:
    """Convert whole dollars to millions, rounded to two decimal places."""
    return hundredths_to_millions(rounded_divide(dollars, lit(_DOLLARS_PER_HUNDREDTH)))


def rounded_divide(dividend: Column, divisor: Column, places: int = 0) -> Column:
    """Divide an integer by a positive integer, returning a double rounded half away from zero."""
    scale = 10**places
    quotient = F.abs(_integer_divide(dividend, divisor))
    remainder = F.abs(dividend % divisor)
    fraction = _integer_divide(
        remainder * scale + _integer_divide(divisor, lit(2)), divisor
    )
    # Adding 0.0 normalises -0.0 to 0.0.
    return signum(dividend) * (quotient * float(scale) + fraction) / scale + 0.0


def total(amount: Column | str) -> Column:
    """Aggregate amounts in hundredths to a sum in millions; null if there are no values."""
    return hundredths_to_millions(F.sum(amount))


def mean(amount: Column | str) -> Column:
    """Aggregate amounts in hundredths to an unrounded mean in millions; null if there are none."""
    return try_divide(total(amount), count(amount))


def rounded_mean(amount: Column | str) -> Column:
    """Aggregate amounts in hundredths to a mean in millions, rounded to two decimal places."""
    return hundredths_to_millions(
        rounded_divide(F.sum(amount), nullifzero(count(amount)))
    )


def mean_score(column: str, places: int) -> Column:
    """Aggregate ratings or popularity scores to a mean, avoiding the double rounding of ``avg``.

    Falls back to floating-point averaging for groups that contain an extremely large value.
    """
    magnitude = F.abs(column)
    decimal_sum = F.sum(
        when(magnitude < _MAX_EXACT_SCORE, col(column)).cast(_SCORE_TYPE)
    )
    decimal_mean = F.round(decimal_sum / nullifzero(count(column)), places).cast(
        "double"
    )
    double_mean = F.round(avg(column), places)
    return when(F.max(magnitude) < _MAX_EXACT_SCORE, decimal_mean).otherwise(
        double_mean
    )


def sort_key(amount: Column) -> Column:
    """Return a 64-bit sort key for integer amounts of any size, log-scaled beyond 2^62."""
    magnitude = F.abs(amount)
    log_key = signum(amount) * (least(log2(magnitude) - 62, lit(1_000)) * 2**49 + 2**62)
    return when(magnitude < 2**62, amount.cast("long")).otherwise(log_key.cast("long"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating towards zero."""
    return rint((dividend - dividend % divisor) / divisor)
