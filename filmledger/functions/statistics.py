"""Statistical aggregates that return null when undefined, not an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)


def has_multiple_values(column: Column | str) -> Column:
    """Check whether the group has at least two distinct values.

    Variance is unreliable for this check: merging partial aggregates can give a constant column a
    tiny positive variance.
    """
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of two columns, which must be null in the same rows."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def sample_variance(column: Column | str) -> Column:
    """Compute the sample variance: null for fewer than two values, exactly 0 if all are equal."""
    return when(has_multiple_values(column), var_samp(column)).when(
        count(column) > 1, 0.0
    )
