"""Column expressions for film metrics and categories, based on the catalogue columns."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from filmledger.functions import exact
from filmledger.functions.text import split_distinct_names, has_text

FRANCHISE = "Franchise"
STANDALONE = "Standalone"


def profit_in_hundredths() -> Column:
    """Return exact revenue minus budget in hundredths; null if either is null."""
    return exact.millions_to_hundredths("revenue_musd") - exact.millions_to_hundredths(
        "budget_musd"
    )


def profit() -> Column:
    """Return revenue minus budget in millions, to two decimal places; null if either is null."""
    return exact.hundredths_to_millions(profit_in_hundredths())


def has_roi() -> Column:
    """Check whether ROI is defined: revenue is non-null and the budget is positive."""
    return (col("budget_musd") > 0) & col("revenue_musd").isNotNull()


def roi() -> Column:
    """Return the published ROI (revenue / budget, four decimal places); null if undefined."""
    revenue = exact.millions_to_hundredths("revenue_musd")
    budget = exact.millions_to_hundredths("budget_musd")
    return exact.rounded_divide(revenue, when(budget > 0, budget), places=4)


def unrounded_roi() -> Column:
    """Return unrounded revenue / budget for use in statistics; null if undefined."""
    return when(has_roi(), col("revenue_musd") / col("budget_musd"))


def has_money_and_date() -> Column:
    """Check whether budget, revenue and release date are all non-null."""
    return (
        isnotnull("budget_musd") & isnotnull("revenue_musd") & isnotnull("release_date")
    )


def is_loss_making() -> Column:
    """Check whether revenue is below the budget."""
    return col("revenue_musd") < col("budget_musd")


def in_franchise() -> Column:
    """Check whether the film belongs to a franchise; never null."""
    return has_text("belongs_to_collection")


def franchise_type() -> Column:
    """Label the film as ``Franchise`` or ``Standalone``."""
    return when(in_franchise(), FRANCHISE).otherwise(STANDALONE)


def explode_cast_and_directors() -> Column:
    """Explode a film into cast and director rows with distinct ``names`` and a ``directs`` flag."""
    role_structs = (
        struct(
            lit(is_director).alias("directs"),
            split_distinct_names(column).alias("names"),
        )
        for is_director, column in ((False, "cast_names"), (True, "director"))
    )
    return inline(array(*role_structs))


def id_with_highest(amount: Column) -> Column:
    """Aggregate to the film id with the highest non-null amount in hundredths; lowest id on ties.

    The amount and id are packed into one decimal so that Spark uses hash aggregation. A struct
    would force sort-based aggregation, which takes about twice as long.
    """
    key = exact.sort_key(amount)
    id_range = lit(Decimal(2**64))
    return (F.max(key) * id_range - F.max(key * id_range - col("id"))).cast("long")
