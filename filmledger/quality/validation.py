"""Schema, primary key and data-quality validation for the published catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    size,
    trim,
    when,
    zeroifnull,
)

from filmledger.functions.text import split_distinct_names, has_text, pieces
from filmledger.schemas import CATALOG, MAX_RATING


class InvalidCatalogError(ValueError):
    """Raised when a table violates the catalogue's schema or primary key constraint."""


def validate_structure(films: DataFrame) -> None:
    """Raise unless the table matches the catalogue schema and its ids are unique and non-null."""
    expected = {field.name: field.dataType.simpleString() for field in CATALOG}
    actual = dict(films.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'missing')}, but should be {expected.get(name, 'absent')}"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise InvalidCatalogError("; ".join(mismatches))
    row_count, non_null_count, distinct_count = films.agg(
        count("*"), count("id"), count_distinct("id")
    ).first()
    if distinct_count < row_count:
        raise InvalidCatalogError(
            f"{row_count - non_null_count} rows lack an id and {non_null_count - distinct_count} repeat one"
        )


def find_rule_violations(films: DataFrame) -> DataFrame:
    """Return one row per film and violated data-quality rule."""
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in _rules().items())
    )
    return films.select("id", explode(violations).alias("rule"), "title").dropna(
        subset="rule"
    )


def _rules() -> dict[str, Column]:
    budget = col("budget_musd")
    rating = col("vote_average")
    cast_count = when(col("cast_names") == "", 0).otherwise(
        array_size(pieces("cast_names"))
    )
    genre_count = array_size(F.filter(pieces("genres"), has_text))
    return {
        "blank_title": trim("title") == "",
        "negative_money": (budget < 0) | (col("revenue_musd") < 0),
        "zero_budget": budget == 0,
        "bad_runtime": col("runtime") <= 0,
        "rating_out_of_range": ~rating.between(0, MAX_RATING),
        "rating_without_votes": rating.isNotNull() & (zeroifnull("vote_count") <= 0),
        "no_release_date": col("release_date").isNull(),
        "cast_size_mismatch": col("cast_size") != cast_count,
        "repeated_genre": genre_count > size(split_distinct_names("genres")),
    }
