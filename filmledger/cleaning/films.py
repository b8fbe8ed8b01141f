"""Clean raw records into the flat catalogue of released films.

Records are flattened, normalised and validated row by row before being deduplicated to the latest
record per film, so the only shuffle carries names rather than full credit arrays. Each step skips
output columns whose source columns are missing.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, isnotnull, when, zip_with

from filmledger.functions import exact
from filmledger.functions.dates import parse_date
from filmledger.functions.text import has_text, is_placeholder, join_names
from filmledger.operators.latest import latest_per_key
from filmledger.schemas import CATALOG, RECORD_ORDER

log = logging.getLogger(__name__)

RELEASED = "Released"
DIRECTOR = "Director"
MIN_KNOWN_VALUES = 10

# Columns that count towards MIN_KNOWN_VALUES: the catalogue schema plus three unpublished columns.
_COMPLETENESS_COLUMNS = (
    *CATALOG.fieldNames(),
    "status",
    "backdrop_path",
    "origin_country",
)
_REQUIRED_COLUMNS = ("id", "title", "status")


class _ColumnRule(NamedTuple):
    """A rule that derives the ``target`` column by applying ``make`` to the ``sources`` columns."""

    target: str
    make: Callable[..., Column]
    sources: list[str]


def _extract_name(entry: Column) -> Column:
    return entry["name"]


def _names(entries: Column) -> Column:
    return join_names(entries["name"])


def _join_english_names(languages: Column) -> Column:
    return join_names(languages["english_name"])


def _count_credits(credits: Column) -> Column:
    # Count only the names (nulls included) so the scan can prune the other nested fields.
    return array_size(credits["name"])


def director_names(crew: Column) -> Column:
    """Return the array of crew names with non-directors replaced by null."""
    return zip_with(
        crew["name"], crew["job"], lambda name, job: when(job == DIRECTOR, name)
    )


def _join_directors(crew: Column) -> Column:
    return join_names(director_names(crew))


def _to_date(written: Column) -> Column:
    return parse_date(written.cast("string"))


def _to_double(value: Column) -> Column:
    return value.try_cast("double")


def _null_if_zero(amount: Column) -> Column:
    return when(_to_double(amount) != 0, amount)


def _to_millions(dollars: Column) -> Column:
    return exact.dollars_to_millions(_null_if_zero(dollars).try_cast("long"))


def _null_if_no_votes(average: Column, votes: Column) -> Column:
    return when(~votes.eqNullSafe(0), average)


def _null_if_blank_or_placeholder(text: Column) -> Column:
    return when(has_text(text) & ~is_placeholder(text), text)


_FLATTEN_RULES = (
    _ColumnRule("belongs_to_collection", _extract_name, ["belongs_to_collection"]),
    _ColumnRule("genres", _names, ["genres"]),
    _ColumnRule("production_companies", _names, ["production_companies"]),
    _ColumnRule("production_countries", _names, ["production_countries"]),
    _ColumnRule("spoken_languages", _join_english_names, ["spoken_languages"]),
    _ColumnRule("cast_names", _names, ["cast_raw"]),
    _ColumnRule("cast_size", _count_credits, ["cast_raw"]),
    _ColumnRule("director", _join_directors, ["crew_raw"]),
    _ColumnRule("crew_size", _count_credits, ["crew_raw"]),
)
_NORMALISE_RULES = (
    _ColumnRule("release_date", _to_date, ["release_date"]),
    _ColumnRule("budget_musd", _to_millions, ["budget"]),
    _ColumnRule("revenue_musd", _to_millions, ["revenue"]),
    _ColumnRule("runtime", _null_if_zero, ["runtime"]),
    _ColumnRule("popularity", _to_double, ["popularity"]),
    _ColumnRule("vote_average", _null_if_no_votes, ["vote_average", "vote_count"]),
    _ColumnRule("overview", _null_if_blank_or_placeholder, ["overview"]),
    _ColumnRule("tagline", _null_if_blank_or_placeholder, ["tagline"]),
)


def _apply_rules(rules: tuple[_ColumnRule, ...], df: DataFrame) -> DataFrame:
    available_columns = set(df.columns)
    applicable_rules = [
        rule for rule in rules if available_columns.issuperset(rule.sources)
    ]
    return df.withColumns(
        {rule.target: rule.make(*map(col, rule.sources)) for rule in applicable_rules}
    )


def flatten(records: DataFrame) -> DataFrame:
    """Flatten nested fields into ``|``-delimited names and add cast and crew counts."""
    return _apply_rules(_FLATTEN_RULES, records).drop("cast_raw", "crew_raw")


def normalise(flat_records: DataFrame) -> DataFrame:
    """Parse dates, convert amounts to millions, and replace missing-value sentinels with null.

    Unparseable dates, zero amounts or runtimes, ratings without votes and placeholder text all
    become null.
    """
    return _apply_rules(_NORMALISE_RULES, flat_records).drop("budget", "revenue")


def is_released_with_title() -> Column:
    """Return a predicate matching released films with a title, for raw or flattened records."""
    return (col("status") == RELEASED) & col("title").isNotNull()


def validate_records(
    records: DataFrame, min_known_values: int = MIN_KNOWN_VALUES
) -> DataFrame:
    """Convert records to the catalogue schema and apply row-level validation.

    Adds ``non_null_values`` and ``flaw``, the rejection reason, which is null for valid records.
    """
    missing_columns = [
        name for name in _REQUIRED_COLUMNS if name not in records.columns
    ]
    if missing_columns:
        raise ValueError(
            f"records cannot be cleaned without the columns {', '.join(missing_columns)}"
        )
    normalised = normalise(flatten(records))
    non_null_count = sum(
        isnotnull(name).cast("int")
        for name in _existing_columns(normalised, _COMPLETENESS_COLUMNS)
    )
    rejection_reason = (
        when(col("title").isNull(), "null_title")
        .when(col("non_null_values") < min_known_values, "too_sparse")
        .when(~col("status").eqNullSafe(RELEASED), "not_released")
    )
    output_columns = _existing_columns(
        normalised, (*RECORD_ORDER, *CATALOG.fieldNames())
    )
    with_counts = normalised.withColumn("non_null_values", non_null_count)
    return with_counts.select(
        *output_columns, "non_null_values", rejection_reason.alias("flaw")
    )


def validate_latest_records(
    records: DataFrame, min_known_values: int = MIN_KNOWN_VALUES
) -> DataFrame:
    """Validate records and keep the latest per film, even if it is invalid."""
    validated = validate_records(records, min_known_values).filter(
        col("id").isNotNull()
    )
    return latest_per_key(validated, ["id"], _existing_columns(validated, RECORD_ORDER))


def select_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, projected to the catalogue columns."""
    return validated.filter(col("flaw").isNull()).select(
        *_existing_columns(validated, CATALOG.fieldNames())
    )


def clean(
    records: DataFrame,
    min_known_values: int = MIN_KNOWN_VALUES,
    ids_are_unique: bool = False,
) -> DataFrame:
    """Build the catalogue of films whose latest record is released, titled and not too sparse.

    Set ``ids_are_unique`` to skip the deduplication shuffle when there is already one record per
    film, such as after ingestion.
    """
    if ids_are_unique:
        films = select_valid_records(
            validate_records(records, min_known_values).filter(col("id").isNotNull())
        )
    else:
        films = select_valid_records(validate_latest_records(records, min_known_values))
    for name in CATALOG.fieldNames():
        if name not in films.columns:
            log.warning(
                "the cleaned table lacks %s, which the records do not provide", name
            )
    return films


def _existing_columns(df: DataFrame, names: tuple[str, ...] | list[str]) -> list[str]:
    return [name for name in names if name in df.columns]
