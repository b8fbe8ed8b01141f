"""String helpers for blank values, placeholders and ``|``-delimited name lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    isnotnull,
    lit,
    regexp_replace,
    rlike,
    split,
    transform,
    trim,
)

SEPARATOR = "|"

# Values that contributors enter in text fields to indicate missing data.
PLACEHOLDERS = ("No Data", "N/A", "n/a", "NA", "None", "none")

# Unicode whitespace plus the four ASCII separator control characters, as in Python's str.strip().
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def has_text(text: Column | str) -> Column:
    """Check whether the string contains a non-space character; false for null."""
    return isnotnull(text) & (trim(text) != "")


def has_visible_text(text: Column | str) -> Column:
    """Check whether the string contains a non-whitespace character; false for null."""
    return isnotnull(text) & ~rlike(text, lit(rf"\A{_WHITE_SPACE}*+\z"))


def is_placeholder(text: Column | str) -> Column:
    """Check whether the trimmed string is one of the ``PLACEHOLDERS``."""
    return trim(text).isin(*PLACEHOLDERS)


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    leading = rf"\A{_WHITE_SPACE}++"
    trailing = rf"(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z"
    return regexp_replace(text, f"{leading}|{trailing}", "")


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, f"{_WHITE_SPACE}+", " "))


def join_names(names: Column) -> Column:
    """Join the non-null names into a string: null for a null array, empty if there are no names."""
    return array_join(names, SEPARATOR)


def pieces(delimited: Column | str) -> Column:
    """Split a delimited string without trimming, keeping blanks and duplicates; null for null."""
    return split(delimited, "\\" + SEPARATOR)


def split_distinct_names(delimited: Column | str) -> Column:
    """Split into distinct, trimmed, non-empty names, preserving order; an empty array for null."""
    trimmed = transform(pieces(coalesce(delimited, lit(""))), lambda name: trim(name))
    return array_distinct(array_remove(trimmed, ""))
