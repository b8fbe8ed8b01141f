"""Column expressions for classifying HTTP statuses and parsing JSON response bodies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from filmledger.schemas import FILM_DOCUMENT

NOT_FOUND = 404
RATE_LIMITED = 429

# Spark accepts single quotes and NaN by default, but neither is valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "filmledger_end_of_body"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def succeeded() -> Column:
    """Check whether the HTTP status is 2xx; never null."""
    return col("http_status").isNotNull() & col("http_status").between(200, 299)


def rate_limited() -> Column:
    """Check whether the call was rate limited (HTTP 429); never null."""
    return col("http_status").eqNullSafe(RATE_LIMITED)


def not_found() -> Column:
    """Check whether the film was not found (HTTP 404); never null."""
    return col("http_status").eqNullSafe(NOT_FOUND)


def retryable() -> Column:
    """Check whether the call is retryable: no response, rate limited or a server error."""
    return invites_retry(col("http_status"))


def invites_retry(status: Column) -> Column:
    """Apply the ``retryable`` check to any HTTP status column."""
    return status.isNull() | (status == RATE_LIMITED) | (status >= 500)


def downloaded() -> Column:
    """Check whether the call succeeded and returned a valid JSON object; never null."""
    return succeeded() & is_json_object("body")


def is_json_object(text: Column | str) -> Column:
    """Check whether the entire string is a single well-formed JSON object; never null."""
    return _parse_strict_object(text).isNotNull()


def parse_object_id(text: Column | str) -> Column:
    """Parse a JSON object into a struct with its nullable integer ``id``; null if malformed."""
    return _parse_strict_object(text, "id:bigint")


def _parse_strict_object(text: Column | str, *fields: str) -> Column:
    """Parse the given fields, returning null unless the string is exactly one JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input
    is wrapped in an array and followed by a sentinel element, which the parser only reaches if
    nothing comes in between. The sentinel holds a hash of the input, so the input cannot spoof it.
    Other fields are validated and skipped, which is cheaper than parsing a full film document.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["),
        text,
        lit(f',{{"{_END_SENTINEL}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    fields_ddl = ",".join([*fields, f"{_END_SENTINEL}:bigint"])
    parsed = from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(entries: Column) -> Column:
        is_valid = (array_size(entries) == 2) & (
            get(entries, 1)[_END_SENTINEL] == checksum
        )
        return when(is_valid, get(entries, 0))

    # Bind the result to a lambda argument so the JSON is parsed once, not once per reference.
    return transform(array(parsed), unwrap_if_valid)[0]


def parse_film(text: Column | str) -> Column:
    """Parse a JSON object with the film schema. A type mismatch nulls only the affected field."""
    return from_json(text, FILM_DOCUMENT, _STRICT_JSON_OPTIONS)


def top_level_json_types(text: Column | str) -> Column:
    """Return each top-level key and its JSON type as ``(field, kind)``, in document order.

    When parsed as strings, "1" and the number 1 are indistinguishable. Every JSON string is
    therefore prefixed with ``s``, so that the first character of a value identifies its type.
    """
    prefixed = regexp_replace(text, _JSON_STRING, '"s$1"')
    entries = map_entries(
        from_json(prefixed, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    return transform(
        entries,
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("field"),
            _json_type_from_first_char(left(entry["value"], lit(1))).alias("kind"),
        ),
    )


def _json_type_from_first_char(first_char: Column) -> Column:
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
