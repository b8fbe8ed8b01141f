"""Detection of schema drift in API documents, which parsing with a fixed schema would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
)

from filmledger.functions.responses import downloaded, top_level_json_types
from filmledger.schemas import FILM_DOCUMENT


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the document count and first and last seen times per top-level key and JSON type.

    An expected key that is absent has the kind ``missing``; for duplicate keys, the last occurrence
    is used. There are few distinct schemas, so documents are aggregated by schema before each
    schema is exploded into its keys.
    """
    expected_fields = lit(FILM_DOCUMENT.fieldNames())
    # Default every expected key to missing; any occurrence in the document overrides this.
    defaults = transform(
        expected_fields,
        lambda field: struct(field.alias("field"), lit("missing").alias("kind")),
    )
    summary_cols = ["shape", "responses", "first_seen", "last_seen"]
    return (
        _distinct_document_schemas(responses)
        .select(
            *summary_cols,
            posexplode(concat(defaults, "entries")).alias("place", "entry")
        )
        .groupBy(*summary_cols, "entry.field")
        .agg(max_by("entry.kind", "place").alias("kind"))
        .groupBy(
            "field",
            "kind",
            array_contains(expected_fields, col("field")).alias("expected"),
        )
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _distinct_document_schemas(responses: DataFrame) -> DataFrame:
    """Group documents by top-level ``entries``, using the lowest response id as ``shape`` id."""
    return (
        responses.filter(downloaded())
        .select(
            "response_id", "fetched_at", top_level_json_types("body").alias("entries")
        )
        .distinct()
        .groupBy("entries")
        .agg(
            F.min("response_id").alias("shape"),
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
