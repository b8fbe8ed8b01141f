"""Parsing of API responses into typed, nested raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    when,
)

from filmledger.functions.responses import parse_object_id, parse_film, succeeded
from filmledger.operators.latest import latest_per_key
from filmledger.schemas import FILM, RECORD_ORDER
from filmledger.sources.scratch import materialize


def get_valid_documents(responses: DataFrame) -> DataFrame:
    """Return the successful responses whose ``body`` is a JSON object, with its film ``id``.

    The response id becomes the ``record_id``. Bodies remain strings so that callers can filter or
    deduplicate first and fully parse only the remaining rows.
    """
    return (
        _validate_responses(responses)
        .filter("is_readable")
        .select("record_id", "fetched_at", "id", "body")
    )


def with_film_fields(documents: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` column and replace it with the 28 film fields.

    Missing or null credit lists become empty arrays. An existing ``id`` column is preserved, so
    data already partitioned by it does not need another shuffle.
    """
    fields = {name: col(f"film.{name}") for name in FILM.fieldNames()}
    for credit_type in ("cast", "crew"):
        fields[f"{credit_type}_raw"] = coalesce(f"film.credits.{credit_type}", array())
    if "id" in documents.columns:
        fields["id"] = col("id")
    passthrough_cols = [
        name for name in documents.columns if name not in ("id", "body")
    ]
    parsed = documents.withColumn("film", _evaluate_once(parse_film("body")))
    return parsed.select(
        *passthrough_cols, *(field.alias(name) for name, field in fields.items())
    )


def build_raw_records(responses: DataFrame) -> DataFrame:
    """Build one raw record per film from its latest document. Null ids form a single group."""
    return with_film_fields(latest_records(get_valid_documents(responses)))


class ClassifiedResponses:
    """Successful responses, validated and deduplicated in a single pass shared by both outputs.

    The latest document per film and all malformed bodies are materialized. The data is partitioned
    by ``has_id``, so reading the malformed rows does not scan the film documents.
    """

    def __init__(self, responses: DataFrame) -> None:
        malformed_id = when(~col("is_readable"), col("record_id"))
        keys = {"has_id": isnotnull("id"), "unreadable": malformed_id}
        keyed = _validate_responses(responses).withColumns(keys)
        # With has_id as the first key, rows are already ordered for the partitioned write.
        latest = latest_per_key(keyed, ["has_id", "id", "unreadable"], RECORD_ORDER)
        self._rows = materialize(latest, "has_id")

    def records(self) -> DataFrame:
        """Return the same rows as ``build_raw_records``."""
        documents = self._rows.filter("is_readable")
        return with_film_fields(
            documents.select("record_id", "fetched_at", "id", "body")
        )

    def unreadable(self) -> DataFrame:
        """Return the distinct successful responses whose body is not a valid JSON object."""
        malformed = self._rows.filter("NOT has_id AND NOT is_readable")
        response_id = col("record_id").alias("response_id")
        return malformed.select(response_id, "movie_id", "fetched_at", "body")


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each id. Null ids form a single group."""
    return latest_per_key(records, ["id"], RECORD_ORDER)


def get_latest_films(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``id`` and the given columns from the latest record for each non-null id.

    The columns are projected before deduplication to minimise the data shuffled.
    """
    projected = records.filter(col("id").isNotNull()).select(
        "id", *RECORD_ORDER, *columns
    )
    return latest_records(projected).drop(*RECORD_ORDER)


def with_summary_columns(records: DataFrame) -> DataFrame:
    """Add flat summaries of nested fields: the collection name and genre, cast and crew counts."""
    return records.withColumns(
        {
            "collection_name": col("belongs_to_collection.name"),
            "genre_count": array_size("genres.name"),
            "cast_count": array_size("cast_raw.id"),
            "crew_count": array_size("crew_raw.id"),
        }
    )


def credit_values(
    field: str, credit_cols: tuple[str, ...] = ("cast_raw", "crew_raw")
) -> Column:
    """Extract a field from every entry in the credit arrays into a single array; never null."""
    return concat(*(coalesce(f"{column}.{field}", array()) for column in credit_cols))


def _validate_responses(responses: DataFrame) -> DataFrame:
    """Return successful responses with an ``is_readable`` flag and the ``id`` from the body."""
    parsed = responses.filter(succeeded()).withColumn(
        "object", _evaluate_once(parse_object_id("body"))
    )
    return parsed.select(
        col("response_id").alias("record_id"),
        "movie_id",
        "fetched_at",
        isnotnull("object").alias("is_readable"),
        "object.id",
        "body",
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark cannot inline it into later steps."""
    return explode(array(expr))
