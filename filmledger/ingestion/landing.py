"""Landing zone for documents delivered as JSON Lines files.

Each line is ``{"response_id": ..., "body": "..."}``. The document is stored as a string inside this
envelope, so a truncated or multiline document cannot corrupt adjacent records, and the files remain
splittable across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filmledger.functions.responses import is_json_object, succeeded
from filmledger.ingestion.records import with_film_fields
from filmledger.sources.scratch import materialize
from filmledger.sources.tables import VersionedTable

_ENVELOPE_SCHEMA = "response_id bigint, body string"


@dataclass(frozen=True)
class LandedDocuments:
    """Parsed films and malformed documents from a landing folder, deduplicated by response id."""

    films: DataFrame
    unreadable: DataFrame


def land_bodies(responses: DataFrame, folder: str) -> None:
    """Append the bodies of all successful responses to the landing folder."""
    responses.filter(succeeded()).select("response_id", "body").write.mode(
        "append"
    ).json(folder)


def load_landed(
    spark: SparkSession, folder: str, quarantine: VersionedTable
) -> LandedDocuments:
    """Parse landed documents with the fixed film schema and quarantine the malformed ones."""
    landed = (
        spark.read.schema(_ENVELOPE_SCHEMA).json(folder).dropDuplicates(["response_id"])
    )
    validated = materialize(landed.withColumn("is_readable", is_json_object("body")))
    return LandedDocuments(
        films=with_film_fields(validated.filter("is_readable").select(*landed.columns)),
        unreadable=quarantine.replace(
            validated.filter("NOT is_readable").select(*landed.columns)
        ),
    )
