"""Normalise genres, companies, franchises, countries and languages into entity and link tables.

The catalogue's concatenated names drop the API's keys, which merges companies that share a name
and splits a renamed company in two. These tables preserve the keys.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    transform,
    trim,
)

from filmledger.ingestion.records import get_latest_films
from filmledger.sources.publish import publish
from filmledger.sources.scratch import Workspace

ENTITY_KEY = ["kind", "entity_key"]


class EntityTables(NamedTuple):
    """The entity dimension (with ``name`` and ``films`` count) and the film-entity link table."""

    entities: DataFrame
    links: DataFrame


def store_entities(records: DataFrame, output_dir: str) -> EntityTables:
    """Overwrite ``entities`` and ``links`` in ``output_dir`` using each film's latest record.

    Each entity gets the name used by the most films, with ties broken lexicographically. A link's
    ``position`` is the entity's first position in the film's array. Null keys are skipped.
    """
    all_entries = concat(
        _entity_entries("genre", col("genres"), "id", "name"),
        _entity_entries("company", col("production_companies"), "id", "name"),
        _entity_entries("franchise", array("belongs_to_collection"), "id", "name"),
        _entity_entries("country", col("production_countries"), "iso_3166_1", "name"),
        _entity_entries(
            "language", col("spoken_languages"), "iso_639_1", "english_name"
        ),
    )
    exploded = get_latest_films(records, all_entries.alias("entries")).select(
        "id", inline("entries")
    )
    min_position = F.min("position").alias("position")
    with Workspace(records.sparkSession) as workspace:
        entity_names = workspace.store(
            exploded.dropna(subset="entity_key")
            .groupBy("id", *ENTITY_KEY, "name")
            .agg(min_position)
        )
        links = entity_names.groupBy("id", *ENTITY_KEY).agg(min_position)
        film_counts = links.groupBy(*ENTITY_KEY).agg(count("*").alias("films"))
        entities = _most_common_names(entity_names).join(
            film_counts, ENTITY_KEY, "right"
        )
        return EntityTables(
            **publish({"entities": entities, "links": links}, output_dir)
        )


def _entity_entries(kind: str, entries: Column, key: str, name_field: str) -> Column:
    def to_entity_struct(entry: Column, index: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            entry[key].cast("string").alias("entity_key"),
            (index + 1).alias("position"),
            trim(entry[name_field]).alias("name"),
        )

    return coalesce(transform(entries, to_entity_struct), array())


def _most_common_names(entity_names: DataFrame) -> DataFrame:
    name_counts = (
        entity_names.filter(col("name") != "").groupBy(*ENTITY_KEY, "name").count()
    )
    most_common_name = F.min(struct(-col("count"), "name"))["name"]
    return name_counts.groupBy(*ENTITY_KEY).agg(most_common_name.alias("name"))
