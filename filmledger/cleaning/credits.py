"""Explode cast and crew into rows, keeping the person ids that the flat catalogue drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from filmledger.ingestion.records import get_latest_films


def credits(records: DataFrame) -> DataFrame:
    """Return one row per cast or crew entry in each film's latest record.

    ``position`` is the 1-based array index. Null entries are dropped but still occupy a position.
    """
    all_credits = concat(
        _credit_entries("cast", role="character"), _credit_entries("crew", role="job")
    )
    films = get_latest_films(records, all_credits.alias("credits"))
    return films.select("id", inline("credits")).filter(col("kind").isNotNull())


def _credit_entries(kind: str, role: str) -> Column:
    def to_credit_struct(entry: Column, index: Column) -> Column:
        department = entry["department"] if kind == "crew" else lit(None).cast("string")
        fields = struct(
            lit(kind).alias("kind"),
            (index + 1).alias("position"),
            entry["id"].alias("person_id"),
            entry["name"].alias("name"),
            entry[role].alias("role"),
            department.alias("department"),
        )
        return when(entry.isNotNull(), fields)

    return coalesce(transform(f"{kind}_raw", to_credit_struct), array())
