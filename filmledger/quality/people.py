"""Data-quality checks for actors and directors: missing credits and ambiguous names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    size,
    try_divide,
    zeroifnull,
)

from filmledger.cleaning.films import director_names
from filmledger.functions.text import has_text
from filmledger.ingestion.records import credit_values, get_latest_films
from filmledger.operators.skew import Salting
from filmledger.sources.scratch import materialize


def credit_coverage(records: DataFrame) -> DataFrame:
    """Count films with no named actor or director, and unnamed credits, by original language."""
    names = credit_values("name")
    films = get_latest_films(
        records,
        "original_language",
        (_count_non_blank_names(col("cast_raw.name")) == 0).alias("lacks_cast"),
        (_count_non_blank_names(director_names(col("crew_raw"))) == 0).alias(
            "lacks_director"
        ),
        size(names).alias("entries"),
        _count_non_blank_names(names).alias("named"),
    )
    return films.groupBy("original_language").agg(
        count("*").alias("films"),
        count_if("lacks_cast").alias("without_cast"),
        count_if("lacks_director").alias("without_director"),
        F.sum("entries").alias("credits"),
        F.sum(col("entries") - col("named")).alias("unnamed_credits"),
        try_divide(F.sum("named"), F.sum("entries")).alias("named_share"),
    )


def _count_non_blank_names(names: Column) -> Column:
    return zeroifnull(array_size(F.filter(names, has_text)))


def find_name_conflicts(records: DataFrame) -> DataFrame:
    """Return (person_id, name) pairs where the name has multiple ids or the id has multiple names.

    Superseded records are included, since a spelling may have been published and later corrected.
    """
    credits = arrays_zip(credit_values("id"), credit_values("name"))
    pairs = materialize(
        records.filter(col("id").isNotNull())
        .select("id", inline(credits).alias("person_id", "name"))
        .filter(col("person_id").isNotNull() & has_text("name"))
        .groupBy("person_id", "name")
        .agg(count_distinct("id").alias("films"))
    )
    conflicts = pairs
    for key, count_column in (("name", "ids_for_name"), ("person_id", "names_for_id")):
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(count("*").alias(count_column))
            .filter(col(count_column) > 1)
        )
        salting = Salting.measure(pairs, [key])
        conflicts = salting.join(salting.scatter(conflicts), duplicate_keys, "left")
    count_columns = ["ids_for_name", "names_for_id"]
    return (
        conflicts.dropna(how="all", subset=count_columns)
        .fillna(1, subset=count_columns)
        .select("person_id", "name", *count_columns, "films")
    )
