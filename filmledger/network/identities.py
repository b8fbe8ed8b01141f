"""Entity resolution for names in the flat catalogue, which has no person ids.

Spellings are merged when they differ only in whitespace, case or Unicode form. A name is split
into namesakes when most of its films fall into separate collaborator clusters, each of which is
too well established to be explained by guest appearances.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
    year,
)

from filmledger.functions import exact
from filmledger.functions.text import pieces, normalise_whitespace
from filmledger.network.circles import cluster_credits_by_collaborators
from filmledger.operators.skew import Salting, broadcast_if_small, salted_join
from filmledger.sources.scratch import keeps_only_its_result, materialize

_ROLE_COLUMNS = {"cast": "cast_names", "director": "director"}


@keeps_only_its_result
def resolve_people(films: DataFrame) -> DataFrame:
    """Resolve credits to people, returning one row per film, ``role`` and ``credited`` name.

    A person is identified by ``person_name``, their most frequent spelling, and a 1-based
    ``namesake`` number. A credit is ``doubtful`` if its name has separate clusters that are too
    weak to justify a split, or if its name is split and the credit is in none of the namesakes'
    clusters. In the latter case it is assigned to the namesake with the most films in the film's
    language group, falling back to the namesake with the most films overall.
    """
    mentions = _with_canonical_names(_extract_mentions(films))
    credits, clusters = cluster_credits_by_collaborators(mentions, films)
    assignments = materialize(
        _assign_credits_to_namesakes(
            credits, materialize(_label_namesake_clusters(clusters))
        )
    )
    resolved = mentions.join(broadcast_if_small(assignments), ["id", "person"], "left")
    return resolved.select(
        "id", "role", "credited", "person_name", "namesake", "doubtful"
    ).fillna({"namesake": 1, "doubtful": False})


def compute_career_totals(films: DataFrame, resolved_credits: DataFrame) -> DataFrame:
    """Aggregate film counts, revenue and active years per resolved person.

    Each film counts once per person, even if they have several roles in it.
    """
    person_keys = ["person_name", "namesake"]
    person_films = resolved_credits.groupBy("id", *person_keys).agg(
        *(bool_or(col("role") == role).alias(f"as_{role}") for role in _ROLE_COLUMNS)
    )
    return (
        person_films.join(films, "id")
        .groupBy(*person_keys)
        .agg(
            count("*").alias("films"),
            count_if("as_cast").alias("acted_in"),
            count_if("as_director").alias("directed"),
            exact.total(exact.millions_to_hundredths("revenue_musd")).alias(
                "total_revenue_musd"
            ),
            year(F.min("release_date")).alias("first_year"),
            year(F.max("release_date")).alias("last_year"),
        )
    )


def _extract_mentions(films: DataFrame) -> DataFrame:
    role_structs = [
        struct(lit(role).alias("role"), array_distinct(pieces(column)).alias("names"))
        for role, column in _ROLE_COLUMNS.items()
    ]
    return films.select("id", inline(array(*role_structs))).select(
        "id", "role", explode("names").alias("credited")
    )


def _with_canonical_names(mentions: DataFrame) -> DataFrame:
    """Drop blank names and add the canonical ``person_name`` and its surrogate key, ``person``."""
    # The generated ids depend on row order, so materialize them before any downstream read.
    spellings = materialize(
        mentions.groupBy("credited")
        .count()
        .withColumn("number", monotonically_increasing_id())
    )
    salting = Salting.of_sizes(spellings, ["credited"], "count")
    # The lookup grows with the catalogue. A shuffle hash join avoids sorting all mentions by name.
    name_lookup = _build_canonical_name_lookup(spellings).hint("shuffle_hash")
    joined = materialize(salting.join(salting.scatter(mentions), name_lookup))
    return joined.withColumn("person_name", coalesce("respelt", "credited"))


def _build_canonical_name_lookup(spellings: DataFrame) -> DataFrame:
    """Map each non-blank credited name to the id of its most frequent spelling variant.

    ``respelt`` holds that canonical spelling, or null if it equals the credited name.
    """
    spellings = spellings.withColumn("tidy", normalise_whitespace("credited")).filter(
        col("tidy") != ""
    )
    # Break frequency ties by preferring precomposed characters, then uppercase.
    variant_window = Window.partitionBy(collate("tidy", "UNICODE_CI")).orderBy(
        desc("count"), length("tidy"), "tidy"
    )
    name_lookup = spellings.select(
        "credited",
        first("tidy").over(variant_window).alias("respelt"),
        first("number").over(variant_window).alias("person"),
    )
    return name_lookup.withColumn("respelt", nullif("respelt", "credited"))


def _label_namesake_clusters(clusters: DataFrame) -> DataFrame:
    """Return the clusters of ambiguous names, with a ``namesake`` for each distinct person."""
    name_window = Window.partitionBy("person")

    def splits_name(is_selected: Column) -> Column:
        selected_film_count = F.sum(when(is_selected, col("films"))).over(name_window)
        return (count_if(is_selected).over(name_window) > 1) & (
            2 * selected_film_count >= col("films_of_name")
        )

    is_firm = col("is_firm")
    cluster_rank = count_if(is_firm).over(
        name_window.orderBy(asc_nulls_last("since"), "circle")
    )
    namesake = when(is_firm & splits_name(is_firm), cluster_rank.cast("int"))
    labelled = clusters.withColumns(
        {"namesake": namesake, "divide": splits_name(lit(True))}
    )
    return labelled.filter("divide")


def _assign_credits_to_namesakes(credits: DataFrame, clusters: DataFrame) -> DataFrame:
    priority = when(isnotnull("namesake"), struct("films", -col("namesake")))
    top_namesake = max_by("namesake", priority)
    lookup_specs = [
        (["person"], "overall", "inner"),
        (["person", "language"], "in_language", "left"),
        (["person", "circle"], "own", "left"),
    ]
    for keys, output_col, how in lookup_specs:
        credits = salted_join(
            credits,
            clusters.groupBy(*keys).agg(top_namesake.alias(output_col)),
            keys,
            how,
        )
    namesake = coalesce("own", "in_language", "overall").alias("namesake")
    return credits.select("id", "person", namesake, isnull("own").alias("doubtful"))
