"""Cluster each person name's credits into sets of films connected by recurring links.

A link (``tie``) is a collaborator, company or franchise that shares several of the name's films,
far more than expected by chance. Very prolific people and big studios therefore never form links.
The resulting cluster is stored in the ``circle`` column.

There are several times as many co-occurrences as credits, so each entity is encoded compactly as a
``member``: a single integer that packs its kind and the id of its name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from filmledger.functions.films import in_franchise
from filmledger.functions.text import split_distinct_names
from filmledger.operators.components import connected_components
from filmledger.operators.pairs import recurring_meetings
from filmledger.operators.skew import Salting, lookup_join, salted_join
from filmledger.sources.scratch import keeps_only_its_result, materialize

_NAME, _COLLABORATOR, _COMPANY, _FRANCHISE = range(4)
_ENTITY_ID_BITS = 60
_FIRST_BRAND_ID = 1 << (_ENTITY_ID_BITS - 1)
# A name needs at least two clusters of two films each to be split.
_MIN_FILMS = 4
_MIN_LIFT = 20
# Treat smaller catalogues as a sample of this many films, making co-occurrences more significant.
_MIN_POPULATION_SIZE = 2_000


def cluster_credits_by_collaborators(
    credits: DataFrame, films: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the credits of names that may have multiple clusters, and a summary of each cluster.

    ``credits`` must be materialized, with columns ``id``, ``person_name`` and ``person``, a unique
    id for the name in [0, 2^59). Each distinct ``id`` and ``person`` pair is returned with the
    film's ``language`` and its cluster (``circle``), if any. ``is_firm`` marks clusters with enough
    evidence to represent a separate career.
    """
    brands = _extract_brands(films, credits)
    credits = materialize(credits.select("id", "person").distinct())
    people = credits.select(
        "id", _encode_member(lit(_COLLABORATOR), col("person")).alias("entry")
    )
    entries = people.union(brands)
    careers = materialize(_aggregate_careers(entries))
    links = _build_links(
        _find_significant_pairs(
            entries, careers, max(films.count(), _MIN_POPULATION_SIZE)
        )
    )
    candidates = careers.filter(_decode_member_kind("member") == _NAME).select(
        _decode_entity_id("member").alias("person"), "films_of_name"
    )
    linked_credits = materialize(_aggregate_links_by_credit(links, candidates))
    multi_root_names = materialize(
        _find_names_with_multiple_roots(linked_credits, candidates)
    )
    credits = lookup_join(credits, multi_root_names, ["person"])
    assignments = _assign_credit_clusters(
        materialize(
            lookup_join(linked_credits, multi_root_names.select("person"), ["person"])
        )
    )
    film_details = films.select(
        "id",
        "release_date",
        col("original_language").alias("language"),
        _franchise_key().alias("franchise"),
    )
    credits = credits.join(assignments.hint("shuffle_hash"), ["person", "id"], "left")
    clustered_credits = materialize(
        credits.join(film_details.hint("shuffle_hash"), "id")
    )
    return clustered_credits, _summarise_clusters(clustered_credits)


def _extract_brands(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each film's companies and franchise. A brand matching a person's name reuses its id."""
    companies = explode(split_distinct_names(lower("production_companies")))
    brands = (
        films.select("id", lit(_COMPANY).alias("kind"), companies.alias("name"))
        .union(films.select("id", lit(_FRANCHISE), _franchise_key()))
        .dropna()
    )
    people = credits.select(col("person_name").alias("name"), "person")
    lowercase_people = people.filter(col("name") == lower("name")).distinct()
    brand_names = (
        brands.select("name").distinct().join(lowercase_people, "name", "left")
    )
    entity_id = coalesce("person", monotonically_increasing_id() + _FIRST_BRAND_ID)
    brand_ids = materialize(brand_names.select("name", entity_id.alias("number")))
    entry = _encode_member(col("kind"), col("number")).alias("entry")
    return materialize(salted_join(brands, brand_ids, ["name"]).select("id", entry))


def _aggregate_careers(entries: DataFrame) -> DataFrame:
    """Count each entry's films and assign its ``member`` code.

    People with at least ``_MIN_FILMS`` films become clustering candidates, with kind ``_NAME``.
    """
    is_candidate = (_decode_member_kind("entry") == _COLLABORATOR) & (
        col("films_of_name") >= _MIN_FILMS
    )
    candidate_code = _encode_member(lit(_NAME), _decode_entity_id("entry"))
    return (
        entries.groupBy("entry")
        .agg(count("id").alias("films"), count("*").alias("films_of_name"))
        .withColumn(
            "member", when(is_candidate, candidate_code).otherwise(col("entry"))
        )
    )


def _build_memberships(entries: DataFrame, careers: DataFrame, world: int) -> DataFrame:
    """Return one row per film and member that can form a link. ``world`` is the population size.

    Very prolific people are excluded: even sharing every film with one cannot reach ``_MIN_LIFT``.
    """
    is_prolific = _decode_member_kind("member").isin(_NAME, _COLLABORATOR) & (
        col("films") * _MIN_LIFT > world
    )
    can_link = (col("films") > 1) & ~is_prolific
    # A candidate name appears on both sides of a film's pairs, so it counts twice.
    num_sides = when(_decode_member_kind("member") == _NAME, 2).otherwise(1)
    salting = Salting.of_sizes(careers, ["entry"], "films")
    member = struct(col("member").alias("code"), "films").alias("member")
    return (
        salting.join(salting.scatter(entries), careers.hint("shuffle_hash"))
        .select(col("id").alias("group"), "member", "films")
        .dropna()
        .withColumn("group_size", F.sum(num_sides).over(Window.partitionBy("group")))
        .filter(can_link)
        .select("group", member, "group_size", lit(1).alias("weight"))
    )


@keeps_only_its_result
def _find_significant_pairs(
    entries: DataFrame, careers: DataFrame, world: int
) -> DataFrame:
    """Return each linked candidate-member pair once, with the sorted ``ids`` of their shared films.

    Each member struct includes its film count, which avoids joining the pairs back to ``careers``.
    """
    memberships = materialize(_build_memberships(entries, careers, world))
    pair_keys = ["member_a", "member_b"]
    expected_count = col("member_a.films") / world * col("member_b.films")
    min_count = greatest(ceil(_MIN_LIFT * expected_count), lit(2)).alias("needed")
    is_candidate = _decode_member_kind("member.code") == _NAME
    return (
        recurring_meetings(memberships, 2, is_candidate, on_second_side=lit(True))
        .select(*(col(key)["code"].alias(key) for key in pair_keys), min_count, "group")
        .filter(_decode_entity_id("member_a") != _decode_entity_id("member_b"))
        # A pair's rows are spread across tasks, so partial aggregation would only grow the shuffle.
        .repartition(*pair_keys)
        .groupBy(*pair_keys, "needed")
        .agg(sort_array(collect_list("group")).alias("ids"))
        .filter(size("ids") >= col("needed"))
        .select(*pair_keys, "ids")
    )


def _build_links(pairs: DataFrame) -> DataFrame:
    """Return one row per candidate ``person`` and ``tie``, with the ``ids`` of their shared films."""
    swapped = pairs.filter(_decode_member_kind("member_b") == _NAME).select(
        "member_b", "member_a", "ids"
    )
    return pairs.union(swapped).select(
        _decode_entity_id("member_a").alias("person"),
        col("member_b").alias("tie"),
        "ids",
    )


def _aggregate_links_by_credit(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Aggregate links to one row per linked credit, with the statistics needed for clustering.

    These are the link count (``ties``), the minimum and maximum non-franchise partner, and
    ``starts``, the set of each link's lowest film id. Links that start at the same film are
    connected through it, so one start represents them all. The lowest start is the credit's root
    (``origin``).
    """
    # Each link is shuffled as one row, except that links of hot keys are sharded by film.
    is_hot = Salting.of_sizes(candidates, ["person"], "films_of_name").is_hot()
    parts = when(is_hot, transform("ids", lambda film_id: array(film_id)))
    return (
        links.select(
            "person",
            when(_decode_member_kind("tie") != _FRANCHISE, col("tie")).alias("partner"),
            col("ids")[0].alias("start"),
            explode(parts.otherwise(array("ids"))).alias("part"),
        )
        .withColumn("shard", when(is_hot, col("part")[0]))
        .repartition("person", "shard")
        .withColumn("id", explode("part"))
        .groupBy("person", "shard", "id")
        .agg(
            count("*").alias("ties"),
            F.min("partner").alias("lowest_partner"),
            F.max("partner").alias("highest_partner"),
            collect_set("start").alias("starts"),
            F.min("start").alias("origin"),
        )
        .drop("shard")
    )


def _find_names_with_multiple_roots(
    linked_credits: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidates with more than one credit that is its own ``origin``.

    Only these can have multiple clusters, as a cluster's lowest film id is always its own origin.
    """
    root_counts = (
        linked_credits.filter(col("id") == col("origin")).groupBy("person").count()
    )
    return candidates.join(root_counts.filter(col("count") > 1), "person", "left_semi")


def _assign_credit_clusters(linked_credits: DataFrame) -> DataFrame:
    """Add each linked credit's cluster (``circle``), identified by the cluster's lowest film id."""
    starts = linked_credits.withColumn("start", explode("starts"))
    components = connected_components(
        starts.select(
            struct("person", "start").alias("member"),
            struct("person", "origin").alias("group"),
        ).distinct()
    )
    clusters = components.select("member.*", "component.start").toDF(
        "person", "origin", "circle"
    )
    return salted_join(
        linked_credits.drop("starts"), clusters, ["person", "origin"]
    ).drop("origin")


def _summarise_clusters(clustered_credits: DataFrame) -> DataFrame:
    """Aggregate credits to one row per cluster.

    ``is_firm`` requires at least three engagements and two non-franchise links, as smaller clusters
    are mostly coincidental. An engagement is a standalone film or an entire franchise. ``language``
    is the most frequent language, with each film weighted by its link count.
    """
    cluster_keys = ["person", "circle"]
    engagement = coalesce("franchise", col("id").cast("string"))
    window_cols = {
        "engagement": dense_rank().over(
            Window.partitionBy(*cluster_keys).orderBy(engagement)
        ),
        "votes": F.sum("ties").over(Window.partitionBy(*cluster_keys, "language")),
    }
    language_order = when(isnotnull("language"), struct(-col("votes"), "language"))
    has_multiple_partners = ~F.min("lowest_partner").eqNullSafe(
        F.max("highest_partner")
    )
    return (
        clustered_credits.filter(isnotnull("circle"))
        .repartition(*cluster_keys)
        .withColumns(window_cols)
        .groupBy("person", "films_of_name", "circle")
        .agg(
            count_distinct("id").alias("films"),
            F.min("release_date").alias("since"),
            min_by("language", language_order).alias("language"),
            ((F.max("engagement") >= 3) & has_multiple_partners).alias("is_firm"),
        )
    )


def _franchise_key() -> Column:
    return when(in_franchise(), lower(trim("belongs_to_collection")))


def _encode_member(kind: Column, number: Column) -> Column:
    return shiftleft(kind.cast("long"), _ENTITY_ID_BITS) + number


def _decode_member_kind(member: str) -> Column:
    return shiftright(member, _ENTITY_ID_BITS)


def _decode_entity_id(member: str) -> Column:
    return col(member).bitwiseAND((1 << _ENTITY_ID_BITS) - 1)
