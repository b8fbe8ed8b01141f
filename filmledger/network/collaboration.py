"""Graph metrics for the collaboration network of credited people, linked by shared films."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    desc,
    explode,
)

from filmledger.ingestion.records import credit_values, get_latest_films
from filmledger.operators import walks
from filmledger.operators.components import connected_components
from filmledger.operators.skew import salted_join
from filmledger.sources.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def collaboration_groups(records: DataFrame) -> DataFrame:
    """Return each person's connected component, with its person and film counts."""
    credits = _build_credit_memberships(records, "cast_raw", "crew_raw")
    person_components = connected_components(credits)
    # Everyone credited on a film is in the same component, so count it via one representative.
    films_per_representative = (
        credits.groupBy("group")
        .agg(F.min("member").alias("member"))
        .groupBy("member")
        .count()
    )
    film_counts = (
        person_components.join(films_per_representative, "member")
        .groupBy("component")
        .agg(F.sum("count").alias("films"))
    )
    return salted_join(person_components, film_counts, ["component"]).select(
        col("member").alias("person_id"),
        col("component").alias("component_id"),
        col("size").alias("component_people"),
        col("films").alias("component_films"),
    )


@keeps_only_its_result
def influence_scores(
    records: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank on the bipartite graph of people and films."""
    scores = walks.compute_pagerank(
        _build_credit_memberships(records, "cast_raw", "crew_raw"), steps, damping
    )
    return scores.withColumnsRenamed({"member": "person_id", "groups": "films"})


@keeps_only_its_result
def degrees_of_separation(records: DataFrame) -> DataFrame:
    """Compute each actor's shortest-path distance from the actor with the most films.

    Each shared film is one hop. The distance is null for unreachable actors.
    """
    cast_credits = _build_credit_memberships(records, "cast_raw")
    actors = cast_credits.groupBy("member").agg(count("*").alias("films"))
    source_actor = actors.orderBy(desc("films"), "member").limit(1)
    distances = actors.join(
        walks.compute_shortest_distances(cast_credits, source_actor), "member", "left"
    )
    return distances.withColumnRenamed("member", "person_id")


def _build_credit_memberships(records: DataFrame, *credit_columns: str) -> DataFrame:
    """Extract distinct person (``member``) and film (``group``) pairs from the latest records."""
    person_ids = array_distinct(array_compact(credit_values("id", credit_columns)))
    films = get_latest_films(records, person_ids.alias("people"))
    credits = films.select(explode("people").alias("member"), col("id").alias("group"))
    return materialize(credits)
