"""Recurring actor-director and co-star pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, explode, lit, size, struct

from filmledger.functions import exact
from filmledger.functions.films import explode_cast_and_directors
from filmledger.functions.text import SEPARATOR, split_distinct_names, pieces
from filmledger.operators.pairs import recurring_meetings
from filmledger.operators.skew import salted_join
from filmledger.sources.scratch import materialize


def find_actor_director_cooccurrences(films: DataFrame, min_films: int) -> DataFrame:
    """Return the shared films of candidate actor-director pairs that may reach ``min_films``.

    The actor is ``member_a``. Each person's largest films by credit count are left out of candidate
    generation (prefix filtering), which avoids a pair explosion on films with many credits.
    """
    film_cols = {
        "group": col("id"),
        "group_size": size(pieces(concat_ws(SEPARATOR, "cast_names", "director"))),
        "weight": lit(1),
        "revenue": exact.millions_to_hundredths("revenue_musd"),
        "rating": col("vote_average"),
    }
    credits = (
        films.withColumns(film_cols)
        .select(*film_cols, explode_cast_and_directors())
        .select(*film_cols, "directs", explode("names").alias("name"))
        .select(*film_cols, struct("directs", "name").alias("member"))
    )
    return recurring_meetings(credits, min_films, on_first_side=~col("member.directs"))


def actor_director_pairs(films: DataFrame, min_films: int = 2) -> DataFrame:
    """Aggregate actor-director pairs with at least ``min_films`` shared films.

    ``share_of_director`` is the fraction of the director's films that feature the actor.
    """
    pair_stats = materialize(
        find_actor_director_cooccurrences(films, min_films)
        .groupBy(
            col("member_a.name").alias("actor"),
            col("member_b.name").alias("director_name"),
        )
        .agg(
            count("*").alias("films"),
            exact.total("revenue").alias("total_revenue_musd"),
            avg("rating").alias("mean_rating"),
        )
        .filter(col("films") >= min_films)
    )
    director_credits = films.select(
        explode(split_distinct_names("director")).alias("director_name")
    )
    director_share = (col("films") / col("count")).alias("share_of_director")
    director_film_counts = director_credits.groupBy("director_name").count()
    return salted_join(pair_stats, director_film_counts, ["director_name"]).select(
        *pair_stats.columns, director_share
    )


def aggregate_costar_pairs(films: DataFrame, min_films: int = 3) -> DataFrame:
    """Aggregate revenue and release dates for actor pairs with at least ``min_films`` shared films.

    Films with an identical cast, such as the parts of a serial, are pre-aggregated so that their
    pairs are generated only once.
    """
    cast_totals = films.groupBy("cast_names").agg(
        F.min("id").alias("group"),
        count("*").alias("weight"),
        F.sum(exact.millions_to_hundredths("revenue_musd")).alias("revenue"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    cast_members = (
        materialize(cast_totals)
        .withColumn("group_size", size(pieces("cast_names")))
        .withColumn("member", explode(split_distinct_names("cast_names")))
        .drop("cast_names")
    )
    return (
        recurring_meetings(cast_members, min_films)
        .groupBy(col("member_a").alias("actor_a"), col("member_b").alias("actor_b"))
        .agg(
            F.sum("weight").alias("films"),
            exact.total("revenue").alias("total_revenue_musd"),
            F.min("first_release").alias("first_release"),
            F.max("last_release").alias("last_release"),
        )
        .filter(col("films") >= min_films)
    )
