"""Career totals for directors and actors. A film counts in full for each credited person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    posexplode,
    replace,
    year,
)

from filmledger.functions import exact
from filmledger.functions.films import id_with_highest
from filmledger.functions.text import SEPARATOR, split_distinct_names, has_text, pieces
from filmledger.operators.top import top_n


def top_directors(films: DataFrame) -> DataFrame:
    """Aggregate films by exact director name, sorted by total revenue descending."""
    return (
        films.withColumn("director_name", explode(pieces("director")))
        .filter(has_text("director_name"))
        .groupBy("director_name")
        .agg(
            count("*").alias("total_movies"),
            exact.total(exact.millions_to_hundredths("revenue_musd")).alias(
                "total_revenue_musd"
            ),
            exact.mean_score("vote_average", 3).alias("mean_rating"),
        )
        .orderBy(desc_nulls_last("total_revenue_musd"), "director_name")
    )


def director_teams(films: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top directors by revenue, treating a film's co-directors as one team."""
    revenue = exact.millions_to_hundredths("revenue_musd")
    team_stats = (
        films.filter(has_text(replace("director", lit(SEPARATOR))))
        .groupBy(col("director").alias("team"))
        .agg(
            count("*").alias("films"),
            exact.total(revenue).alias("total_revenue_musd"),
            exact.mean(revenue).alias("mean_revenue_musd"),
        )
    )
    order_by = [desc_nulls_last("total_revenue_musd"), "team"]
    return top_n(team_stats, order_by, limit).select("position", *team_stats.columns)


def aggregate_actor_careers(films: DataFrame) -> DataFrame:
    """Aggregate films, top-billed roles, revenue, rating, active years and top film per actor."""
    cast_credits = films.withColumn(
        "revenue", exact.millions_to_hundredths("revenue_musd")
    ).select(
        "*", posexplode(split_distinct_names("cast_names")).alias("billing", "actor")
    )
    return cast_credits.groupBy("actor").agg(
        count("*").alias("films"),
        count_if(col("billing") == 0).alias("lead_roles"),
        exact.total("revenue").alias("total_revenue_musd"),
        avg("vote_average").alias("mean_rating"),
        year(F.min("release_date")).alias("first_year"),
        year(F.max("release_date")).alias("last_year"),
        id_with_highest(col("revenue")).alias("biggest_film_id"),
    )
