"""Genre aggregations: frequency, co-occurrence, and totals by decade and franchise type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    sort_array,
    try_divide,
    zeroifnull,
)

from filmledger.functions import exact
from filmledger.functions.dates import decade
from filmledger.functions.films import franchise_type
from filmledger.functions.text import split_distinct_names


def count_films_per_genre(films: DataFrame) -> DataFrame:
    """Return one row per ``genre``, with its film count in ``films``."""
    film_genres = films.select(explode(split_distinct_names("genres")).alias("genre"))
    return film_genres.groupBy("genre").agg(count("*").alias("films"))


def genre_frequency(films: DataFrame) -> DataFrame:
    """Return each genre's film count, share of the whole catalogue and rank."""
    genre_counts = count_films_per_genre(films)
    # The unpartitioned window only ranks distinct counts: fewer than sqrt(2n) rows for n tags.
    higher_counts_window = Window.orderBy(desc("films")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (1 + zeroifnull(F.sum("count").over(higher_counts_window))).cast("int")
    ranks = genre_counts.groupBy("films").count().select("films", rank.alias("rank"))
    film_share = col("films") / films.agg(count("*")).scalar()
    return genre_counts.join(ranks, "films").select(
        "genre", "films", film_share.alias("film_share"), "rank"
    )


def genre_cooccurrence(films: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for ordered pairs of genres.

    Every pair of genres that share a film produces an output row. Films are pre-aggregated by
    genre set, so pairs are generated once per set rather than once per film.
    """
    genre_counts = count_films_per_genre(films)
    pair_counts = (
        films.groupBy(sort_array(split_distinct_names("genres")).alias("tags"))
        .count()
        .withColumn("genre_a", explode("tags"))
        .withColumn("genre_b", explode(array_remove("tags", col("genre_a"))))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("films_both"))
        .join(genre_counts.toDF("genre_a", "films_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "films_b"), "genre_b")
    )
    count_both = col("films_both")
    count_a = col("films_a")
    count_b = col("films_b")
    ratio_cols = [
        (count_both / count_a).alias("share_of_a"),
        (count_both / (count_a + count_b - count_both)).alias("overlap"),
    ]
    return pair_counts.select(
        "genre_a", "genre_b", count_both, count_a, count_b, *ratio_cols
    )


def genre_decade_type_totals(films: DataFrame) -> DataFrame:
    """Aggregate dated films by every combination of genre, decade and type; null means all.

    A cube over genres would count a film once per genre in the all-genres rows. Instead, each film
    gets an extra null genre, and the cube covers only decade and type, over pre-aggregated rows.
    """
    film_genres = (
        films.filter(col("release_date").isNotNull())
        .withColumns(
            {
                name: exact.millions_to_hundredths(f"{name}_musd")
                for name in ("budget", "revenue")
            }
        )
        .withColumns({"decade": decade("release_date"), "type": franchise_type()})
        .withColumn(
            "genre", explode(concat(split_distinct_names("genres"), array(lit(None))))
        )
    )
    pre_aggregated = film_genres.groupBy("genre", "decade", "type").agg(
        count("*").alias("films"),
        F.sum("budget").alias("budget"),
        F.sum("revenue").alias("revenue"),
        F.sum("vote_average").alias("rating"),
        count("vote_average").alias("rated"),
    )
    grouping_sets = [
        ["genre", *dimensions]
        for dimensions in ([], ["decade"], ["type"], ["decade", "type"])
    ]
    return pre_aggregated.groupingSets(grouping_sets, "genre", "decade", "type").agg(
        F.sum("films").alias("films"),
        exact.total("budget").alias("total_budget_musd"),
        exact.total("revenue").alias("total_revenue_musd"),
        try_divide(F.sum("rating"), F.sum("rated")).alias("mean_rating"),
    )
