"""Ranking queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filmledger.rankings.boards import (
    Leaderboard,
    rank_films,
    rank_within_genres,
    with_profit_and_roi,
)
from filmledger.rankings.listing import list_films_by_revenue
from filmledger.rankings.monthly import rank_monthly_popularity
from filmledger.sources.inputs import CATALOG, RAW_MOVIES


def profit_and_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's profit and return on investment."""
    films = CATALOG.read(spark, data_dir)
    return with_profit_and_roi(
        films.select("id", "title", "budget_musd", "revenue_musd")
    )


def top_rated_min_100_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated films with at least 100 votes."""
    board = Leaderboard("top_rated", "vote_average", condition="vote_count >= 100")
    top_films = rank_films(CATALOG.read(spark, data_dir), board)
    return top_films.select("rank", "id", "title", "vote_average", "vote_count")


def film_listing_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all films, numbered by descending revenue."""
    return list_films_by_revenue(CATALOG.read(spark, data_dir))


def kpi_rankings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-five and bottom-five leaderboards for each genre."""
    return rank_within_genres(CATALOG.read(spark, data_dir))


def monthly_popularity_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular films at each month end, with the prior month's rank."""
    return rank_monthly_popularity(RAW_MOVIES.read(spark, data_dir))
