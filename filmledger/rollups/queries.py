"""Rollup queries that read the catalogue from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filmledger.rollups import (
    companies,
    franchises,
    genres,
    partnerships,
    people,
    track_records,
)
from filmledger.sources.inputs import CATALOG


def franchise_vs_standalone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare franchise and standalone films on revenue, budget, ROI, popularity and rating."""
    return franchises.franchise_vs_standalone(CATALOG.read(spark, data_dir))


def top_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all franchises sorted by total revenue, with their budgets and ratings."""
    return franchises.top_franchises(CATALOG.read(spark, data_dir))


def franchise_sequel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release gap and revenue and rating changes between consecutive franchise films."""
    return franchises.compute_sequel_trend(CATALOG.read(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all directors sorted by total revenue; a co-directed film counts for each director."""
    return people.top_directors(CATALOG.read(spark, data_dir))


def director_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directors by revenue, treating co-directors as one team."""
    return people.director_teams(CATALOG.read(spark, data_dir))


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's film count, lead roles, revenue, rating and highest-grossing film."""
    return people.aggregate_actor_careers(CATALOG.read(spark, data_dir))


def actor_director_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor-director pairs with at least two shared films."""
    return partnerships.actor_director_pairs(CATALOG.read(spark, data_dir))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor pairs with at least three shared films."""
    return partnerships.aggregate_costar_pairs(CATALOG.read(spark, data_dir))


def company_yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top five production companies and their box-office share."""
    return companies.rank_companies_by_year(CATALOG.read(spark, data_dir))


def genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's film count and share of the catalogue."""
    return genres.genre_frequency(CATALOG.read(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and overlap ratios for genre pairs."""
    return genres.genre_cooccurrence(CATALOG.read(spark, data_dir))


def genre_decade_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film counts, financials and ratings for each genre, decade and type combination."""
    return genres.genre_decade_type_totals(CATALOG.read(spark, data_dir))


def track_records_at_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box-office track record of each film's directors and cast before its release."""
    return track_records.compute_track_records(CATALOG.read(spark, data_dir))
