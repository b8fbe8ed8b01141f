"""Filters for running a single search against the catalogue."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_first,
    col,
    desc_nulls_last,
    lit,
)

from filmledger.functions.text import pieces


def contains_term(column: str, term: Column, whole_name: bool = False) -> Column:
    """Match a term against delimited names, as a substring or a whole name (case-sensitive)."""
    return (
        array_contains(pieces(column), term)
        if whole_name
        else col(column).contains(term)
    )


def find_films(
    films: DataFrame,
    genres: Sequence[str] = (),
    actor: str | None = None,
    director: str | None = None,
    whole_names: bool = False,
) -> DataFrame:
    """Return the films that match every given term.

    Terms match as substrings, so "Action" matches "Live Action", unless ``whole_names`` is set.
    """
    terms = [
        ("cast_names", actor),
        ("director", director),
        *(("genres", name) for name in genres),
    ]
    predicates = (
        contains_term(column, lit(term), whole_names)
        for column, term in terms
        if term is not None
    )
    return films.filter(reduce(and_, predicates, lit(True)))


def find_best_rated_with_actor(
    films: DataFrame, genres: Sequence[str], actor: str
) -> DataFrame:
    """Return the actor's films that match all the given genres, sorted by rating descending."""
    output_cols = [
        "id",
        "title",
        "release_date",
        "genres",
        "vote_average",
        "vote_count",
        "cast_names",
    ]
    matches = find_films(films, genres=genres, actor=actor)
    return matches.select(*output_cols).orderBy(desc_nulls_last("vote_average"), "id")


def find_shortest_with_director(
    films: DataFrame, actor: str, director: str
) -> DataFrame:
    """Return films with the given actor and director, sorted by runtime ascending, nulls first."""
    output_cols = [
        "id",
        "title",
        "release_date",
        "runtime",
        "vote_average",
        "director",
        "cast_names",
    ]
    matches = find_films(films, actor=actor, director=director)
    return matches.select(*output_cols).orderBy(asc_nulls_first("runtime"), "id")
