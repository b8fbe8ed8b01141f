"""Top-N and bottom-N leaderboards for the catalogue.

Tied films share a rank and leave a gap after it, as in SQL ``RANK``. Ties at the cutoff are broken
by lowest id, so results are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from filmledger.functions.films import profit, roi
from filmledger.functions.text import split_distinct_names
from filmledger.operators.top import prefilter_top_n_candidates, top_n, top_n_per_group

LEADERBOARD_SIZE = 5
LEADERBOARD_COLUMNS = ("kpi", "rank", "id", "title", "release_date", "value")


@dataclass(frozen=True, eq=False)
class Leaderboard:
    """A ranking by ``measure`` of the films that match ``condition``, a SQL string or Column.

    Both may reference ``profit_musd`` and ``roi`` in addition to the catalogue's columns.
    """

    name: str
    measure: str
    ascending: bool = False
    condition: Column | str = "true"


# Very small budgets inflate ROI, and low vote counts produce extreme ratings.
_MIN_BUDGET_FILTER = "budget_musd >= 10"
_MIN_VOTES_FILTER = "vote_count >= 10"

KPI_LEADERBOARDS = (
    Leaderboard("highest_revenue", "revenue_musd"),
    Leaderboard("highest_budget", "budget_musd"),
    Leaderboard("highest_profit", "profit_musd"),
    Leaderboard("lowest_profit", "profit_musd", ascending=True),
    Leaderboard("highest_roi", "roi", condition=_MIN_BUDGET_FILTER),
    Leaderboard("lowest_roi", "roi", ascending=True, condition=_MIN_BUDGET_FILTER),
    Leaderboard("most_voted", "vote_count"),
    Leaderboard("highest_rated", "vote_average", condition=_MIN_VOTES_FILTER),
    Leaderboard(
        "lowest_rated", "vote_average", ascending=True, condition=_MIN_VOTES_FILTER
    ),
    Leaderboard("most_popular", "popularity"),
)


def with_profit_and_roi(films: DataFrame) -> DataFrame:
    """Add ``profit_musd`` and ``roi``."""
    return films.withColumns({"profit_musd": profit(), "roi": roi()})


def rank_films(
    films: DataFrame, board: Leaderboard, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return one sorted leaderboard with all film columns plus ``position`` and ``rank``."""
    order = asc(board.measure) if board.ascending else desc(board.measure)
    eligible = (
        with_profit_and_roi(films)
        .filter(board.condition)
        .filter(isnotnull(board.measure))
    )
    top_films = top_n(eligible, [order, "id"], limit)
    return top_films.withColumn("rank", F.rank().over(Window.orderBy(order))).orderBy(
        "position"
    )


def build_leaderboards(
    films: DataFrame,
    boards: Sequence[Leaderboard] = KPI_LEADERBOARDS,
    limit: int = LEADERBOARD_SIZE,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Build the leaderboards as one DataFrame, labelled by ``kpi``, with one set per group."""
    entries = (
        with_profit_and_roi(films)
        .select(
            *group_keys,
            "id",
            "title",
            "release_date",
            inline(array(*map(_entry, boards)))
        )
        .dropna(subset="value")
    )
    candidates = prefilter_top_n_candidates(
        entries, [*group_keys, "kpi"], "standing", "id", limit
    )
    return rank_top_entries(candidates, limit, group_keys)


def rank_top_entries(
    entries: DataFrame, limit: int = LEADERBOARD_SIZE, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Rank each leaderboard's top entries by ascending ``standing``. Also merges earlier results.

    Ranking after the limit is safe, because every entry ahead of a retained film is also retained.
    """
    keys = [*group_keys, "kpi"]
    top_entries = top_n_per_group(entries, keys, ["standing", "id"], limit)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy("standing"))
    return top_entries.withColumn("rank", rank).select(
        *group_keys, *LEADERBOARD_COLUMNS, "position", "standing"
    )


def rank_within_genres(
    films: DataFrame,
    boards: Sequence[Leaderboard] = KPI_LEADERBOARDS,
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build the leaderboards per genre. A film is ranked in each of its genres."""
    by_genre = films.withColumn("genre", explode(split_distinct_names("genres")))
    return build_leaderboards(by_genre, boards, limit, ["genre"]).select(
        "genre", *LEADERBOARD_COLUMNS
    )


def _entry(board: Leaderboard) -> Column:
    condition = (
        expr(board.condition) if isinstance(board.condition, str) else board.condition
    )
    value = when(condition, col(board.measure).cast("double"))
    sort_key = (value if board.ascending else -value).alias("standing")
    return struct(lit(board.name).alias("kpi"), value.alias("value"), sort_key)
