"""Month-end snapshots of the popularity leaderboard, reconstructed from the raw records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    desc,
    explode,
    lag,
    lead,
    rank,
    when,
)

from filmledger.cleaning.films import is_released_with_title
from filmledger.functions.dates import month_start
from filmledger.operators.latest import latest_per_key
from filmledger.operators.top import top_n_per_group
from filmledger.rankings.boards import LEADERBOARD_SIZE
from filmledger.schemas import RECORD_ORDER


def rank_monthly_popularity(
    records: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the most popular released films in each month with fetches, with the prior month's rank.

    A record is valid from its fetch month until the film is fetched again. It can only reach a
    leaderboard if it is in the top ``limit`` of records with the same validity interval, so only
    those candidates are exploded by month, rather than every film.
    """
    order = [desc("popularity"), "id"]
    candidates = top_n_per_group(
        _get_monthly_snapshots(records), ["since", "until"], order, limit
    )

    all_months = records.agg(collect_set(month_start("fetched_at"))).scalar()
    month = col("month_start")
    by_month = (
        candidates.withColumn("months", all_months)
        .withColumn("month_start", explode("months"))
        .filter(
            (col("since") <= month) & (col("until").isNull() | (month < col("until")))
        )
        .select("month_start", "id", "title", "popularity")
    )
    leaderboards = top_n_per_group(by_month, ["month_start"], order, limit).withColumn(
        "rank", rank().over(Window.partitionBy(month).orderBy(desc("popularity")))
    )

    film_window = Window.partitionBy("id").orderBy(month)
    was_ranked_last_month = lag(month).over(film_window) == add_months(month, -1)
    previous_rank = when(was_ranked_last_month, lag("rank").over(film_window))
    return leaderboards.select(
        month, "rank", "id", "title", "popularity", previous_rank.alias("previous_rank")
    )


def _get_monthly_snapshots(records: DataFrame) -> DataFrame:
    """Return each film's latest record per month, if eligible, with its validity interval."""
    valid_from = month_start("fetched_at").alias("since")
    fetches = records.filter(col("id").isNotNull()).select(
        "id", valid_from, *RECORD_ORDER, "title", "status", "popularity"
    )
    # Deduplicate first, so the window sees one row per film and month regardless of fetch count.
    snapshots = latest_per_key(fetches, ["id", "since"], RECORD_ORDER)
    valid_until = lead("since").over(Window.partitionBy("id").orderBy("since"))
    return (
        snapshots.withColumn("until", valid_until)
        .filter(is_released_with_title() & col("popularity").isNotNull())
        .select("id", "since", "until", "title", "popularity")
    )
