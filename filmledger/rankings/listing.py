"""The numbered listing of the whole catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from filmledger.operators.ordered import with_global_row_number


def list_films_by_revenue(films: DataFrame) -> DataFrame:
    """Number all films consecutively from 1 by descending revenue, with nulls last."""
    year = F.year("release_date").alias("release_year")
    listing = films.select(
        "id", "title", year, "budget_musd", "revenue_musd", "vote_average"
    )
    return with_global_row_number(listing, [desc_nulls_last("revenue_musd"), "id"])
