"""Box-office revenue by production company."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, explode, year

from filmledger.functions import exact
from filmledger.functions.text import split_distinct_names
from filmledger.operators.top import top_n_per_group


def rank_companies_by_year(films: DataFrame, limit: int = 5) -> DataFrame:
    """Return each year's top companies by revenue, with their share of that year's box office.

    A co-production counts in full for each company but only once in the yearly total.
    """
    films_with_revenue = films.filter(
        col("release_date").isNotNull() & (col("revenue_musd") > 0)
    ).select(
        year("release_date").alias("release_year"),
        exact.millions_to_hundredths("revenue_musd").alias("revenue"),
        "production_companies",
    )
    yearly_totals = films_with_revenue.groupBy("release_year").agg(
        exact.total("revenue").alias("box_office")
    )
    company_totals = (
        films_with_revenue.withColumn(
            "company", explode(split_distinct_names("production_companies"))
        )
        .groupBy("release_year", "company")
        .agg(count("*").alias("films"), exact.total("revenue").alias("revenue_musd"))
    )
    order_by = [desc("revenue_musd"), "company"]
    return (
        top_n_per_group(company_totals, ["release_year"], order_by, limit)
        .join(yearly_totals, "release_year")
        .withColumn("revenue_share", col("revenue_musd") / col("box_office"))
        .select(
            "release_year",
            "position",
            "company",
            "films",
            "revenue_musd",
            "revenue_share",
        )
    )
