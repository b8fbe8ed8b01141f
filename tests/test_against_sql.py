"""Check each query against the DuckDB result of its same-named ``.sql`` file, if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import QUERIES, SQL_STATEMENTS, assert_matches_sql

ORDERED_QUERIES = {
    "chart_yearly_trends",
    "film_listing_by_revenue",
    "search_actor_and_director",
    "search_genres_and_actor",
    "top_directors",
    "top_franchises",
}
CASES = [
    *((dataset, name) for dataset in ("sample", "odd") for name in SQL_STATEMENTS),
    *(("empty", name) for name in QUERIES),
]


def check(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    if name in SQL_STATEMENTS:
        assert_matches_sql(
            result_df, SQL_STATEMENTS[name], folder, in_order=name in ORDERED_QUERIES
        )
    else:
        assert (
            result_df.collect() == []
        ), "a query without SQL is run on the empty tables only"


@pytest.fixture(scope="module")
def running(request, spark, data_dir, odd_dir, empty_dir, properties_of_large_tables):
    """Yield a future per selected case. Cases run concurrently, as one would leave most cores idle."""
    large_table_spark = spark.newSession()
    for key, value in properties_of_large_tables.items():
        large_table_spark.conf.set(key, value)
    dataset_args = {
        "sample": (spark, data_dir),
        "odd": (large_table_spark, odd_dir),
        "empty": (spark, empty_dir),
    }
    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (dataset, name): pool.submit(check, *dataset_args[dataset], name)
            for dataset, name in (test.callspec.params["case"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_its_sql(running, case):
    running[case].result()
