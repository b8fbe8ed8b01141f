"""Concurrent publishing of a stage's output tables."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from filmledger.sources.plain import PlainTable


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that stragglers do not leave the cluster idle.

    Waits for all steps, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def publish(
    results: Mapping[str, DataFrame],
    output_dir: str,
    sort_orders: Mapping[str, Sequence[Column | str]] | None = None,
) -> dict[str, DataFrame]:
    """Publish each result to ``<output_dir>/<name>/current`` and return the published tables.

    Spark does not guarantee row order on read, so results listed in ``sort_orders`` are re-sorted.
    """
    spark = next(iter(results.values())).sparkSession

    def publish_table(name: str) -> DataFrame:
        published = PlainTable(spark, f"{output_dir}/{name}").replace(results[name])
        return (
            published.orderBy(*sort_orders[name])
            if sort_orders and name in sort_orders
            else published
        )

    return dict(
        zip(
            results,
            run_concurrently(
                spark, *(partial(publish_table, name) for name in results)
            ),
        )
    )
