"""Tests for finding first occurrences of nested keys, using a row-by-row dict as reference."""

from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from filmledger.llm.repeats import find_duplicate_occurrences
from filmledger.sources.scratch import Workspace
from tests.rows import create_df

KEYS = ["short", "middle", "long"]
SCHEMA = "doc long, version long, position int, short long, middle long, long long"


def generate_nested_keys(rng):
    """Generate three keys, each refining the previous one.

    Zero is a hot key at every level, and the longer keys may be null.
    """
    keys = [0]
    for cardinality in (300, 40, 3):
        suffix = 0 if rng.random() < 0.7 else rng.randrange(cardinality)
        keys.append(keys[-1] * 1_000 + suffix)
    return [*keys[1 : rng.choice([2, 3, 4, 4, 4])], None, None][:3]


@pytest.fixture
def work(spark):
    with Workspace(spark) as workspace:
        yield workspace


def test_finds_first_occurrences_with_hot_rare_and_null_keys(spark, work, as_if_large):
    rng = Random(1)
    rows = [(n // 7, -1, n % 7, *generate_nested_keys(rng)) for n in range(3_000)]
    rows += rows[:20]
    seen, expected = {}, []
    for row in rows:
        location, keys = row[:3], enumerate(row[3:])
        first_locations = [
            None if key is None else seen.setdefault((level, key), location)
            for level, key in keys
        ]
        if first_locations[0] < location:
            expected.append((*location, first_locations))
    rng.shuffle(rows)
    actual = find_duplicate_occurrences(
        work.store(create_df(spark, SCHEMA, rows)), KEYS, work
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_uses_single_balanced_shuffle_for_all_keys(spark, work, as_if_large):
    skewed_key_expr = "IF(id % 3 = 0, -1, id % 4000) AS short"
    columns = (
        "id AS doc",
        "-1L AS version",
        "0 AS position",
        skewed_key_expr,
        "id AS middle",
        "id AS long",
    )
    duplicates_df = find_duplicate_occurrences(
        work.store(spark.range(24_000).selectExpr(*columns)), KEYS, work
    )
    plan = duplicates_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    partition_sizes = [
        size
        for _, size in duplicates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )
