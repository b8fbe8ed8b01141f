"""Check generic operators against brute force on skewed data (one key has at least 1/3 of rows)."""

import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_last

from filmledger.operators import ordered, walks
from filmledger.operators.components import connected_components
from filmledger.operators.latest import latest_per_key
from filmledger.operators.pairs import recurring_meetings
from filmledger.operators.quantiles import exact_median
from filmledger.operators.regression import fit_huber_regression
from filmledger.operators.similarity import generate_candidate_pairs, find_similar_sets
from filmledger.operators.skew import Salting, salted_join, tiled_join
from filmledger.operators.top import prefilter_top_n_candidates, top_n_per_group
from filmledger.rollups.partnerships import find_actor_director_cooccurrences
from filmledger.sources.inputs import CATALOG
from tests import brute_force
from tests.rows import film, create_input_df, create_df, to_sorted_tuples, values

pytestmark = pytest.mark.usefixtures("as_if_large")

COLUMNS = "id long, key string, value long"
MEMBERSHIP_COLUMNS = "member long, group long"


def generate_skewed_rows(count=300):
    rng = Random(2)
    keys = ["hot"] * 5 + [None, None, "a", "b", "c"]
    rows = [
        (n, rng.choice(keys), rng.choice([None, *range(-3, 9)])) for n in range(count)
    ]
    return rng.sample(rows, count) + [
        (count, "single", 1),
        (count + 1, "valueless", None),
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append(row)
    return groups


def test_latest_per_key_handles_ties_and_null_keys(spark):
    rows = [(1, "a", 5), (2, "a", None), (2, "a", 1), (1, None, 9), (3, None, None)]
    latest_df = latest_per_key(create_df(spark, COLUMNS, rows * 2), ["key"], ["id"])
    assert to_sorted_tuples(latest_df) == [(2, "a", 1), (3, None, None)]


def test_window_columns_are_correct_across_partition_boundaries(spark):
    value_col = col("value")
    windowed_df = ordered.with_window_columns(
        create_df(spark, COLUMNS, generate_skewed_rows()),
        ["key"],
        ["id"],
        number=ordered.row_number(),
        so_far=ordered.RunningSum(value_col),
        total=ordered.GroupSum(value_col),
        before=ordered.Lag(value_col),
        after=ordered.Lead(value_col),
    )

    def sum_non_null(numbers):
        non_null = [number for number in numbers if number is not None]
        return sum(non_null) if non_null else None

    expected = []
    for group in group_by_key(generate_skewed_rows()).values():
        padded = [None, *(row[2] for row in group), None]
        for n, row in enumerate(group, start=1):
            sums = sum_non_null(padded[: n + 1]), sum_non_null(padded)
            expected.append((*row, n, *sums, padded[n - 1], padded[n + 1]))
    assert to_sorted_tuples(windowed_df) == sorted(expected)


def test_global_row_numbers_are_consecutive_and_sorted(spark):
    rows = generate_skewed_rows()
    order_by = [desc_nulls_last("value"), "id"]
    numbered_df = ordered.with_global_row_number(
        create_df(spark, COLUMNS, rows), order_by
    )
    expected = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    assert numbered_df.collect() == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]


def test_medians_are_exact(spark):
    non_null_groups = group_by_key(
        row for row in generate_skewed_rows() if row[2] is not None
    )
    medians_df = exact_median(
        create_df(spark, COLUMNS, generate_skewed_rows()), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(row[2] for row in group)
        for key, group in non_null_groups.items()
    }


@pytest.mark.parametrize("early_cut_limit", ["1000", "2"])
def test_top_n_per_group_with_and_without_window_group_limit(
    spark, configure, early_cut_limit
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": early_cut_limit})
    top_n_df = top_n_per_group(
        create_df(spark, COLUMNS, generate_skewed_rows()), ["key"], ["id"], 7
    )
    groups = group_by_key(generate_skewed_rows()).values()
    expected = [
        (*row, n) for group in groups for n, row in enumerate(group[:7], start=1)
    ]
    assert to_sorted_tuples(top_n_df) == sorted(expected)


def test_prefilter_keeps_all_top_n_rows_and_prunes_most_others(spark):
    rng = Random(3)
    rows = [(n, "hot" if n > 2 else "small", rng.randrange(10**6)) for n in range(2000)]
    candidate_ids = set(
        to_sorted_tuples(
            prefilter_top_n_candidates(
                create_df(spark, COLUMNS, rows), ["key"], "value", "id", 5
            ),
            "id",
        )
    )
    for group in group_by_key(rows).values():
        assert {
            (row[0],) for row in sorted(group, key=lambda row: row[2])[:5]
        } <= candidate_ids
    assert len(candidate_ids) < 30


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = create_df(spark, COLUMNS, generate_skewed_rows())
    lookup_df = create_df(
        spark, "key string, fact long", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    assert to_sorted_tuples(
        salted_join(df, lookup_df, ["key"], how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_tiled_join_matches_regular_join_with_skew_on_either_side(spark):
    left_df = create_df(spark, COLUMNS, generate_skewed_rows())
    right_df = create_df(
        spark, "fact long, key string", enumerate(["hot", None, *["a", "single"] * 40])
    )
    assert to_sorted_tuples(tiled_join(left_df, right_df, ["key"])) == to_sorted_tuples(
        left_df.join(right_df, "key")
    )


def test_salting_distributes_hot_key_and_rejects_full_join(spark):
    df = create_df(spark, COLUMNS, generate_skewed_rows())
    salting = Salting.measure(df, ["key"])
    shard_counts_df = salting.scatter(df).groupBy(*salting.columns).count()
    assert (
        max(values(shard_counts_df, "count"))
        < len(group_by_key(generate_skewed_rows())["hot"]) / 5
    )
    with pytest.raises(ValueError, match="full join"):
        salting.join(df, df, "full")


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_retain_all_cooccurrences(spark, min_shared):
    rng = Random(4)
    groups = [{0, *rng.sample(range(25), rng.randint(0, 6))} for _ in range(60)]
    groups += [set(range(300)), set(range(5, 160))]
    weights = [*rng.choices([1, 1, 1, 2, 5], k=60), 1, 1]
    rows = [
        (member, n, len(group), weights[n])
        for n, group in enumerate(groups)
        for member in group
    ]
    memberships_df = create_df(
        spark, f"{MEMBERSHIP_COLUMNS}, group_size int, weight int", rows
    )

    def filter_frequent_pairs(cooccurrences):
        pair_counts = Counter(
            (a, b) for a, b, group in cooccurrences for _ in range(weights[group])
        )
        return sorted(
            row for row in cooccurrences if pair_counts[row[:2]] >= min_shared
        )

    actual = to_sorted_tuples(
        recurring_meetings(memberships_df, min_shared), "member_a", "member_b", "group"
    )
    all_pairs = [
        (*pair, n)
        for n, group in enumerate(groups)
        for pair in combinations(sorted(group), 2)
    ]
    assert filter_frequent_pairs(actual) == filter_frequent_pairs(all_pairs)
    assert min_shared == 1 or len(actual) < len(all_pairs) / 20


@pytest.mark.parametrize(
    "threshold, min_size", [(Fraction(3, 5), 3), (Fraction(1, 3), 1)]
)
def test_similar_sets_match_brute_force_jaccard(spark, threshold, min_size):
    rng = Random(5)
    sets = [{0, *rng.sample(range(14), rng.randint(0, 9))} for _ in range(120)] + [
        set()
    ]
    df = create_df(spark, "id long, items array<long>", enumerate(map(list, sets)))
    actual = to_sorted_tuples(
        find_similar_sets(df, threshold, min_size),
        "a.id",
        "b.id",
        "shared",
        "similarity",
    )
    assert actual == [
        (id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size
        and Fraction(len(a & b), len(a | b)) >= threshold
    ]


def test_large_similar_sets_are_found_across_size_buckets(spark):
    rng = Random(7)
    sizes = [*range(3, 60), *range(150, 260, 7)]
    sets = [set(rng.sample(range(size * 9 // 8), size)) for size in sizes * 2]
    df = create_df(spark, "id long, items array<long>", enumerate(map(list, sets)))
    assert to_sorted_tuples(
        find_similar_sets(df, Fraction(3, 5), 3), "a.id", "b.id"
    ) == [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if 5 * len(a & b) >= 3 * len(a | b)
    ]


@pytest.mark.parametrize("count", [200, 800])
def test_single_shared_item_does_not_cause_quadratic_candidate_pairs(spark, count):
    sets = [[-1, n % 40, 100 + n // 40] for n in range(count)]
    sets += [
        [*range(40), *range(100, 120), *range(n * 300, n * 300 + 200)]
        for n in range(1, count + 2)
    ]
    df = create_df(spark, "id long, items array<long>", enumerate(sets))
    assert generate_candidate_pairs(df, Fraction(3, 5), 3).count() <= count


@pytest.mark.parametrize("count", [200, 800])
def test_film_with_many_credits_does_not_cause_pair_explosion(spark, count):
    actors, directors = ([f"{role}{n}" for n in range(count)] for role in "AD")
    films = [film(n, cast_names=actors[n], director=directors[n]) for n in range(count)]
    films.append(film(-1, cast_names="|".join(actors), director="|".join(directors)))
    assert (
        find_actor_director_cooccurrences(
            create_input_df(spark, CATALOG, films), 2
        ).count()
        == 2 * count
    )


def test_connected_components_with_long_chain_clique_and_isolated_nodes(spark):
    chain = [(member + offset, member) for member in range(200) for offset in (0, 1)]
    clique = [(member, -1) for member in range(1000, 1200)]
    memberships = [*chain, *clique, (5000, -2), (5000, -3), (-7, -4)]
    components_df = connected_components(
        create_df(spark, MEMBERSHIP_COLUMNS, memberships)
    )
    assert to_sorted_tuples(components_df, "member", "component", "size") == sorted(
        (member, min(component), len(component))
        for member, component in brute_force.find_connected_components(
            memberships
        ).items()
    )


def test_shortest_distances_and_pagerank_with_star_clique_and_chain(spark):
    star = [(member, group) for group in range(1, 30) for member in (0, group)]
    clique = [(member, 100) for member in range(29, 70)]
    chain = [
        (member + offset, 100 + member) for member in range(69, 74) for offset in (0, 1)
    ]
    memberships = [*star, *clique, *chain, (500, 500)]
    memberships_df = create_df(spark, MEMBERSHIP_COLUMNS, memberships)

    distances_df = walks.compute_shortest_distances(
        memberships_df, create_df(spark, "member long", [(0,)])
    )
    assert to_sorted_tuples(distances_df) == sorted(
        brute_force.distances(memberships, 0).items()
    )
    scores = dict(
        to_sorted_tuples(
            walks.compute_pagerank(memberships_df, steps=3, damping=0.5),
            "member",
            "score",
        )
    )
    assert scores == pytest.approx(
        brute_force.influence(memberships, 3, 0.5), rel=1e-12
    )


@pytest.mark.parametrize("noise", [1.0, 500.0])
def test_huber_regression_minimizes_loss(spark, noise):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 200, 150)
    y = 2 * x + 5 + noise * rng.standard_cauchy(150)

    def mean_huber_loss(slope, intercept):
        abs_residual = np.abs(y - intercept - slope * x)
        return np.where(
            abs_residual <= 10, abs_residual**2 / 2, 10 * (abs_residual - 5)
        ).mean()

    irls_coefficients = np.polyfit(x, y, 1)
    for _ in range(3000):
        weights = 10 / np.maximum(np.abs(y - np.polyval(irls_coefficients, x)), 10)
        irls_coefficients = np.polyfit(x, y, 1, w=np.sqrt(weights))

    model = fit_huber_regression(
        create_df(spark, "x double, y double", zip(x, y)), "x", "y", threshold=10
    )
    assert model.points == 150
    assert model.mean_loss == pytest.approx(
        mean_huber_loss(model.slope, model.intercept), rel=1e-9
    )
    assert model.mean_loss == pytest.approx(
        mean_huber_loss(*irls_coefficients), rel=1e-9
    )


def test_huber_regression_returns_none_for_constant_x(spark):
    points_df = create_df(
        spark, "x double, y double", [(0.1, 1.0), (0.1, 2.0), (0.1, 7.0)]
    )
    assert fit_huber_regression(points_df, "x", "y", threshold=10) is None
