"""Test column expressions against Python's decimal, datetime and json modules."""

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import col

from filmledger.functions import dates, exact, films, responses, statistics, text
from tests.rows import create_df

# Synthetic test data: mostly strings that a lenient parser would accept as JSON objects.
JSON_BODIES = [
    "{}",
    ' \n{"id": 7,\n "nested": {"id": 8, "list": [1, {"a": "}"}]}}\t',
    '{"id": "7"}',
    '{"id": 7.5}',
    '{"id": null}',
    '{"id": 7} trailing',
    '{"id": 7}{"id": 8}',
    '{"id": 7},{"id": 8}',
    '{"id": 7}]',
    '{"id":7},{"filmledger_end_of_body":true}] junk',
    '{"id":7},{"filmledger_end_of_body":1}] junk',
    '{"id": 7,}',
    '{"id": 7, "genres": [1,,2]}',
    '{"id": 7, "title": "bad \\q escape"}',
    '{"id": "\\q}',
    '{"id": 7, "title": "raw\nbreak"}',
    '{"id": 7, "title": "cut',
    '{"id": 007}',
    "{'id': 7}",
    '[{"id": 7}]',
    '"text"',
    "null",
    "7",
    "",
    None,
]


def evaluate_expressions(spark, schema, rows, *expressions):
    """Evaluate the expressions over the rows. Single-column inputs and results are scalars."""
    row_tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    results = create_df(spark, schema, row_tuples).select(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in results]


def round_half_up(number: Decimal, places: int) -> float:
    return float(number.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def test_profit_and_roi_match_decimal_arithmetic(spark):
    rng = Random(1)
    budgets = [0.08, 0.16, 1.6, 3.2, 40.0, 80.0, 237.0, 9.99]
    rows = [
        (rng.randint(-500, 300_000) / 100, rng.choice(budgets)) for _ in range(2000)
    ]
    rows += [(12.35, 40.0), (-12.35, 40.0), (9e9, 0.01)]
    decimals = [
        (Decimal(repr(revenue)), Decimal(repr(budget))) for revenue, budget in rows
    ]
    schema = "revenue_musd double, budget_musd double"
    assert evaluate_expressions(spark, schema, rows, films.profit(), films.roi()) == [
        (float(revenue - budget), round_half_up(revenue / budget, 4))
        for revenue, budget in decimals
    ]


def test_roi_requires_positive_budget_but_profit_does_not(spark):
    rows = [(10.0, 0.0), (10.0, -5.0), (10.0, None), (None, 5.0)]
    schema = "revenue_musd double, budget_musd double"
    results = evaluate_expressions(spark, schema, rows, films.profit(), films.roi())
    assert results == [(10.0, None), (15.0, None), (None, None), (None, None)]


def test_dollars_to_millions_rounds_half_away_from_zero_across_long_range(spark):
    dollars = [4_999, 5_000, -5_000, -4_999, 2_675_000, 1_005_000, 2**63 - 1, -(2**63)]
    results = evaluate_expressions(
        spark, "dollars long", dollars, exact.dollars_to_millions(col("dollars"))
    )
    assert results == [round_half_up(Decimal(amount) / 10**6, 2) for amount in dollars]
    assert "-0.0" not in map(repr, results)


def test_means_are_rounded_once_and_null_for_all_null_input(spark):
    means = exact.mean_score("x", 3), exact.rounded_mean(
        exact.millions_to_hundredths("x")
    )
    assert evaluate_expressions(spark, "x double", [1.0, 1.01, None], *means) == [
        (1.005, 1.01)
    ]
    assert evaluate_expressions(spark, "x double", [None], *means) == [(None, None)]
    assert evaluate_expressions(spark, "x double", [6.001, 6.002], means[0]) == [6.002]


def test_extreme_values_do_not_overflow(spark):
    amount = exact.millions_to_hundredths("x")
    aggregates = (
        exact.mean_score("x", 3),
        exact.total(amount),
        exact.rounded_mean(amount),
    )
    assert evaluate_expressions(
        spark, "x double", [1e20, 1e20, 1.0, 2.0], *aggregates
    ) == [(5e19, 2e20, 5e19)]
    schema = "revenue_musd double, budget_musd double"
    assert evaluate_expressions(
        spark, schema, [(1e17, 2.0)], films.profit(), films.roi()
    ) == [(1e17, 5e16)]
    rows = [(1, -1e300), (2, 5.0), (3, 1e30), (4, 1.001e30)]
    assert evaluate_expressions(
        spark, "id long, x double", rows, films.id_with_highest(amount)
    ) == [4]


def test_id_with_highest_selects_max_amount_regardless_of_id(spark):
    def get_top_id(*rows):
        top_id_expr = films.id_with_highest(col("amount"))
        return evaluate_expressions(spark, "id long, amount long", rows, top_id_expr)[0]

    min_id, max_id = -(2**63), 2**63 - 1
    assert get_top_id((min_id, 10**17), (max_id, 10**17 + 1)) == max_id
    assert get_top_id((3, -5), (-2, -5), (min_id, -6), (-9, None)) == -2
    assert get_top_id((1, None)) is None


def test_constant_column_statistics_are_exact(spark):
    aggregates = statistics.correlation("x", "y"), statistics.sample_variance("x")
    rows = [(0.1, float(i)) for i in range(37)]
    assert evaluate_expressions(spark, "x double, y double", rows, *aggregates) == [
        (None, 0.0)
    ]
    assert evaluate_expressions(spark, "x double, y double", rows[:1], *aggregates) == [
        (None, None)
    ]


def test_parse_date_is_strict_and_returns_null_for_invalid_input(spark):
    expected = {
        "1997-12-18": date(1997, 12, 18),
        "1997-12-18T10:00:00Z": date(1997, 12, 18),
        "1997-12-18 10:00": date(1997, 12, 18),
        "1997-12": date(1997, 12, 1),
        "1997": date(1997, 1, 1),
        **dict.fromkeys(
            ["1997-13-45", "2023-02-29", "1997-2-3", "18/12/1997", "0000", "", None]
        ),
    }
    parsed = evaluate_expressions(
        spark, "text string", expected, dates.parse_date(col("text"))
    )
    assert parsed == list(expected.values())


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 0, 30, 1, 5)
    truncations = dates.hour_start("t"), dates.week_start("t"), dates.month_start("t")
    assert evaluate_expressions(
        spark, "t timestamp_ntz", [dst_gap_time], *truncations, dates.epoch_micros("t")
    ) == [
        (
            datetime(2025, 3, 9),
            date(2025, 3, 3),
            date(2025, 3, 1),
            1_741_480_201_000_005,
        )
    ]


def test_split_distinct_names_trims_only_spaces_and_preserves_order(spark):
    delimited_names = [" B  |  A|| |B|a|\tA ", "A B|C", "|", "", None]
    names = evaluate_expressions(
        spark, "names string", delimited_names, text.split_distinct_names("names")
    )
    assert names == [["B", "A", "a", "\tA"], ["A B", "C"], [], [], []]


def test_strip_whitespace_matches_python_strip(spark):
    inputs = [" a b\t", " 　a\x1f\n", "​a", " \n", "a" + " " * 50_000 + "b"]
    stripped = evaluate_expressions(
        spark, "text string", inputs, text.strip_whitespace("text")
    )
    assert stripped == [value.strip() for value in inputs]


def generate_corrupted_bodies(count=5000):
    """Yield a synthetic document with one or two random characters inserted, replaced or removed."""
    rng = Random(7)
    valid_body = '{"id": 70, "title": "a\\"\\u00e9", "genres": [{"id": -1.5e3}, null], "video": true}'
    for _ in range(count):
        chars = list(valid_body)
        for position in rng.sample(range(len(valid_body) + 1), rng.randint(1, 2)):
            replacement = rng.choice(["", *'{}[]",:\\/ \n\0\u00a0-+.0et'])
            chars[position : position + rng.randint(0, 1)] = replacement
        yield "".join(chars)


def test_only_well_formed_json_objects_are_parsed(spark):
    def parse_with_python(body):
        try:
            document = json.loads(body)
        except (TypeError, ValueError):
            document = None
        if not isinstance(document, dict):
            return body, False, None
        return (
            body,
            True,
            document["id"] if isinstance(document.get("id"), int) else None,
        )

    bodies = [*JSON_BODIES, *generate_corrupted_bodies()]
    expressions = (
        "body",
        responses.is_json_object("body"),
        responses.parse_object_id("body")["id"],
    )
    assert set(evaluate_expressions(spark, "body string", bodies, *expressions)) == set(
        map(parse_with_python, bodies)
    )
    assert evaluate_expressions(
        spark, "body string", ['{"popularity": NaN}'], expressions[1]
    ) == [False]


def test_top_level_json_types_reports_quoted_literals_as_strings(spark):
    document = {
        "a": "1",
        "b": -1,
        "c": "true",
        "d": False,
        "e": "{}",
        "f": {},
        'g"': [],
        "": None,
    }
    (entries,) = evaluate_expressions(
        spark,
        "body string",
        [json.dumps(document)],
        responses.top_level_json_types("body"),
    )
    expected_types = [
        "string",
        "number",
        "string",
        "boolean",
        "string",
        "object",
        "array",
        "null",
    ]
    assert list(map(tuple, entries)) == list(zip(document, expected_types))
