"""Check physical plans for performance problems that would go unnoticed on small test tables."""

import re

import pytest

from filmledger.cleaning.films import clean
from filmledger.ingestion.checkpoints import get_latest_daily_documents
from filmledger.ingestion.records import ClassifiedResponses, build_raw_records
from filmledger.rankings.boards import build_leaderboards
from filmledger.sources.inputs import CATALOG, RAW_MOVIES, RESPONSES
from tests.compare import QUERIES
from tests.rows import body, create_input_df, response, to_sorted_tuples

LAZY_PACKAGES = ("charts", "rollups", "search")


@pytest.fixture
def plan(capsys, configure):
    """Return a function that gets a DataFrame's physical plan as text, final operator first."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in LAZY_PACKAGES
    ],
)
def test_queries_avoid_python_udfs_and_cross_joins(spark, odd_dir, plan, name):
    slow_operator_pattern = "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow"
    assert not re.findall(slow_operator_pattern, plan(QUERIES[name](spark, odd_dir)))


def test_only_latest_documents_are_shuffled_and_parsed(spark, data_dir, plan):
    post_shuffle, pre_shuffle = plan(
        build_raw_records(RESPONSES.read(spark, data_dir))
    ).split("Exchange")
    assert (
        "partial_max" in pre_shuffle
        and "GreaterThanOrEqual(http_status,200)" in pre_shuffle
    )
    assert "backdrop_path" not in pre_shuffle and post_shuffle.count("from_json") == 1


def test_records_and_quarantine_do_not_reclassify_responses(spark, data_dir, plan):
    classified = ClassifiedResponses(RESPONSES.read(spark, data_dir))
    assert plan(classified.records()).count("from_json") == 1
    for df in (classified.records(), classified.unreadable()):
        assert not re.search("fetch_responses|end_of_body|Exchange", plan(df))


def test_quarantine_scans_only_partition_without_film_ids(spark, plan):
    # The malformed response bodies are synthetic test data.
    malformed_rows = [response(3, "<html>")] * 2 + [
        response(4, None) | {"response_id": None}
    ]
    rows = [response(1, body(1)), response(2, body(1)), *malformed_rows]
    classified = ClassifiedResponses(create_input_df(spark, RESPONSES, rows))
    assert to_sorted_tuples(classified.records(), "record_id", "id") == [(2, 1)]
    assert to_sorted_tuples(classified.unreadable(), "response_id", "body") == [
        (None, None),
        (3, "<html>"),
    ]
    assert re.search(
        r"PartitionFilters: \[[^]]*NOT has_id", plan(classified.unreadable())
    )


def test_daily_backfill_does_not_shuffle_bodies_by_record_id(spark, data_dir, plan):
    plan_lines = plan(
        get_latest_daily_documents(RESPONSES.read(spark, data_dir))
    ).splitlines()
    shuffle_inputs = {
        node: child
        for node, child in zip(plan_lines, plan_lines[1:])
        if "Exchange hash" in node
    }
    body_shuffles = [node for node, child in shuffle_inputs.items() if "body" in child]
    assert len(body_shuffles) == 1 and "record_id" not in body_shuffles[0]


def test_cleaning_prunes_nested_credit_fields_and_shuffles_once(spark, data_dir, plan):
    raw_df = RAW_MOVIES.read(spark, data_dir)
    cleaning_plan = plan(clean(raw_df))
    assert "cast_raw:array<struct<name:string>>" in cleaning_plan
    assert "crew_raw:array<struct<name:string,job:string>>" in cleaning_plan
    assert cleaning_plan.count("Exchange") == 1 and "partial_max" in cleaning_plan
    assert "Exchange" not in plan(clean(raw_df, ids_are_unique=True))


def test_leaderboards_apply_group_limit_before_shuffle(spark, data_dir, plan):
    ranking_plan = plan(build_leaderboards(CATALOG.read(spark, data_dir)))
    assert re.search(r"WindowGroupLimit .* Partial", ranking_plan)
    assert "SinglePartition" not in ranking_plan and "overview" not in ranking_plan


def test_search_filters_are_pushed_down_to_scan(spark, data_dir, plan):
    search_plan = plan(
        QUERIES["search_actor_and_director"](spark, data_dir, actor="A", director="B")
    )
    assert "StringContains(cast_names,A), StringContains(director,B)" in search_plan
