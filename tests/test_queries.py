"""Tests for built-in query results and plans on the sample tables, checked against DuckDB where SQL allows."""

import sys

import pytest

from tallyloom.cli import QUERIES
from tests.support import assert_matches_sql, get_executed_plan


def get_reference_sql(query_name):
    module = sys.modules[QUERIES[query_name].__module__]
    return getattr(module, f"{query_name.removesuffix('_in_python').upper()}_SQL", None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    ("name", "property_sql"),
    [
        (
            "hero_pagerank",
            "abs(sum(score) - 1) < 1e-9 AND max_by(hero_id, score) = 5306",
        ),
        ("hero_core_numbers", "min(core_number) = 0 AND max(core_number) > 2"),
        (
            "hero_communities",
            "every(community_id <= hero_id) AND count(DISTINCT community_id) < count(*) / 5",
        ),
        (
            "approx_separation_profile",
            "count(*) = 10 AND every(approx_pairs > hero_count)",
        ),
        ("approx_frequent_words", "every(approx_count > total_words / 2000)"),
        (
            "approx_spend_quantiles",
            "count(*) = 7 AND max_by(percentile, approx_total) = 99",
        ),
    ],
)
def test_query_without_reference_sql_passes_sanity_check(
    spark, data_dir, name, property_sql
):
    assert QUERIES[name](spark, data_dir).selectExpr(property_sql).first()[0]


@pytest.mark.parametrize(
    "name",
    ["adjacency_edges", "count_hashtags", "extract_hashtags", "lateral_hashtags"],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["count_hashtags_in_python", "extract_hashtags_in_python"]
)
def test_python_udfs_use_arrow(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_ad_report_avoids_global_sort_and_reaggregation(spark, data_dir):
    plan = get_executed_plan(QUERIES["ad_report"](spark, data_dir))
    assert "rangepartitioning" not in plan and "HashAggregate" not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("station_min_temperature", "EqualTo(measure_type,TMIN)"),
        ("channel_engagement", "GreaterThan(impressions,0)"),
        ("top_partners", "TakeOrderedAndProject"),
        ("top_partners_per_campaign", "row_number(), 5, Partial"),
    ],
)
def test_filters_and_limits_are_pushed_down(spark, data_dir, name, expected):
    assert expected in get_executed_plan(QUERIES[name](spark, data_dir))
