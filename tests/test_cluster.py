"""Tests for queries that materialize intermediate results, simulating a cluster with checkpoints on a shared mount."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyloom.cli import QUERIES
from tallyloom.plans.pairs import BLOCK_ROWS_SETTING
from tests.support import assert_matches_sql, settings
from tests.test_queries import get_reference_sql

pytestmark = pytest.mark.usefixtures("as_if_on_cluster")

# All rows are synthetic test data.
DELIVERY_VALUES = (
    "spring",
    "news",
    "phone",
    "video",
    1000,
    10,
    Decimal(5),
    20,
    100,
    50,
)
TABLES = {
    "ad_delivery": [
        (*DELIVERY_VALUES, date(2024, month, 1), datetime(2024, month, 2))
        for month in range(7, 13)
    ],
    "book_lines": [(1, 1, "red fox red"), (2, 2, "red hen")],
    "feed_lines": [(1, "purchases", "monday.csv", "1,7,2.50")],
    "graph_lines": list(
        enumerate(["5306 1 2", "1 5306 2", "2 5306 1 14", "14 2", "7 8", "8 7 8"], 1)
    ),
    "people": [(1, "Ash", 31, 200), (2, "Bo", 38, 400), (3, "Cy", 45, 10)],
    "posts": [(post, datetime(2024, 1, post), "#tea and #cake") for post in (1, 2)],
    "purchases": [(customer, 7, Decimal(10**customer)) for customer in range(1, 6)],
    "ratings": [
        (0, 3, 1, 0),
        *((user, movie, 4, 0) for user in range(150) for movie in (1, 2)),
    ],
}


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, records in TABLES.items():
        table(name, records).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize(
    ("name", "property_sql"),
    [
        (
            "ad_ctr_prediction",
            "count(*) = 1 AND every(total_clicks = 30 AND abs(predicted_ctr - 0.01) < 0.001)",
        ),
        (
            "approx_frequent_words",
            "count(*) = 3 AND every(total_words = 5 AND approx_count = if(word = 'red', 3, 1))",
        ),
        (
            "approx_hero_betweenness",
            "count(*) = 6 AND every(betweenness = if(hero_id = 2, 4, 0))",
        ),
        (
            "approx_separation_profile",
            "count(*) = 10 AND every(hero_count = 6) AND abs(max(approx_pairs) - 20) <= 3",
        ),
        (
            "approx_similar_movies",
            "count(*) = 1 AND every(movie1 = 1 AND movie2 = 2 AND abs(approx_score - 1) < 1e-9)",
        ),
        ("book_topics", "count(*) = 24 AND abs(sum(share) - 2) < 1e-9"),
        ("customer_segments", "count(*) = 5 AND every(segment = customer_id)"),
        (
            "hero_communities",
            "count(*) = 6 AND every(community_id = if(hero_id IN (7, 8), 7, 1))",
        ),
        (
            "hero_core_numbers",
            "count(*) = 6 AND every(core_number = if(hero_id IN (1, 2, 5306), 2, 1))",
        ),
    ],
)
def test_query_without_reference_sql_satisfies_expected_properties(
    spark, folder, name, property_sql
):
    assert QUERIES[name](spark, folder).selectExpr(property_sql).first()[0]


@pytest.mark.parametrize(
    "name",
    [
        "ad_daily_refresh",
        "ad_report",
        "bfs_distances",
        "co_rating_pairs",
        "book_keywords",
        "customer_spend_ranking",
        "customer_totals_merge",
        "degree_distribution",
        "degrees_of_separation",
        "graph_link_audit",
        "hashtag_pairs",
        "hero_components",
        "friends_by_age_band",
        "hero_link_suggestions",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    # Pair generation only uses the checkpoint directory for groups that are split into tiles.
    with settings(spark, {BLOCK_ROWS_SETTING: 2}):
        assert (
            assert_matches_sql(
                QUERIES[name](spark, folder), get_reference_sql(name), folder
            )
            > 0
        )
