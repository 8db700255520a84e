"""Tests for the advertising reports on a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tallyloom import jobs
from tallyloom.operators import ads
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def delivery(table):
    return table(
        "ad_delivery",
        [
            (
                "A",
                "s1",
                "mobile",
                "video",
                1000,
                10,
                Decimal(20),
                50,
                200,
                100,
                date(2024, 1, 1),
                None,
            ),
            (
                "A",
                "s1",
                "mobile",
                "video",
                1000,
                0,
                Decimal(5),
                10,
                100,
                0,
                date(2024, 1, 2),
                None,
            ),
            (
                "A",
                "s2",
                "desktop",
                "video",
                500,
                25,
                Decimal(25),
                40,
                100,
                25,
                date(2024, 1, 7),
                None,
            ),
            (
                "B",
                "s2",
                "mobile",
                "display",
                2000,
                20,
                Decimal(10),
                20,
                0,
                0,
                date(2024, 1, 8),
                None,
            ),
            ("B", "s3", "tablet", "display", 0, 0, Decimal(0), 5, 10, 10, None, None),
            (None,) * 12,
        ],
    )


def test_partner_with_lowest_completion_rate_ranks_first(delivery):
    assert rows(ads.top_partners(delivery)) == [("s2", 4.0, 0.2), ("s1", 2.0, 0.2)]


def test_partners_are_ranked_within_each_campaign(delivery):
    expected = [("A", 1, "s2", 4.0, 0.2), ("A", 2, "s1", 2.0, 0.2)]
    assert_rows(ads.top_partners_per_campaign(delivery), expected)
    with_null_campaign = delivery.union(delivery.replace("A", None, "campaign"))
    assert_rows(
        ads.top_partners_per_campaign(with_null_campaign, limit=1),
        [expected[0], (None, *expected[0][1:])],
    )


def test_top_partners_breaks_ties_by_site_with_nulls_last(table):
    schema = (
        "site string, impressions bigint, video_views bigint, video_completes bigint"
    )
    tied_partners = table(
        schema, [(None, 9, 3, 1), ("b", 9, 3, 1), ("B", 9, 3, 1), ("a", 9, None, 1)]
    )
    assert [row.site for row in ads.top_partners(tied_partners).collect()] == [
        "B",
        "b",
        None,
        "a",
    ]


def test_costs_drop_rows_without_clicks_and_break_ties_by_cost(delivery):
    assert rows(ads.campaign_costs(delivery)) == [
        ("A", "s2", "desktop", 5.0, 1.0, 500, 25, 25.0),
        ("B", "s2", "mobile", 1.0, 0.5, 2000, 20, 10.0),
        ("A", "s1", "mobile", 1.0, 2.0, 1000, 10, 20.0),
    ]


def test_completion_drops_only_rows_without_views(delivery):
    expected = [
        ("A", "s2", 25, 100, 25.0, 75.0),
        ("A", "s1", 100, 300, 100 / 3, 200 / 3),
        ("B", "s3", 10, 10, 100.0, 0.0),
    ]
    assert_rows(ads.video_completion(delivery), expected, ordered=True)


def test_engagement_excludes_rows_without_impressions(delivery):
    assert rows(ads.channel_engagement(delivery)) == [
        ("video", 0.04),
        ("display", 0.01),
    ]
    assert_rows(
        ads.video_vs_other_engagement(delivery),
        [("A", 0.04, None, None), ("B", None, 0.01, None)],
    )


def test_single_pass_batch_job_matches_individual_reports(spark, delivery, caplog):
    with caplog.at_level("INFO", logger="tallyloom"):
        reports = jobs.ad_report(spark, delivery)
    assert "actualized_spend: decimal(18,2)" in caplog.text
    assert rows(reports.partners) == rows(ads.top_partners(delivery))
    assert rows(reports.costs) == rows(ads.campaign_costs(delivery))
    assert rows(reports.completion) == rows(ads.video_completion(delivery))
    assert rows(reports.engagement) == rows(ads.channel_engagement(delivery))


def test_batch_job_error_lists_missing_columns(spark, delivery):
    with pytest.raises(ValueError, match="clicks"):
        jobs.ad_report(spark, delivery.drop("clicks"))


def test_rollup_distinguishes_null_campaign_from_grand_total(delivery):
    totals = (
        ads.cost_rollup(delivery)
        .filter("campaign IS NULL")
        .select("depth", "total_clicks")
    )
    assert_rows(totals, [(0, 55), (1, None), (2, None), (3, None)])


def test_rows_with_nulls_count_as_excluded(delivery):
    costs = ads.excluded_delivery(delivery).filter("report = 'costs'").drop("report")
    assert_rows(
        costs, [("A", 2, 1, 1000, 5.0), ("B", 1, 1, 0, 0.0), (None, 0, 1, 0, 0.0)]
    )


def test_rolling_window_spans_seven_calendar_days(delivery):
    trend = ads.campaign_daily_trend(delivery.replace("B", "A")).select(
        "delivery_date", "ctr_pct_7d"
    )
    assert_rows(
        trend,
        [
            (date(2024, 1, 1), 1.0),
            (date(2024, 1, 7), 35 / 15),
            (date(2024, 1, 8), 45 / 25),
        ],
    )
