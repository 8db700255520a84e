"""Tests for streaming reports: late and duplicate rows, restarts and mid-batch failures."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.sources.filesystem import HadoopFolder
from tallyloom.streaming.ads import LiveCampaignMetrics
from tallyloom.streaming.hashtags import LiveHashtagWindows
from tallyloom.streaming.purchases import LiveCustomerTotals
from tallyloom.streaming.ratings import LivePopularity, LiveSessions
from tallyloom.streaming.weather import LiveDailyRanges, LiveRecordLows
from tests.support import assert_rows, rows


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Provide a helper that appends each batch to the source, restarts the report to process it and returns it."""

    def run_batches(report_cls, *batches, **options):
        for batch in batches:
            table(report_cls.source, batch).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )
            report = report_cls(spark, tmp_path / "report", **options)
            report.catch_up(report.arrivals(tmp_path / "inbox"))
        return report

    return run_batches


def test_popularity_restores_state_after_restart(deliver, table):
    first_batch = [(1, 7, 5, 0), (1, None, 5, 0), (1, 8, 1, 0)]
    report = deliver(
        LivePopularity, first_batch, [(None, 7, None, None), (1, None, 5, 0)]
    )
    assert rows(report.ranking(table("movies", [(1, 7, "Seven")]))) == [
        (None, 2, None),
        (7, 2, "Seven"),
        (8, 1, None),
    ]


def test_late_rating_merges_two_sessions(deliver):
    first_batch = [
        (1, 1, 4, 0),
        (1, 1, 2, 3600),
        (1, 1, None, 5401),
        (None, 1, 1, 0),
        (1, 1, 1, -1),
        (1, 1, 1, None),
    ]
    assert deliver(LiveSessions, first_batch).read().count() == 3
    assert_rows(
        deliver(LiveSessions, [(1, 1, 3, 1800)] * 2).read(),
        [(1, 0, 3600, 4, 3.0), (1, 5401, 5401, 1, None)],
    )


def test_late_ad_delivery_is_aggregated_by_event_date(deliver):
    def make_delivery_row(clicks):
        return (
            None,
            "s",
            "tv",
            "c",
            100,
            clicks,
            Decimal("1.50"),
            0,
            0,
            0,
            date(2024, 3, 1),
            None,
        )

    report = deliver(
        LiveCampaignMetrics,
        [make_delivery_row(1), make_delivery_row(0)],
        [make_delivery_row(5)],
    )
    assert rows(report.read()) == [
        (None, "tv", date(2024, 3, 1), 200, 6, 3.0, 3.0, 0.5)
    ]


@pytest.mark.parametrize("remember_for", [None, "1 day"])
def test_redelivered_posts_are_deduplicated(deliver, remember_for):
    # These posts are synthetic test data.
    post = (1, datetime(2024, 12, 20, 10, 30), "#Go #go")
    late_post = (3, datetime(2024, 12, 20, 10, 29), "#GO")
    report = deliver(
        LiveHashtagWindows,
        [post, post, (2, None, "#go")],
        [post, late_post],
        remember_for=remember_for,
    )
    windows = [((9, 30), 1), ((10, 0), 2), ((10, 30), 1)]
    assert_rows(
        report.read(),
        [(datetime(2024, 12, 20, *start), "#go", count) for start, count in windows],
    )


def test_record_low_keeps_earliest_date_on_tie(deliver):
    first_batch = [
        ("S", 20240105, "TMIN", -30.0),
        ("S", 20240109, "TMIN", 5.0),
        ("S", 20240110, "TMIN", -9999.0),
    ]
    report = deliver(
        LiveRecordLows,
        first_batch,
        [("S", 20240102, "TMIN", -30.0), ("S", 20240231, "TMIN", -80.0)],
    )
    assert rows(report.read()) == [("S", -30.0, 20240102, 20240109)]


def test_daily_range_requires_both_tmin_and_tmax(deliver):
    assert (
        rows(
            deliver(
                LiveDailyRanges,
                [("S", 20240105, "TMIN", 30.0), ("S", 20240106, "TMAX", 5.0)],
            ).read()
        )
        == []
    )
    report = deliver(
        LiveDailyRanges, [("S", 20240105, "TMAX", 10.0), ("S", 20240105, "TMAX", 20.0)]
    )
    assert rows(report.read()) == [("S", 20240105, 3.0, 2.0, -1.0, True)]


@pytest.mark.parametrize(
    ("kind", "row"),
    [
        (
            LiveCampaignMetrics,
            lambda n: (
                str(n),
                "s",
                "tv",
                "c",
                9,
                1,
                Decimal(1),
                0,
                0,
                0,
                date(2024, 3, 1),
                None,
            ),
        ),
        (LiveDailyRanges, lambda n: (str(n), 20240105, "TMIN", 30.0)),
        (LiveHashtagWindows, lambda n: (n, datetime(2024, 12, 20, 10), f"#tag{n}")),
    ],
)
def test_single_new_row_does_not_rewrite_month_partition(spark, deliver, kind, row):
    dirs_before = set(
        deliver(kind, list(map(row, range(2000)))).table.current_folders()
    )
    dirs_after = set(deliver(kind, [row(2000)]).table.current_folders())
    assert (
        dirs_before < dirs_after
        and spark.read.parquet(*dirs_after - dirs_before).count() <= 2
    )


def test_resuming_table_without_checkpoint_raises(spark, table, deliver, tmp_path):
    restored_table = LivePopularity(spark, tmp_path / "report").table
    restored_table.merge(
        table("movie_id bigint, rating_count bigint, batch bigint", [(7, 1, 0)])
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        deliver(LivePopularity, [(1, 7, 5, 0)])


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    ("kind", "row", "expected"),
    [
        (LiveCustomerTotals, (None, 1, Decimal("0.10")), (None, 3, 0.3)),
        (LiveSessions, (1, 1, 4, 9), (1, 9, 9, 3, 4.0)),
    ],
)
def test_failed_batch_is_applied_exactly_once_on_restart(
    deliver, monkeypatch, after_publishing, kind, row, expected
):
    original_publish = HadoopFolder.publish

    def failing_publish(*args):
        if after_publishing:
            original_publish(*args)
        raise InterruptedError

    deliver(kind, [row])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFolder, "publish", failing_publish)
        deliver(kind, [row])
    assert rows(deliver(kind, [row]).read()) == [expected]
