"""Tests for atomic, exactly-once batch merges into stored tables."""

from datetime import date
from decimal import Decimal

import pytest

from tallyloom.operators.incremental import (
    CustomerTotals,
    DailyPartnerTotals,
    LatestRatings,
)
from tallyloom.sources.filesystem import HadoopFolder
from tests.support import assert_rows, rows

DELIVERY_SCHEMA = "delivery_date date, site string, impressions bigint, clicks bigint, actualized_spend decimal(18,2)"
FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def stop_the_job(*_):
    raise InterruptedError


def test_late_batch_rewrites_only_affected_partitions_and_is_idempotent(
    spark, table, tmp_path
):
    totals = DailyPartnerTotals(spark, tmp_path)
    assert rows(totals.read()) == []
    totals.add(
        table(
            DELIVERY_SCHEMA,
            [(MONDAY, "s", 5, 1, Decimal(2)), (TUESDAY, None, 7, None, None)],
        ),
        "first",
    )
    files_before = set(totals.table.read().inputFiles())
    late_df = table(
        DELIVERY_SCHEMA,
        [(TUESDAY, None, -2, None, Decimal(1)), (None, "s", 1, 1, None)],
    )
    assert totals.add(late_df, "second")
    assert not DailyPartnerTotals(spark, tmp_path).add(late_df, "second")
    expected = [
        (MONDAY, "s", 1, 5, 1, 2.0),
        (TUESDAY, None, 2, 5, None, 1.0),
        (None, "s", 1, 1, 1, None),
    ]
    assert_rows(totals.read(), expected)
    (unchanged_file,) = files_before & set(totals.table.read().inputFiles())
    assert str(MONDAY) in unchanged_file


def test_interrupted_merge_leaves_table_unchanged(spark, table, tmp_path, monkeypatch):
    totals = DailyPartnerTotals(spark, tmp_path)
    batch_df = table(DELIVERY_SCHEMA, [(MONDAY, "s", 5, 1, None)])
    totals.add(batch_df, "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "publish", stop_the_job)
        totals.add(batch_df, "second")
    assert rows(totals.read()) == [(MONDAY, "s", 1, 5, 1, None)]
    totals.add(batch_df, "second")
    assert rows(totals.read()) == [(MONDAY, "s", 2, 10, 2, None)]


def test_publish_rejects_existing_version(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.publish("1.json", "mine")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "theirs")
    assert folder.read("1.json") == "mine"


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_latest_ratings_are_independent_of_batch_order(spark, table, tmp_path, order):
    batches = [
        [(1, 1, 5, 10), (2, 1, 4, None), (3, 1, 2, 7), (None, 1, 3, 9)],
        [(1, 1, None, 20), (2, 1, 1, -5), (3, 1, 10, 7), (3, 1, None, 7)],
        [],
    ]
    store = LatestRatings(spark, tmp_path)
    for batch_index in order:
        store.upsert(table("ratings", batches[batch_index]))
    assert_rows(store.read(), [(1, 1, None, 20), (2, 1, 1, -5), (3, 1, 10, 7)])
    assert store.table.version() == len(order)


def test_small_upserts_defer_compaction_until_threshold(spark, table, tmp_path):
    store = LatestRatings(spark, tmp_path)
    store.upsert(table("ratings", [(user, 1, 1, 0) for user in range(20)]))
    (base_dir,) = store.table.current_folders()
    for user in range(4):
        store.upsert(table("ratings", [(user, 1, 5, 1)]))
    assert (
        base_dir in store.table.current_folders()
        and len(store.table.current_folders()) <= 3
    )
    assert_rows(
        store.read(),
        [(user, 1, 5, 1) if user < 4 else (user, 1, 1, 0) for user in range(20)],
    )
    store.upsert(table("ratings", [(user, 1, 5, 1) for user in range(4, 20)]))
    (compacted_dir,) = store.table.current_folders()
    assert_rows(
        spark.read.parquet(compacted_dir), [(user, 1, 5, 1) for user in range(20)]
    )


def test_merge_files_applies_each_file_once_and_quarantines_malformed_lines(
    spark, table, tmp_path
):
    totals = CustomerTotals(spark, tmp_path)
    history = [
        (1, 1, Decimal("1.10")),
        (2, 1, Decimal(2)),
        (None, 1, Decimal(9)),
        (4, 1, None),
    ]
    totals.open_with(table("purchases", history))
    # The malformed lines are synthetic test data.
    first_batch = [
        ("a.csv", 1, "1,x,2.20"),
        ("a.csv", 2, "guest,1,3"),
        ("a.csv", 3, " "),
    ]
    totals.merge_files(table(FILE_LINES_SCHEMA, first_batch))
    totals.merge_files(
        table(
            FILE_LINES_SCHEMA,
            [*first_batch, ("b.csv", 4, '"3",,-1'), ("b.csv", 5, "3,1,1e2")],
        )
    )
    assert_rows(
        totals.read(),
        [(1, 2, 3.3, "updated"), (2, 1, 2.0, "unchanged"), (3, 1, -1.0, "inserted")],
    )
    assert_rows(
        totals.rejected_lines(), [("a.csv", 2, "guest,1,3"), ("b.csv", 5, "3,1,1e2")]
    )
    assert_rows(totals.applied_files(), [("a.csv",), ("b.csv",)])
