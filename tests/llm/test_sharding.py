"""Tests for shard assignment using consistent hashing with bounded loads."""

from collections import defaultdict

import pytest

from tallyloom.llm.sharding import assign_shards, write_shards
from tests.support import assert_rows, settings


def slots_by_shard(assignments):
    slots = defaultdict(list)
    for row in assignments:
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return slots


def test_shard_sizes_differ_by_at_most_one_with_skewed_key(spark):
    docs = spark.range(9001).selectExpr(
        "id", "if(id % 3 = 0, NULL, id DIV 9) AS doc_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments = assign_shards(docs, 16).collect()
    assert sorted(row.id for row in assignments) == list(range(9001))
    assert (
        sorted(map(len, slots_by_shard(assignments).values())) == [562] * 7 + [563] * 9
    )
    assert (
        len({(row.doc_id, row.shard) for row in assignments})
        <= len({row.doc_id for row in assignments}) + 16
    )


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.15), (0.25, 0.08)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        assign_shards(docs, num_shards, slack=slack).collect()
        for num_shards in (16, 17)
    )
    assert max(map(len, slots_by_shard(before).values())) <= 1250 * (1 + slack) + 1
    assert (
        0
        < len({row[:2] for row in before} - {row[:2] for row in after})
        < most_moved * 20_000
    )


def test_sharding_handles_duplicate_rows_and_column_name_collisions(
    spark, table, tmp_path
):
    docs = table(
        "doc_id bigint, rank string, shard string",
        [(1, "r", "old")] * 5 + [(None, None, None)],
    )
    assignments = assign_shards(docs, 3)
    assert (
        assignments.columns == ["doc_id", "rank", "shard", "slot"]
        and assignments.filter("rank = 'r'").count() == 5
    )
    write_shards(assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).select("shard", "slot")
    assert_rows(written, [(shard, slot) for shard in range(3) for slot in range(2)])


def test_empty_input_returns_no_rows(table):
    assert assign_shards(table("doc_id bigint", []), 4).isEmpty()
