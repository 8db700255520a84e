"""Tests for the shared query plan helpers: correctness and partition balance under key skew."""

import random
from itertools import accumulate, combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tallyloom.plans import lineage
from tallyloom.plans.joins import fits_broadcast, join_summary
from tallyloom.plans.pairs import BLOCK_ROWS_SETTING, ordered_pairs, tiled_join
from tallyloom.plans.ranking import running_totals
from tests.support import assert_rows, get_executed_plan, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_fraction(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {lineage.CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df, count = lineage.materialize_with_count(
                lineage.materialize, spark.range(5)
            )
    assert count == 5 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(lineage, "CHECKPOINT_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        lineage.get_shared_dir(spark)


def test_cluster_rejects_local_dir_unless_shared_mount(
    spark, monkeypatch, as_if_on_cluster
):
    original_write = lineage._write
    with monkeypatch.context() as patch:
        # Simulate an unshared mount, where the first task's output stays on its executor's local disk.
        patch.setattr(
            lineage,
            "_write",
            lambda df, path: original_write(df.filter(spark_partition_id() > 0), path),
        )
        for _ in range(2):
            with pytest.raises(RuntimeError, match="local file system"):
                lineage.get_shared_dir(spark)
            with settings(spark, {lineage.SHARED_MOUNT_SETTING: "true"}):
                assert lineage.get_shared_dir(spark)
    assert lineage.get_shared_dir(spark) == spark.conf.get(lineage.CHECKPOINT_SETTING)


def test_shared_mount_probe_runs_once_and_cleans_up(
    spark, monkeypatch, as_if_on_cluster
):
    original_write, probe_paths = lineage._write, []
    monkeypatch.setattr(
        lineage,
        "_write",
        lambda df, path: probe_paths.append(path) or original_write(df, path),
    )
    assert lineage.get_shared_dir(spark) == lineage.get_shared_dir(spark)
    assert len(probe_paths) == 1 and not Path(probe_paths[0]).exists()


def test_scratch_space_deletes_only_its_own_checkpoints(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    external_df = lineage.materialize(spark.range(3))
    with lineage.ScratchSpace(free_shuffles=True) as scratch:
        released_df, scoped_df, retained_df = (
            scratch.keep(external_df) for _ in range(3)
        )
        scratch.release(released_df, external_df)
        scratch.retain(retained_df)
        assert not exists_on_disk(released_df) and exists_on_disk(scoped_df)
    assert (
        not exists_on_disk(scoped_df)
        and retained_df.count() == external_df.count() == 3
    )


def test_fits_broadcast_accounts_for_row_count_and_payload_size(spark):
    assert fits_broadcast(spark.range(1), 1000)
    assert not fits_broadcast(spark.range(1), 10**8)
    assert not fits_broadcast(spark.range(1), 1000, payload_bytes=10**6)


def test_join_summary_allows_aqe_skew_join(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(
            facts.join(facts.groupBy("key").count(), "key")
        )
        assert "skew=true" in get_executed_plan(
            join_summary(facts, facts.groupBy("key").count(), "key")
        )


def test_running_totals_accumulate_across_range_partitions(spark):
    numbers = spark.range(600).selectExpr("id % 2 AS parity", "id")
    with settings(spark, NO_COALESCE_CONF):
        totals = running_totals(
            numbers, [desc("id")], {"total": "id"}, within=["parity"]
        )
        for parity in (0, 1):
            ids = range(598 + parity, -1, -2)
            expected = [
                (row_id, total, sum(ids))
                for row_id, total in zip(ids, accumulate(ids), strict=True)
            ]
            assert_rows(
                totals.filter(f"parity = {parity}").select(
                    "id", "total", "final.total"
                ),
                expected,
            )


def test_tiled_join_spreads_skewed_key_across_partitions(spark):
    members = lineage.materialize(spark.range(400).selectExpr("7 AS team", "id"))
    with settings(spark, {BLOCK_ROWS_SETTING: 25}):
        pairs = tiled_join(members, members, "team", ["id"]).selectExpr(
            "a.id AS left", "b.id AS right"
        )
        assert pairs.count() == pairs.distinct().count() == 400**2
        assert largest_partition_fraction(pairs) < 0.25


def test_ordered_pairs_uses_only_upper_triangular_tiles(spark):
    members = lineage.materialize(spark.range(100).selectExpr("7 AS team", "id"))
    with settings(spark, {BLOCK_ROWS_SETTING: 25}):
        pairs = rows(
            ordered_pairs(members, "team", ["id"]).select(
                "a.id", "b.id", "_left", "_right"
            )
        )
    assert sorted(pairs) == [
        (a, b, a // 25, b // 25) for a, b in combinations(range(100), 2)
    ]
