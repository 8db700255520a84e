"""Skew-resistant joins that generate all row pairs within a group.

A plain self-join sends each group to a single task, whose work is quadratic in the group size. This module splits
large groups into blocks and uses each pair of blocks (a tile) as a separate join key. A task processes at most one
tile of a group at a time, and every pair is still produced. If only frequent pairs are needed, see
``tallyloom.plans.overlap``, which avoids generating most pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.plans.joins import broadcast_if_small, shuffle_partitions
from tallyloom.plans.lineage import checkpoint, materialize_with_count, materialize
from tallyloom.plans.ranking import running_totals

BLOCK_ROWS_SETTING = "spark.tallyloom.pairBlockRows"
DEFAULT_BLOCK_ROWS = 1024


def self_join(
    df: DataFrame,
    deduped_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Generate pairs like ``ordered_pairs`` for input that may contain duplicate rows.

    Tiling cannot split identical rows, so if any group exceeds the block size, ``deduped_df`` is joined instead. It
    must hold the same data as ``df`` with duplicates aggregated.
    """
    if df.groupBy(key).count().filter(f"count > {_get_block_size(df)}").isEmpty():
        return _join(df, df, [key]).filter(f"a.{order_by[0]} < b.{order_by[0]}")
    return ordered_pairs(materialize(deduped_df), key, order_by, weight)


def ordered_pairs(
    df: DataFrame, key: str, order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return all row pairs per ``key``, aliased ``a`` and ``b``, where ``a < b`` on the first ``order_by`` column.

    Large groups are split into contiguous blocks in sort order, so only tiles on or above the diagonal can contain
    a pair, and only those are generated.

    Args:
        df: input rows. They are scanned several times, so pass a materialized table.
        order_by: sort columns that uniquely identify a row within its group.
        weight: SQL expression for the number of original rows each row represents.
    """
    skewed_keys = _large_groups(df, key, weight)
    if skewed_keys is None:
        return _join(df, df, [key]).filter(f"a.{order_by[0]} < b.{order_by[0]}")
    large_df = running_totals(
        df.join(skewed_keys, key), order_by, {"_place": expr(weight)}, within=[key]
    )
    small_df = df.join(skewed_keys, key, "left_anti").selectExpr(
        *df.columns, "0 AS _block", "1 AS _blocks"
    )
    blocks_df = small_df.union(
        large_df.selectExpr(
            *df.columns, "(_place - 1) * _blocks DIV final._place", "_blocks"
        )
    )
    left = blocks_df.selectExpr(
        *df.columns,
        "_block AS _left",
        "explode(sequence(_block, _blocks - 1)) AS _right",
    )
    right = blocks_df.selectExpr(
        *df.columns, "_block AS _right", "explode(sequence(0, _block)) AS _left"
    )
    return _join(left, right, [key, "_left", "_right"]).filter(
        f"a.{order_by[0]} < b.{order_by[0]}"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, hash_cols: Sequence[str]
) -> DataFrame:
    """Inner-join two tables on ``key``, aliased ``a`` and ``b``, salting skewed keys to split them into tiles.

    Each side's block count depends on its own group size. Both inputs are scanned twice, so pass materialized tables.

    Args:
        hash_cols: columns hashed to compute the salt; they should uniquely identify a row within its group.
    """
    left_skewed_keys = _large_groups(left, key)
    right_skewed_keys = _large_groups(right, key)
    join_keys = [key]
    for salt_col, skewed_keys in {
        "_left": left_skewed_keys,
        "_right": right_skewed_keys,
    }.items():
        if skewed_keys is None:
            continue
        hash_expr = f"pmod(hash({', '.join(hash_cols)}), coalesce(_blocks, 1))"
        replicate_expr = "explode(sequence(0, coalesce(_blocks, 1) - 1))"
        salt_exprs = (
            (hash_expr, replicate_expr)
            if salt_col == "_left"
            else (replicate_expr, hash_expr)
        )
        left, right = (
            df.join(skewed_keys, key, "left").selectExpr(
                *df.columns, f"{salt_expr} AS {salt_col}"
            )
            for df, salt_expr in zip((left, right), salt_exprs, strict=True)
        )
        join_keys.append(salt_col)
    return _join(left, right, join_keys)


def _large_groups(df: DataFrame, key: str, weight: str = "1") -> DataFrame | None:
    """Return the keys that need multiple blocks, with the block count in ``_blocks``, or None if there are none."""
    num_blocks = expr(
        f"int(least(ceil(sum({weight}) / {_get_block_size(df)}), count(*))) AS _blocks"
    )
    skewed_keys, num_keys = materialize_with_count(
        checkpoint, df.groupBy(key).agg(num_blocks).filter("_blocks > 1")
    )
    return broadcast_if_small(skewed_keys, num_keys) if num_keys else None


def _join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    # The output is far larger than the input, so fix the partition count to stop AQE coalescing small partitions.
    left, right = (
        df.repartition(shuffle_partitions(df.sparkSession), *join_keys)
        for df in (left, right)
    )
    return left.alias("a").join(right.hint("merge").alias("b"), join_keys)


def _get_block_size(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
