"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018)."""

import hashlib
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, pmod, xxhash64

from tallyloom.llm.rows import nest_columns, unnest_columns
from tallyloom.llm.segments import with_global_rank, with_plan, with_segment

_RING_SIZE = 1 << 52


class _VirtualNode(NamedTuple):
    point: int
    replica: int
    shard: int


class _Transfer(NamedTuple):
    first_rank: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index within that shard.

    Each shard has ``virtual_nodes`` nodes on a hash ring, and a row maps to the next node clockwise from the hash of
    its ``key``. A shard's capacity is an even share of ``1 + slack`` times the row count; overflow rows continue
    clockwise to the next node with capacity. Without slack, shard sizes therefore differ by at most one. Adding a
    shard or some rows leaves most assignments unchanged, and more slack means fewer reassignments.

    All rows in one arc of the ring follow the same probe sequence, so overflow is planned from one count per arc and
    then applied by rank. Rows with equal keys, including null, stay together unless a shard fills up partway through
    them; a hot key with a third of all rows simply fills several shards. Duplicate rows each get a slot, empty input
    gives an empty result, and a result column replaces an input column of the same name.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be at least 1, and slack cannot be negative."
        )
    ring = _build_hash_ring(shards, virtual_nodes)
    # Rotate the ring to start just after its last node, so the first arc does not wrap around.
    rotation = _RING_SIZE - 1 - ring[-1].point
    position = (pmod(xxhash64(key), lit(_RING_SIZE)) + rotation) % _RING_SIZE
    hashed = nest_columns(df, position=position).withColumn(
        "tie", xxhash64(col("row").cast("string"))
    )
    hashed = with_global_rank(hashed, ["position", "tie"])

    arc_starts = [0, *(node.point + rotation + 1 for node in ring[:-1])]
    arc_counts = dict(
        with_segment(hashed, "position", arc_starts)
        .groupBy("segment")
        .count()
        .collect()
    )
    total_capacity = math.ceil(sum(arc_counts.values()) * (1 + slack))
    capacities = [(total_capacity + shard) // shards for shard in range(shards)]
    assigned = with_plan(
        hashed, list(_plan_transfers(ring, arc_counts, capacities)), _Transfer._fields
    )
    return unnest_columns(
        assigned,
        {
            "shard": col("shard").cast("int"),
            "slot": expr("first_slot + rank - first_rank"),
        },
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write sharded rows as Parquet, partitioned by shard with each file sorted by slot. Fails if ``path`` exists."""
    repartitioned = df.repartition("shard", floor(col("slot") / rows_per_file))
    repartitioned.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path, partitionBy="shard")


def _build_hash_ring(shards: int, virtual_nodes: int) -> list[_VirtualNode]:
    """Return the virtual nodes in clockwise order. A shard's node positions do not depend on the number of shards."""
    nodes: dict[int, _VirtualNode] = {}
    for shard in range(shards):
        for replica in range(virtual_nodes):
            point = (
                int.from_bytes(hashlib.sha256(f"{shard}/{replica}".encode()).digest())
                % _RING_SIZE
            )
            nodes.setdefault(point, _VirtualNode(point, replica, shard))
    return sorted(nodes.values())


def _plan_transfers(
    ring: list[_VirtualNode], arc_counts: Mapping[int, int], capacities: list[int]
) -> Iterator[_Transfer]:
    """Assign rank ranges to shards. All arcs try their own node before any overflows, so no rows are displaced."""
    pending, rank = {}, 0
    for arc in sorted(arc_counts):
        pending[arc] = range(rank, rank + arc_counts[arc])
        rank += arc_counts[arc]
    loads, probe_offset = [0] * len(capacities), 0
    while pending:
        for arc in sorted(pending, key=lambda arc: ring[arc].replica):
            shard = ring[(arc + probe_offset) % len(ring)].shard
            ranks = pending.pop(arc)
            n_assigned = min(len(ranks), capacities[shard] - loads[shard])
            if n_assigned:
                yield _Transfer(ranks.start, shard, loads[shard])
                loads[shard] += n_assigned
            if n_assigned < len(ranks):
                pending[arc] = ranks[n_assigned:]
        probe_offset += 1
