"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.plans.joins import broadcast_if_small, join_summary
from tallyloom.plans.lineage import (
    ScratchSpace,
    checkpoint,
    materialize_with_count,
    materialize,
)


def hero_components(adjacency: DataFrame) -> DataFrame:
    """Return ``hero_id, component_id, component_size`` for every hero. Isolated heroes form singleton components."""
    exploded = adjacency.selectExpr(
        "hero_id AS src", "explode_outer(neighbours) AS dst"
    )
    edges = exploded.selectExpr("src", "coalesce(dst, src) AS dst")
    return connected_components(edges).withColumnRenamed("id", "hero_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component_id, component_size`` for every vertex in the ``src, dst`` edges, ignoring direction.

    The component id is its lowest vertex id. In each step, every vertex merges into the vertex with the lowest hash
    among itself and its neighbours. This shrinks any graph by a constant factor on average, so the number of steps
    is logarithmic in the graph's size rather than proportional to its diameter. Each hash seed is used for two
    steps, which fully contracts a star graph of any size.
    """
    with ScratchSpace() as scratch:
        merge_history: list[tuple[DataFrame, int]] = []
        edges = scratch.keep(edges.select("src", "dst"))
        for step in count():
            merge_history.append(
                materialize_with_count(
                    checkpoint, _find_merge_targets(edges, seed=step // 2)
                )
            )
            contracted, edge_count = materialize_with_count(
                scratch.keep,
                _contract_graph(edges, broadcast_if_small(*merge_history[-1])),
            )
            scratch.release(edges)
            edges = contracted
            if not edge_count:
                break

    # Resolve the contractions in reverse order so that only the final join is large.
    memberships, member_count = merge_history.pop()
    for merge_targets, vertex_count in reversed(merge_history):
        final_targets = broadcast_if_small(
            memberships.toDF("target", "final_target"), member_count
        )
        memberships = merge_targets.join(final_targets, "target", "left").selectExpr(
            "id", "coalesce(final_target, target) AS target"
        )
        member_count = vertex_count
    memberships = materialize(memberships)
    components = memberships.groupBy("target").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_summary(memberships, components, "target").drop("target")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr(
            "stack(2, src, dst) AS id",
            f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS candidate",
        )
        .groupBy("id")
        .agg(expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS target"))
    )


def _contract_graph(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        edges.join(merge_targets.toDF("src", "src_target"), "src")
        .join(merge_targets.toDF("dst", "dst_target"), "dst")
        .filter("src_target != dst_target")
        .selectExpr(
            "least(src_target, dst_target) AS src",
            "greatest(src_target, dst_target) AS dst",
        )
        .distinct()
    )
