"""Graph cohesion metrics: triangle counts and k-core decomposition. Edges are deduplicated and undirected."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from tallyloom.operators.graph.components import connected_components
from tallyloom.operators.graph.links import undirected_graph
from tallyloom.plans.joins import broadcast_if_small, join_summary
from tallyloom.plans.lineage import (
    checkpoint,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from tallyloom.plans.propagation import Network

SWEEPS_PER_CHECKPOINT = 5


def count_triangles(adjacency: DataFrame) -> DataFrame:
    """Return each hero's degree, triangle count and local clustering coefficient (``clustering``).

    Each edge is oriented from its lower-degree to its higher-degree endpoint. This bounds the out-degree by
    sqrt(2 * edges) and leaves hubs with almost no outgoing edges. Each triangle is then found exactly once by
    intersecting the out-neighbours of an edge's endpoints.
    """
    edges = materialize(undirected_graph(adjacency))
    heroes, hero_count = materialize_with_count(
        materialize, edges.groupBy("src").agg(expr("count(*) - 1 AS neighbour_count"))
    )
    degrees = broadcast_if_small(heroes, hero_count)
    out_neighbours = materialize(
        edges.join(degrees.toDF("src", "src_size"), "src")
        .join(degrees.toDF("dst", "dst_size"), "dst")
        .filter("src_size < dst_size OR (src_size = dst_size AND src < dst)")
        .groupBy("src")
        .agg(collect_list("dst").alias("kept"))
    )
    triangle_vertices = (
        out_neighbours.filter("size(kept) > 1")
        .selectExpr("src", "kept", "explode(kept) AS dst")
        .join(out_neighbours.toDF("dst", "kept_by_dst"), "dst")
        .selectExpr(
            "src", "dst", "explode(array_intersect(kept, kept_by_dst)) AS third"
        )
        .selectExpr("stack(3, src, dst, third) AS src")
    )
    return heroes.join(
        triangle_vertices.groupBy("src").count(), "src", "left"
    ).selectExpr(
        "src AS hero_id",
        "neighbour_count",
        "coalesce(count, 0) AS triangle_count",
        "if(count > 0, 2D * count / neighbour_count / (neighbour_count - 1), 0D) AS clustering",
    )


def core_numbers(adjacency: DataFrame, shortcut_every: int = 8) -> DataFrame:
    """Return each hero's ``core_number``: the largest k for which it belongs to a subgraph of minimum degree k.

    Each vertex's estimate starts at its degree and is repeatedly lowered to the largest k for which k neighbours have
    an estimate of at least k (Montresor, De Pellegrini and Miorandi, 2013). A decrease propagates only one hop per
    iteration, so long cascades are applied in bulk after every ``shortcut_every`` checkpoints.
    """
    with Network.of(undirected_graph(adjacency)) as network:
        estimates, hero_count = materialize_with_count(
            checkpoint,
            network.links.groupBy(expr("dst AS id")).agg(expr("count(*) - 1 AS core")),
        )
        for checkpoint_count in count(1):
            for _ in range(SWEEPS_PER_CHECKPOINT):
                estimates = _update_core_estimates(network.send(estimates, hero_count))
            estimates, metrics = materialize_with_metrics(
                checkpoint, estimates, drops="count_if(core < previous)"
            )
            if not metrics["drops"]:
                break
            if checkpoint_count % shortcut_every == 0:
                estimates = _cascade_core_decrements(
                    network, estimates.select("id", "core"), hero_count
                )
    return estimates.selectExpr("id AS hero_id", "int(core) AS core_number")


def _update_core_estimates(messages: DataFrame) -> DataFrame:
    # Aggregate to a histogram to keep window partitions small: there are fewer than 2 * sqrt(edges) distinct estimates.
    return (
        messages.groupBy("id", "core")
        .agg(
            expr("count_if(sender != id) AS neighbours"),
            expr("any(sender = id) AS is_own"),
        )
        .selectExpr(
            "*", "sum(neighbours) OVER (PARTITION BY id ORDER BY core DESC) AS backers"
        )
        .groupBy("id")
        .agg(
            expr("max(least(core, backers)) AS core"),
            expr("max(if(is_own, core, NULL)) AS previous"),
        )
    )


def _cascade_core_decrements(
    network: Network, estimates: DataFrame, hero_count: int
) -> DataFrame:
    """Decrement each connected component of critical vertices with equal estimates if any member has negative slack.

    A vertex with estimate k is supported by its neighbours with an estimate of at least k. Its slack is the number of
    those neighbours minus k, and it is critical if the slack is zero or negative.
    """
    support_edges = materialize(
        network.send(estimates.toDF("id", "sender_core"), hero_count)
        .join(estimates, "id")
        .filter("sender_core >= core")
    )
    slack = support_edges.groupBy("id", "core").agg(
        expr("count(*) - 1 - core AS spare")
    )
    critical_vertices = materialize(slack.filter("spare <= 0").select("id", "spare"))
    components = connected_components(
        support_edges.filter("sender_core = core")
        .join(critical_vertices, "id", "left_semi")
        .join(critical_vertices.selectExpr("id AS sender"), "sender", "left_semi")
        .selectExpr("sender AS src", "id AS dst")
    )
    unstable_components = (
        components.join(critical_vertices.filter("spare < 0"), "id")
        .select("component_id")
        .distinct()
    )
    decrements = join_summary(
        components, unstable_components, "component_id", "left_semi"
    ).selectExpr("id", "1 AS drop")
    return materialize(
        estimates.join(decrements, "id", "left").selectExpr(
            "id", "core - coalesce(drop, 0) AS core"
        )
    )
