"""Teams of heroes, found by raising modularity in the manner of Louvain (Blondel et al., 2008)."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.operators.graph.links import undirected_graph
from tallyloom.plans.joins import lookup
from tallyloom.plans.lineage import Scratch, counted, measured
from tallyloom.plans.propagation import Network

# In each sweep only this share of the vertices may move. If all did at once, neighbours would keep swapping places.
MOVING_SHARE = 0.75

# Moves made at once can still undo each other. So each sweep without a gain halves that share, up to this many times.
FRUITLESS_SWEEPS = 3

# Once its moves offer less than this share of what they did at first, a level leaves the rest to the next, smaller one.
DWINDLED_OFFER = 0.1


class _Division(NamedTuple):
    vertices: DataFrame
    modularity: float


def communities(adjacency: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """``hero_id, community_id`` for every hero, a community being named after its lowest id.

    On each level, vertices move to the neighbouring community that gains most modularity, sweep after sweep, until
    little is left to gain. The communities then become the vertices of the next level. It ends when all the merges
    still open to a level would together gain less than ``tolerance``. Heroes only ever join along links, and all
    choices are made by hashes and ids, so the same input always gives the same division.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, but is {tolerance}.")
    with Scratch() as scratch:
        links = scratch.keep(
            undirected_graph(adjacency).selectExpr(
                "src", "dst", "bigint(src != dst) AS weight"
            )
        )
        members = scratch.keep(
            links.filter("src = dst").selectExpr("src AS id", "src AS community")
        )
        for level in count():
            with Network(
                *counted(scratch.keep, _with_receiver_degree(links))
            ) as network:
                division = _settle(network, level, tolerance, scratch)
            if division is None:
                break
            moves, superseded = division.select("id", "community"), [
                members,
                links,
                network.links,
                division,
            ]
            members, links = scratch.keep(_followed(members, moves)), scratch.keep(
                _contracted(links, moves)
            )
            scratch.release(*superseded)
        scratch.retain(members)
    names = members.groupBy("community").agg(F.min("id").alias("community_id"))
    return lookup(members, names, "community").selectExpr(
        "id AS hero_id", "community_id"
    )


def _with_receiver_degree(links: DataFrame) -> DataFrame:
    """Put each vertex's degree on its incoming links, so that no sweep needs to join a hub's many options to it."""
    return lookup(
        links, links.groupBy("dst").agg(F.sum("weight").alias("degree")), "dst"
    )


def _settle(
    network: Network, level: int, tolerance: float, scratch: Scratch
) -> DataFrame | None:
    """The best ``id, community`` that the sweeps of one level reach; None if no division beats the vertices alone."""
    alone = network.links.filter("src = dst").selectExpr(
        "src AS id", "degree", "src AS community"
    )
    alone, graph = measured(
        scratch.keep, alone, size="count(*)", link_ends="greatest(sum(degree), 1)"
    )
    ends = graph["link_ends"]
    vertices = alone
    best = _Division(alone, -1.0)
    fruitless, enough = 0, tolerance
    for sweep in count():
        volumes = vertices.groupBy("community").agg(F.sum("degree").alias("volume"))
        messages = network.send(
            lookup(vertices.select("id", "community"), volumes, "community"),
            graph["size"],
        )
        may_move = f"pmod(xxhash64({level}, {sweep}, id), 1024) < {1024 * MOVING_SHARE / 2**fruitless}"
        # A sweep also scores the division that it starts from, in decimals, whose sums do not depend on their order.
        moved, scores = measured(
            scratch.keep,
            _moved(messages, ends, may_move),
            held="sum(held::decimal(30,9))",
            on_offer="sum(on_offer::decimal(30,9))",
        )
        modularity, on_offer = (
            float(scores[name] or 0) / ends for name in ("held", "on_offer")
        )
        fruitless = 0 if modularity >= best.modularity + tolerance else fruitless + 1
        worse, best = sorted(
            [_Division(vertices, modularity), best],
            key=lambda division: division.modularity,
        )
        if worse.vertices is not best.vertices:
            scratch.release(worse.vertices)
        enough = enough if sweep else max(tolerance, DWINDLED_OFFER * on_offer)
        if on_offer < enough or fruitless == FRUITLESS_SWEEPS:
            scratch.release(moved)
            return None if best.vertices is alone else best.vertices
        vertices = moved


def _moved(messages: DataFrame, link_ends: int, may_move: str) -> DataFrame:
    """Each vertex's next community, its part of the present modularity, and what its best move would add to that."""
    # A vertex's own loop puts its present community among the options, even if no neighbour is in it.
    options = messages.groupBy("id", "degree", "community", "volume").agg(
        expr("sum(if(sender = id, 0, weight)) AS ties"),
        expr("sum(weight) AS inside"),
        expr("any(sender = id) AS is_present"),
    )
    return (
        options.withColumn(
            "gain",
            expr(f"ties - degree / {link_ends} * (volume - if(is_present, degree, 0))"),
        )
        .groupBy("id", "degree")
        .agg(
            expr("max_by(community, struct(gain, is_present, -community)) AS wanted"),
            expr("max(if(is_present, community, NULL)) AS present"),
            expr(
                f"max(if(is_present, inside - degree / {link_ends} * volume, NULL)) AS held"
            ),
            expr("2 * (max(gain) - max(if(is_present, gain, NULL))) AS on_offer"),
        )
        .selectExpr(
            "id",
            "degree",
            f"if({may_move}, wanted, present) AS community",
            "held",
            "on_offer",
        )
    )


def _followed(members: DataFrame, moves: DataFrame) -> DataFrame:
    return members.join(moves.toDF("community", "merged"), "community").selectExpr(
        "id", "merged AS community"
    )


def _contracted(links: DataFrame, moves: DataFrame) -> DataFrame:
    return (
        links.join(moves.toDF("src", "src_community"), "src")
        .join(moves.toDF("dst", "dst_community"), "dst")
        .groupBy(expr("src_community AS src"), expr("dst_community AS dst"))
        .agg(F.sum("weight").alias("weight"))
    )
