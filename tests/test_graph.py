"""Tests for graph analytics against hand-computed results and brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyloom.operators.graph import cohesion, communities, components, links
from tallyloom.sources import inputs
from tallyloom.sources.adjacency import parse_adjacency
from tests.support import assert_rows, rows

# Hero 1 has two adjacency lines, 7 and 8 are isolated, and 9 has no line of its own. The malformed lines are synthetic.
SMALL_GRAPH_LINES = [
    "1 2  3",
    "2\t1 04",
    " 3 1 4 ",
    "1 5",
    "4 2 3 6",
    "5 1",
    "6 4 9",
    "7",
    "8",
    "",
    None,
    "1 7 x",
    "1 " + "7" * 19,
]


@pytest.fixture(scope="module")
def small(lines):
    return parse_adjacency(lines(*SMALL_GRAPH_LINES))


@pytest.fixture(scope="module")
def names(spark, lines):
    return inputs.hero_names(
        spark,
        lines(*(f'{hero} "NODE {hero}"' for hero in range(1, 8)), '1 "ALIAS"', "7"),
    )


@pytest.fixture(scope="module")
def listed():
    """Build adjacency lists for the test graph.

    The graph has four dense clusters, a hub, a dangling path, a directed cycle, a disconnected pair,
    an isolated vertex, duplicate edges and a self-loop.
    """
    rng = random.Random(3)
    neighbours = defaultdict(list)
    clusters = [range(start, start + 9) for start in (0, 10, 20, 30)]
    undirected_edges = [
        pair
        for cluster in clusters
        for pair in combinations(cluster, 2)
        if rng.random() < 0.6
    ]
    undirected_edges += [(0, hero) for hero in [15, 25, 35, *range(100, 140)]] + [
        (38, 50),
        (2**40, 2**41),
    ]
    for a, b in undirected_edges + [(hero, hero + 1) for hero in range(50, 54)]:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for a, b in [(1, 70), (70, 71), (71, 72), (72, 70), (2, 80), (2, 80), (3, 3)]:
        neighbours[a].append(b)
    return {**neighbours, 90: [], 80: []}


@pytest.fixture(scope="module")
def graph(table, listed):
    return as_adjacency(
        table, {hero: neighbours for hero, neighbours in listed.items() if hero != 80}
    )


def as_adjacency(table, neighbours):
    return table("hero_id bigint, neighbours array<bigint>", neighbours.items())


def to_undirected(listed):
    return {
        a: {b for b in listed if b != a and (b in listed[a] or a in listed[b])}
        for a in listed
    }


def search(listed, source, max_hops=10**6):
    """Return each reachable hero's distance and shortest-path count using breadth-first search."""
    visited, frontier = {source: (0, 1)}, {source: 1}
    for hops in range(1, max_hops + 1):
        path_counts = Counter()
        for hero, count in frontier.items():
            path_counts.update(
                {neighbour: count for neighbour in set(listed[hero]) - visited.keys()}
            )
        if not path_counts:
            break
        visited |= {hero: (hops, count) for hero, count in path_counts.items()}
        frontier = path_counts
    return visited


def reference_core_numbers(listed):
    remaining = to_undirected(listed)
    core_numbers = {}
    current_core = 0
    while remaining:
        hero = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_numbers[hero] = current_core = max(current_core, len(remaining[hero]))
        for neighbour in remaining.pop(hero):
            remaining[neighbour].discard(hero)
    return core_numbers


def test_edges_and_degrees_ignore_whitespace_and_skip_malformed_lines(small):
    assert links.listed_edges(small).count() == 13
    assert dict(rows(links.degrees(small))) == {
        1: 3,
        2: 2,
        3: 2,
        4: 3,
        5: 1,
        6: 2,
        7: 0,
        8: 0,
    }
    assert_rows(
        links.degree_distribution(small),
        [(0, 2, 1.0), (1, 1, 0.75), (2, 3, 0.625), (3, 2, 0.25)],
    )


def test_long_adjacency_line_is_not_truncated(lines):
    assert rows(
        links.degrees(parse_adjacency(lines(" ".join(map(str, range(200_001))))))
    ) == [(0, 200_000)]


def test_most_connected_breaks_ties_by_lowest_id_and_uses_first_name(small, names):
    assert rows(links.most_connected(small, names)) == [(1, "NODE 1", 3)]
    assert rows(links.most_connected(small, names.filter("hero_id > 1"))) == [
        (1, None, 3)
    ]


def test_least_connected_returns_one_row_per_name_record(small, names):
    assert_rows(links.least_connected(small, names), [(7, "NODE 7", 0), (7, None, 0)])


def test_audit_reports_invalid_edges_and_quarantines_malformed_lines(lines, tmp_path):
    audit = links.audit_graph(
        lines("1 1 1 2 3 4", "2 1 1", "3", " ", "4 n/a"), str(tmp_path / "malformed")
    )
    assert rows(audit.malformed_lines) == [(5, "4 n/a")]
    assert_rows(
        audit.link_problems,
        [
            (1, 1, "self_link", 2),
            (1, 1, "repeated", 2),
            (2, 1, "repeated", 2),
            (1, 3, "one_way", 1),
            (1, 4, "unknown_neighbour", 1),
        ],
    )


def test_components_match_brute_force(graph, listed, any_scale):
    component_by_hero = {hero: search(to_undirected(listed), hero) for hero in listed}
    assert_rows(
        components.hero_components(graph),
        [
            (hero, min(members), len(members))
            for hero, members in component_by_hero.items()
        ],
    )


def test_connected_components_handles_long_path_graph(spark):
    path_edges = spark.range(5, 5005).selectExpr("id AS src", "id + 1 AS dst")
    members = components.connected_components(path_edges)
    assert rows(members.groupBy("component_id", "component_size").count()) == [
        (5, 5001, 5001)
    ]


def test_triangles_match_brute_force(graph, listed, any_scale):
    undirected, expected = to_undirected(listed), []
    for hero, neighbours in undirected.items():
        closes_triangle = [b in undirected[a] for a, b in combinations(neighbours, 2)]
        expected.append(
            (
                hero,
                len(neighbours),
                sum(closes_triangle),
                sum(closes_triangle) / max(len(closes_triangle), 1),
            )
        )
    assert_rows(cohesion.count_triangles(graph), expected)


def test_core_numbers_match_peeling(graph, listed, any_scale):
    assert dict(rows(cohesion.core_numbers(graph))) == reference_core_numbers(listed)


def test_core_numbers_shortcut_resolves_long_peeling_cascades(table, listed):
    dangling_path = {hero: [hero + 1] for hero in range(1000, 1600)} | {1600: [0]}
    connecting_path = {hero: [hero + 1] for hero in range(2000, 2050)} | {
        2000: [2001, 1],
        2050: [11],
    }
    neighbours = listed | dangling_path | connecting_path
    assert dict(
        rows(cohesion.core_numbers(as_adjacency(table, neighbours), shortcut_every=1))
    ) == reference_core_numbers(neighbours)


def exact_betweenness(edges):
    """Compute betweenness centrality with Brandes's algorithm. The edges must be distinct."""
    heroes, endpoints = np.unique(edges, return_inverse=True)
    (src, dst), betweenness = endpoints.reshape(-1, 2).T, np.zeros(len(heroes))
    for source_vector in np.eye(len(heroes)):
        path_counts = source_vector
        dependencies = np.zeros(len(heroes))
        edges_by_level = []
        while (
            frontier_edges := np.flatnonzero(
                (path_counts > 0)[src] & (path_counts == 0)[dst]
            )
        ).size:
            edges_by_level.append((src[frontier_edges], dst[frontier_edges]))
            path_counts = path_counts + np.bincount(
                dst[frontier_edges], path_counts[src[frontier_edges]], len(heroes)
            )
        for parents, children in reversed(edges_by_level[1:]):
            dependencies += np.bincount(
                parents,
                path_counts[parents]
                / path_counts[children]
                * (1 + dependencies[children]),
                len(heroes),
            )
        betweenness += dependencies
    return Counter(dict(zip(heroes.tolist(), betweenness, strict=True)))


def test_communities_are_modular_connected_and_deterministic(graph, listed, any_scale):
    assignments = dict(rows(communities.detect_communities(graph)))
    undirected = to_undirected(listed)
    total_degree = sum(map(len, undirected.values()))
    modularity = 0
    assert assignments.keys() == listed.keys()
    for community_id in set(assignments.values()):
        members = {hero for hero in assignments if assignments[hero] == community_id}
        assert (
            community_id == min(members)
            and members <= search(undirected, community_id).keys()
        )
        modularity += (
            sum(len(undirected[hero] & members) for hero in members) / total_degree
        )
        modularity -= (
            sum(len(undirected[hero]) for hero in members) / total_degree
        ) ** 2
    assert modularity > 0.55
    assert (
        dict(rows(communities.detect_communities(graph.repartition(3)))) == assignments
    )


def test_communities_merge_across_levels_until_modularity_converges(table):
    # The optimal partition of this ring has 12 communities and a modularity of 0.833. Each level only roughly
    # doubles the community size, so several levels are needed.
    ring = as_adjacency(table, {hero: [(hero + 1) % 144] for hero in range(144)})
    assignments = dict(rows(communities.detect_communities(ring)))
    internal_edge_count = sum(
        assignments[hero] == assignments[(hero + 1) % 144] for hero in assignments
    )
    assert (
        internal_edge_count / 144
        - sum((size / 144) ** 2 for size in Counter(assignments.values()).values())
        > 0.82
    )
