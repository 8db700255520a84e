"""Graph queries over the tables ``graph_lines`` and ``hero_name_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.jobs import SOURCE_HERO, TARGET_HERO
from tallyloom.operators.graph import (
    betweenness,
    centrality,
    cohesion,
    communities,
    components,
    links,
    traversal,
)
from tallyloom.operators.graph.suggestions import link_suggestions
from tallyloom.operators.graph.traversal import MAX_HOPS
from tallyloom.plans.lineage import scratch_path
from tallyloom.queries.sql_fragments import split_lines, parse_integer_sql
from tallyloom.sources import inputs
from tallyloom.sources.tables import read_table

_GRAPH = r"""
lists AS MATERIALIZED (
    SELECT regexp_extract_all(line, '[0-9]+')::BIGINT[] AS ids FROM graph_lines
    WHERE regexp_full_match(line, '[\s\v]*[0-9]{1,18}([\s\v]+[0-9]{1,18})*[\s\v]*')
),
edges AS MATERIALIZED (SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM lists),
degrees AS (SELECT ids[1] AS hero_id, sum(len(ids) - 1)::BIGINT AS connections FROM lists GROUP BY hero_id),
heroes AS (SELECT DISTINCT unnest(ids) AS hero_id FROM lists),
mutual AS (SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst)"""

_NAMES = f"""(
    SELECT line_no, {parse_integer_sql("fields[1]")} AS hero_id, fields[2] AS name FROM {split_lines("hero_name_lines", " ")}
)"""

_DISTANCES = """
walks (source_id, hero_id, hops) AS (
    SELECT source_id, source_id, 0 FROM sources
    UNION SELECT source_id, dst, hops + 1 FROM walks JOIN edges ON src = hero_id WHERE hops < 10
),
distances AS MATERIALIZED (SELECT source_id, hero_id, min(hops) AS distance FROM walks GROUP BY source_id, hero_id)"""

_FROM_SOURCE = (
    f"{_GRAPH}, sources AS (SELECT {SOURCE_HERO}::BIGINT AS source_id), {_DISTANCES}"
)

ADJACENCY_EDGES_SQL = f"WITH {_GRAPH} FROM edges"


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the adjacency lists into a table of directed edges."""
    return links.listed_edges(_read_adjacency(spark, data_dir))


HERO_DEGREES_SQL = f"WITH {_GRAPH} FROM degrees"


def hero_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's degree (number of co-appearances)."""
    return links.degrees(_read_adjacency(spark, data_dir))


MOST_CONNECTED_HERO_SQL = f"""
WITH {_GRAPH}
SELECT hero_id, name, connections FROM degrees LEFT JOIN {_NAMES} USING (hero_id)
ORDER BY connections DESC, hero_id, line_no LIMIT 1
"""


def most_connected_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hero with the most co-appearances."""
    return jobs.most_connected_hero(
        spark, _read_graph_lines(spark, data_dir), _read_name_lines(spark, data_dir)
    )


LEAST_CONNECTED_HEROES_SQL = f"""
WITH {_GRAPH}
SELECT hero_id, name, connections FROM degrees JOIN {_NAMES} USING (hero_id)
WHERE connections = (SELECT min(connections) FROM degrees)
"""


def least_connected_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all named heroes tied for the fewest co-appearances."""
    return jobs.least_connected_heroes(
        spark, _read_graph_lines(spark, data_dir), _read_name_lines(spark, data_dir)
    )


DEGREE_DISTRIBUTION_SQL = f"""
WITH {_GRAPH}
SELECT connections, count(*) AS hero_count,
       sum(hero_count) OVER (ORDER BY connections DESC) / sum(hero_count) OVER () AS share_at_least
FROM degrees GROUP BY connections
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution of the co-appearance graph."""
    return links.degree_distribution(_read_adjacency(spark, data_dir))


GRAPH_LINK_AUDIT_SQL = f"""
WITH {_GRAPH}, counted AS (SELECT src, dst, count(*) AS listings FROM edges GROUP BY src, dst)
SELECT src, dst, 'self_link' AS problem, listings FROM counted WHERE src = dst
UNION ALL SELECT src, dst, 'repeated', listings FROM counted WHERE listings > 1
UNION ALL SELECT src, dst, 'unknown_neighbour', listings FROM counted ANTI JOIN degrees ON hero_id = dst
UNION ALL SELECT src, dst, 'one_way', listings FROM counted SEMI JOIN degrees ON hero_id = dst
          ANTI JOIN counted back ON back.src = counted.dst AND back.dst = counted.src
"""


def graph_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report self-loops, duplicate edges, one-way edges and unknown neighbours.

    Malformed lines are written to the shared directory.
    """
    return links.audit_graph(
        _read_graph_lines(spark, data_dir), scratch_path(spark, "malformed-graph-lines")
    ).link_problems


BFS_DISTANCES_SQL = (
    f"WITH RECURSIVE {_FROM_SOURCE} SELECT hero_id, distance FROM distances"
)


def bfs_distances(
    spark: SparkSession,
    data_dir: str,
    source: int = SOURCE_HERO,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Compute the BFS distance from ``source`` to every hero within ``max_hops``."""
    return traversal.distances(_read_adjacency(spark, data_dir), source, max_hops)


DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_FROM_SOURCE}, goal AS (SELECT min(distance) AS hops FROM distances WHERE hero_id = {TARGET_HERO})
SELECT {SOURCE_HERO}::BIGINT AS source_id, {TARGET_HERO}::BIGINT AS target_id, hops AS distance,
       (SELECT count(*) FROM edges JOIN distances ON hero_id = src
        WHERE dst = {TARGET_HERO} AND distances.distance = hops - 1) AS directions
FROM goal
"""


def degrees_of_separation(
    spark: SparkSession,
    data_dir: str,
    source: int = SOURCE_HERO,
    target: int = TARGET_HERO,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the hop distance between two heroes and the number of edges into ``target`` on shortest paths."""
    return jobs.degrees_of_separation(
        spark, _read_graph_lines(spark, data_dir), source, target, max_hops
    )


SHORTEST_PATH_COUNTS_SQL = f"""
WITH RECURSIVE {_FROM_SOURCE},
routes (hero_id, distance, path_count) AS (
    SELECT source_id, 0, 1::BIGINT FROM sources
    UNION ALL
    SELECT dst, next.distance, sum(path_count)::BIGINT
    FROM routes JOIN (SELECT DISTINCT src, dst FROM edges) ON src = routes.hero_id
    JOIN distances next ON next.hero_id = dst AND next.distance = routes.distance + 1
    GROUP BY dst, next.distance
)
FROM routes
"""


def shortest_path_counts(
    spark: SparkSession,
    data_dir: str,
    source: int = SOURCE_HERO,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Count the distinct shortest paths from ``source`` to every hero within ``max_hops``."""
    return traversal.path_counts(_read_adjacency(spark, data_dir), source, max_hops)


SHORTEST_ROUTE_SQL = f"""
WITH RECURSIVE {_FROM_SOURCE},
route (step, hero_id) AS (
    SELECT distance, hero_id FROM distances WHERE hero_id = {TARGET_HERO}
    UNION ALL
    SELECT distance, min(src) FROM route JOIN edges ON dst = route.hero_id
    JOIN distances ON distances.hero_id = src AND distance = step - 1 GROUP BY distance
)
SELECT DISTINCT ON (step) step, hero_id, name FROM route LEFT JOIN {_NAMES} USING (hero_id) ORDER BY line_no
"""


def shortest_route(
    spark: SparkSession,
    data_dir: str,
    source: int = SOURCE_HERO,
    target: int = TARGET_HERO,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return one shortest path from ``source`` to ``target``, with hero names."""
    names_df = inputs.hero_names(spark, _read_name_lines(spark, data_dir))
    return traversal.shortest_route(
        _read_adjacency(spark, data_dir), names_df, source, target, max_hops
    )


HUB_SEPARATION_PROFILE_SQL = f"""
WITH RECURSIVE {_GRAPH},
sources AS (SELECT hero_id AS source_id FROM degrees ORDER BY connections DESC, hero_id LIMIT 10), {_DISTANCES}
SELECT source_id, distance, count(*) AS hero_count FROM distances GROUP BY source_id, distance
"""


def hub_separation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heroes by hop distance from each of the ten highest-degree heroes."""
    return traversal.hub_profiles(_read_adjacency(spark, data_dir))


HERO_TRIANGLES_SQL = f"""
WITH {_GRAPH},
closed AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS hero_id FROM mutual a
    JOIN mutual b ON b.src = a.dst JOIN mutual c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst
)
SELECT *, CASE WHEN neighbour_count > 1 THEN 2 * triangle_count / (neighbour_count * (neighbour_count - 1)) ELSE 0 END
    AS clustering
FROM (
    SELECT hero_id, (SELECT count(*) FROM mutual WHERE src = hero_id) AS neighbour_count,
           (SELECT count(*) FROM closed WHERE closed.hero_id = heroes.hero_id) AS triangle_count
    FROM heroes
)
"""


def hero_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's triangle count and local clustering coefficient."""
    return cohesion.count_triangles(_read_adjacency(spark, data_dir))


HERO_LINK_SUGGESTIONS_SQL = f"""
WITH {_GRAPH},
links AS MATERIALIZED (SELECT DISTINCT src, dst FROM mutual WHERE src != dst)
SELECT src AS hero_id, row_number() OVER (PARTITION BY src ORDER BY common_neighbours DESC, dst)::INT AS rank,
       dst AS suggested_hero_id, common_neighbours
FROM (
    SELECT a.src, b.dst, count(*) AS common_neighbours
    FROM links a JOIN links b ON a.dst = b.src AND a.src != b.dst GROUP BY ALL
) ANTI JOIN links USING (src, dst)
QUALIFY rank <= 10
"""


def hero_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-adjacent heroes for each hero, ranked by number of common neighbours."""
    return link_suggestions(_read_adjacency(spark, data_dir))


HERO_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH},
labels (hero_id, component_id) USING KEY (hero_id) AS (
    SELECT hero_id, hero_id FROM heroes
    UNION ALL
    SELECT dst, min(labels.component_id) FROM labels JOIN mutual ON src = labels.hero_id
    JOIN recurring.labels known ON known.hero_id = dst AND labels.component_id < known.component_id GROUP BY dst
)
SELECT hero_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""


def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-appearance graph."""
    return components.hero_components(_read_adjacency(spark, data_dir))


def hero_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's core number (k-core decomposition)."""
    return cohesion.core_numbers(_read_adjacency(spark, data_dir))


def hero_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's PageRank score."""
    return centrality.pagerank(_read_adjacency(spark, data_dir))


def hero_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of heroes who mostly co-appear with each other."""
    return communities.detect_communities(_read_adjacency(spark, data_dir))


def approx_hero_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hero's betweenness centrality."""
    return betweenness.approx_betweenness(_read_adjacency(spark, data_dir))


def approx_separation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hero pairs within each hop distance from 1 to 10."""
    return centrality.approx_separation_profile(_read_adjacency(spark, data_dir))


def _read_graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_lines")


def _read_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_name_lines")


def _read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_graph(spark, _read_graph_lines(spark, data_dir))
