"""Edge tables, degrees and data quality checks for adjacency rows ``hero_id, neighbours``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr

from tallyloom.plans.joins import join_summary
from tallyloom.plans.lineage import materialize, materialize_with_metrics
from tallyloom.plans.ranking import running_totals
from tallyloom.sources.adjacency import malformed_lines, parse_adjacency
from tallyloom.sources.tables import write_table


def listed_edges(adjacency: DataFrame) -> DataFrame:
    """Explode neighbours into ``src, dst`` edges, keeping duplicates and self-loops and adding no reverse edges."""
    return adjacency.selectExpr("hero_id AS src", "explode(neighbours) AS dst")


def directed_graph(adjacency: DataFrame) -> DataFrame:
    """Return the distinct edges, plus a self-loop for every hero that appears as a source or destination.

    The self-loops represent the vertices. They keep isolated heroes in the table, and in iterative algorithms
    they send each hero its own value along with its neighbours', which saves a join per iteration.
    """
    return _edges_with_self_loops(adjacency, "hero_id", "other")


def undirected_graph(adjacency: DataFrame) -> DataFrame:
    """Like ``directed_graph``, with every edge in both directions."""
    canonical_edges = _edges_with_self_loops(
        adjacency, "least(hero_id, other)", "greatest(hero_id, other)"
    )
    return canonical_edges.selectExpr(
        "stack(2, src, dst, nullif(dst, src), src) AS (src, dst)"
    ).filter("src IS NOT NULL")


def degrees(adjacency: DataFrame) -> DataFrame:
    """Return ``hero_id, connections`` for each hero with an adjacency row, counting all its neighbour entries."""
    return adjacency.groupBy("hero_id").agg(
        expr("sum(size(neighbours)) AS connections")
    )


def top_by_degree(adjacency: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` heroes with the highest degree, breaking ties by lowest id."""
    return degrees(adjacency).orderBy(desc("connections"), "hero_id").limit(limit)


def most_connected(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """Return the hero with the highest degree, with its first listed name or null."""
    top_hero = top_by_degree(adjacency, 1).first()
    if top_hero is None:
        return adjacency.sparkSession.createDataFrame(
            [], "hero_id bigint, name string, connections bigint"
        )
    return names.filter(f"hero_id = {top_hero.hero_id}").selectExpr(
        f"{top_hero.hero_id}L AS hero_id",
        "min_by(name, line_no) AS name",
        f"{top_hero.connections}L AS connections",
    )


def least_connected(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """Return one row per name entry for the heroes with the minimum degree. The minimum includes unnamed heroes."""
    hero_degrees, metrics = materialize_with_metrics(
        materialize, degrees(adjacency), fewest="min(connections)"
    )
    min_degree_heroes = hero_degrees.filter(col("connections") == metrics["fewest"])
    return names.join(min_degree_heroes, "hero_id").select(
        "hero_id", "name", "connections"
    )


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """Return the hero count for each degree and the fraction of heroes with at least that degree."""
    histogram = (
        degrees(adjacency).groupBy("connections").agg(count("*").alias("hero_count"))
    )
    cumulative = running_totals(
        histogram, [desc("connections")], {"at_least": "hero_count"}
    )
    return cumulative.selectExpr(
        "connections", "hero_count", "at_least / final.at_least AS share_at_least"
    )


def link_problems(adjacency: DataFrame) -> DataFrame:
    """Validate the edges and return one ``src, dst, problem, listings`` row per problem found.

    The problems are ``self_link``, ``repeated``, ``one_way`` (the neighbour has an adjacency row but no reverse edge)
    and ``unknown_neighbour`` (the neighbour has no adjacency row).
    """
    # Group both directions together to detect reverse edges without a self-join.
    suspect_edges = (
        listed_edges(adjacency)
        .groupBy(expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high"))
        .agg(
            expr("count_if(src <= dst) AS upward"),
            expr("count_if(src > dst) AS downward"),
        )
        .selectExpr(
            "stack(2, low, high, upward, downward, high, low, downward, upward) AS (src, dst, listings, returns)"
        )
        .filter("listings > 1 OR (listings = 1 AND returns = 0)")
    )
    known_heroes = adjacency.selectExpr("hero_id AS dst", "true AS leads").distinct()
    problems_expr = """
        array_compact(array(
            if(src = dst, 'self_link', NULL),
            if(listings > 1, 'repeated', NULL),
            if(leads AND returns = 0 AND src != dst, 'one_way', NULL),
            if(leads IS NULL, 'unknown_neighbour', NULL)
        ))
    """
    joined = join_summary(suspect_edges, known_heroes, "dst", "left")
    return joined.selectExpr(
        "src", "dst", f"explode({problems_expr}) AS problem", "listings"
    )


@dataclass(frozen=True)
class GraphAudit:
    """Results of an adjacency text audit: invalid edges and lines that could not be parsed."""

    link_problems: DataFrame
    malformed_lines: DataFrame


def audit_graph(lines: DataFrame, malformed_path: str) -> GraphAudit:
    """Validate numbered adjacency lines, quarantining malformed ones in a table at ``malformed_path``."""
    return GraphAudit(
        link_problems(parse_adjacency(lines)),
        write_table(malformed_lines(lines), malformed_path),
    )


def _edges_with_self_loops(
    adjacency: DataFrame, src_expr: str, dst_expr: str
) -> DataFrame:
    return (
        adjacency.selectExpr(
            "hero_id", "explode(array_append(neighbours, hero_id)) AS other"
        )
        .selectExpr(f"stack(2, {src_expr}, {dst_expr}, other, other) AS (src, dst)")
        .distinct()
    )
