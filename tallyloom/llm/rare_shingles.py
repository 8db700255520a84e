"""Exact partitioning of a large family of similar texts, such as pages from one template, by their rarest shingles.

MinHash sketches cannot separate pairs just below the similarity threshold from true matches, but exact counts can.
With the family's shingles ordered from rare to common, the overlap of two members is bounded by the number of shingles
either has remaining from their first shared one (prefix and positional filtering; Xiao, Wang, Lin and Yu, 2008). For
pages that share only the template, that shingle comes too late in the order, so they are never compared.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, max_by, row_number, size, struct

from tallyloom.llm import shingles
from tallyloom.llm.tasks import SLICE_BYTES, map_values
from tallyloom.operators.graph.components import connected_components
from tallyloom.plans.joins import join_summary
from tallyloom.plans.lineage import ScratchSpace


def find_candidate_groups(
    members: DataFrame, width: int, threshold_pct: int, scratch: ScratchSpace
) -> DataFrame:
    """Map ``member, family, text`` rows to ``member, part`` so that any two similar members of a family share a group.

    The group id ``part`` is the lowest member id. Members that provably match no other are omitted. Pairs are never
    enumerated: each posting is checked against bounds aggregated over all postings of its shingle.
    """
    prefixes = scratch.keep(
        _prefix_postings(_build_postings(members, width), threshold_pct)
    )
    bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
        max_by("member", struct("reach", "member")).alias("centre"),
    )
    candidates = join_summary(prefixes, bounds, "shingle").filter(
        "reach >= smallest AND size <= furthest AND member != centre"
    )
    edges = scratch.keep(
        candidates.selectExpr("member AS src", "centre AS dst").distinct()
    )
    scratch.release(prefixes)
    return connected_components(edges).selectExpr(
        "id AS member", "component_id AS part"
    )


def _build_postings(members: DataFrame, width: int) -> DataFrame:
    """Build ``member, size, shingle`` postings, with shingle hashes namespaced by family."""
    hashes = map_values(
        "text", partial(shingles.hash_lists, width=width), "array<long>", SLICE_BYTES
    )
    return (
        members.select("member", "family", hashes.alias("hashes"))
        .withColumn("size", size("hashes"))
        .selectExpr("member", "family", "size", "explode(hashes) AS hash")
        .selectExpr("member", "size", "xxhash64(family, hash) AS shingle")
    )


def _prefix_postings(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep postings that could be a match's first shared shingle. ``reach`` is the other set's maximum size."""
    doc_frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    by_frequency_desc = Window.partitionBy("member").orderBy(desc("holders"), "shingle")
    return (
        join_summary(postings, doc_frequencies, "shingle")
        .withColumn("remaining", row_number().over(by_frequency_desc))
        .filter(f"100L * remaining >= {threshold_pct}L * size")
        .selectExpr(
            "member",
            "size",
            "shingle",
            f"{100 + threshold_pct}L * remaining DIV {threshold_pct} - size AS reach",
        )
    )
