"""Near-duplicate detection using a chosen-path similarity join, verified against the full shingle sets.

1. Sketch every text in a single scan. Documents with identical shingle sets share one vertex.
2. Generate candidate groups with chosen-path trees (see ``chosen_path``). Tree nodes that find largely the same group
   are merged into one neighbourhood.
3. Verify each neighbourhood by exact comparison. Large ones are partitioned into blocks, which are first compared with
   the pivot (the most central member). Only members not connected to the pivot are then compared with all blocks. If
   there are many, the neighbourhood is first split into groups that can contain matches (see ``rare_shingles``).
4. Compute connected components over the verified edges, of which there is one per member and block.

No step materializes all pairs of a group, and no task holds more than two blocks. Runtime is linear for a very large
group of near-duplicates, or of pages that share a template. It is quadratic only for a very large group of texts that
consist entirely of common passages but do not match, and that work is distributed over tiles (pairs of blocks).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    nullif,
    octet_length,
    struct,
    xxhash64,
)

from tallyloom.llm import arrays, shingles
from tallyloom.llm.chosen_path import Forest
from tallyloom.llm.rare_shingles import find_candidate_groups
from tallyloom.llm.rows import DOCUMENT_KEY, NULL_ID, with_document_key, unnest_columns
from tallyloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_values,
    split_batches,
    rebatch_by_key,
)
from tallyloom.operators.graph.components import connected_components
from tallyloom.plans.joins import broadcast_if_small, join_summary, shuffle_partitions
from tallyloom.plans.lineage import (
    ScratchSpace,
    materialize_with_count,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria and tuning parameters for the similarity join.

    Attributes:
        words: the number of words per shingle.
        percent: the minimum Jaccard similarity of two shingle sets, as a percentage.
        recall: the probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
        leaf_size: the maximum size of a tree node whose sketches are compared pairwise.
        block_documents, block_bytes: the approximate block size, in documents and in bytes of text.
        tiled_blocks: split a neighbourhood before tiling if its members not connected to the pivot fill more than
            this many blocks. Does not affect the result.
    """

    words: int = 5
    percent: int = 75
    recall: float = 0.9999
    leaf_size: int = 4096
    block_documents: int = 512
    block_bytes: int = 4 << 20
    tiled_blocks: int = 8

    def __post_init__(self) -> None:
        sizes = (
            self.words,
            self.leaf_size,
            self.block_documents,
            self.block_bytes,
            self.tiled_blocks,
        )
        if not 0 < self.percent <= 100 or not 0 < self.recall < 1 or min(sizes) < 1:
            raise ValueError(
                "percent must lie in (0, 100], recall in (0, 1), and all sizes must be at least 1."
            )


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept`` (true for its first document).

    A document's shingle set holds the distinct word n-grams (5-grams by default) of its full text, with A-Z
    lower-cased. A shorter text forms a single shingle. A null, empty or blank text has an empty set, matches nothing
    and is kept. A component with no ids has a null ``component_id``. See the ``rows`` module for how ids, ties and
    other columns are handled.
    """
    keyed_docs = with_document_key(docs)
    assignments = _cluster_documents(keyed_docs, similarity)
    return unnest_columns(
        keyed_docs.join(assignments, DOCUMENT_KEY),
        ["n_shingles", "component_id", "kept"],
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the first document of each component, with its columns unchanged. Duplicate rows are returned once."""
    keyed_docs = with_document_key(docs)
    representatives = _cluster_documents(keyed_docs, similarity).filter("kept")
    return unnest_columns(
        keyed_docs.join(representatives, DOCUMENT_KEY, "left_semi").dropDuplicates(
            DOCUMENT_KEY
        ),
        [],
    )


def _cluster_documents(
    keyed_docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return a materialized table of ``doc, variant, n_shingles, component_id, kept``, with one row per document."""
    sketch = map_values(
        "row.text",
        partial(shingles.sketch, width=similarity.words),
        shingles.SKETCH_TYPE,
        SLICE_BYTES,
    )
    sketched = keyed_docs.select(
        *DOCUMENT_KEY, octet_length("row.text").alias("bytes"), sketch.alias("sketch")
    )
    with ScratchSpace(free_shuffles=True) as scratch:
        # Once materialized, the generated row ids are stable vertex ids, independent of the document ids.
        indexed = sketched.selectExpr(
            *DOCUMENT_KEY,
            "bytes",
            "sketch.*",
            "monotonically_increasing_id() AS number",
        )
        indexed = scratch.keep(indexed)
        non_empty_docs = indexed.filter("n_shingles > 0").drop("tokens")
        vertex_by_digest = non_empty_docs.groupBy("digest").agg(
            F.min("number").alias("vertex")
        )
        documents = scratch.keep(
            join_summary(non_empty_docs, vertex_by_digest, "digest").drop("digest")
        )
        vertices = documents.filter("number = vertex")

        sketches = indexed.selectExpr("number AS vertex", "tokens").join(
            vertices, "vertex", "left_semi"
        )
        forest = Forest(
            similarity.percent / 100, similarity.recall, similarity.leaf_size
        )
        candidates = forest.candidate_links(scratch.keep(sketches), scratch)
        candidates = scratch.keep(
            candidates.groupBy("src", "dst").agg(F.count("*").alias("meetings"))
        )
        members = _build_neighbourhoods(
            candidates, vertices, keyed_docs, similarity, scratch
        )
        components = connected_components(
            _verify_candidates(members, similarity, scratch)
        )
        components = components.selectExpr("id AS vertex", "component_id AS label")

        labelled = documents.join(components, "vertex", "left").withColumn(
            "label", coalesce("label", "vertex")
        )
        labelled = scratch.keep(labelled.select(*DOCUMENT_KEY, "n_shingles", "label"))
        doc_key = struct(*DOCUMENT_KEY)
        clustered = join_summary(
            labelled,
            labelled.groupBy("label").agg(F.min(doc_key).alias("first")),
            "label",
        ).drop("label")
        empty_docs = indexed.filter("n_shingles = 0").select(
            *DOCUMENT_KEY, "n_shingles", doc_key.alias("first")
        )
        assignments = clustered.unionByName(empty_docs).select(
            *DOCUMENT_KEY,
            "n_shingles",
            nullif("first.doc", lit(NULL_ID)).alias("component_id"),
            (doc_key == col("first")).alias("kept"),
        )
        return scratch.retain(scratch.keep(assignments.distinct()))


def _build_neighbourhoods(
    candidates: DataFrame,
    vertices: DataFrame,
    keyed_docs: DataFrame,
    similarity: SimilaritySettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return overlapping groups covering all candidate pairs, as ``vertex, neighbourhood, load, meetings, text``.

    Edges with the same ``dst`` form a star, and each star is merged into the lowest-id star that contains its centre.
    This single hop combines the trees' results for the same group, while keeping a long chain of revisions in small
    pieces. ``load`` is the fraction of a block that a member occupies.
    """
    star_mapping = (
        candidates.groupBy("src").agg(F.min("dst")).toDF("dst", "neighbourhood")
    )
    memberships = join_summary(candidates, star_mapping, "dst").groupBy(
        col("src").alias("vertex"), "neighbourhood"
    )
    load_expr = f"least(1D, greatest(bytes / {similarity.block_bytes}, 1 / {similarity.block_documents})) AS load"
    candidate_docs = vertices.join(
        candidates.selectExpr("src AS vertex"), "vertex", "left_semi"
    )
    candidate_docs = broadcast_if_small(
        *materialize_with_count(
            scratch.keep, candidate_docs.selectExpr(*DOCUMENT_KEY, "vertex", load_expr)
        )
    )
    texts = (
        keyed_docs.select(*DOCUMENT_KEY, "row.text")
        .join(candidate_docs, DOCUMENT_KEY)
        .drop(*DOCUMENT_KEY)
    )
    members = texts.dropDuplicates(["vertex"]).join(
        memberships.agg(F.sum("meetings").alias("meetings")), "vertex"
    )
    return scratch.keep(members)


def _verify_candidates(
    members: DataFrame, similarity: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Return edges ``src, dst`` with the same connected components as all similar pairs within the neighbourhoods."""
    layout = members.groupBy("neighbourhood").agg(
        ceil(F.sum("load")).alias("blocks"),
        max_by("vertex", struct("meetings", "vertex")).alias("pivot"),
    )
    block_ids_expr = "if(vertex = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(vertex), blocks)))"
    blocks = (
        join_summary(members, layout, "neighbourhood")
        .withColumn("block", explode(expr(block_ids_expr)))
        .selectExpr(
            "*",
            "xxhash64(neighbourhood, block) AS tile",
            "blocks = 1 OR vertex = pivot AS settled",
        )
    )
    edges, metrics = materialize_with_metrics(
        scratch.keep, _label_tile_members(blocks, similarity), apart="count_if(apart)"
    )
    if metrics["apart"]:
        unresolved = edges.filter("apart").select("neighbourhood", "vertex", "apart")
        flagged = members.join(unresolved, ["neighbourhood", "vertex"], "left").fillna(
            {"apart": False}
        )
        edges = edges.union(
            _label_tile_members(
                _build_tiles(_split_large_neighbourhoods(flagged, similarity, scratch)),
                similarity,
            )
        )
    return (
        edges.filter("vertex != label")
        .selectExpr("vertex AS src", "label AS dst")
        .distinct()
    )


def _split_large_neighbourhoods(
    members: DataFrame, similarity: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Split neighbourhoods with many members not connected to the pivot (``apart``) into candidate groups."""
    unresolved_loads = (
        members.filter("apart").groupBy("neighbourhood").agg(F.sum("load").alias("rim"))
    )
    oversized, count = materialize_with_count(
        scratch.keep, unresolved_loads.filter(col("rim") > similarity.tiled_blocks)
    )
    if not count:
        return members
    oversized = broadcast_if_small(oversized, count)
    members_to_split = members.join(
        oversized, "neighbourhood", "left_semi"
    ).withColumnRenamed("neighbourhood", "family")
    members_to_split = scratch.keep(
        members_to_split.withColumn("member", xxhash64("family", "vertex"))
    )
    groups = find_candidate_groups(
        members_to_split, similarity.words, similarity.percent, scratch
    )
    regrouped = (
        members_to_split.join(groups, "member")
        .withColumnRenamed("part", "neighbourhood")
        .select(members.columns)
    )
    return members.join(oversized, "neighbourhood", "left_anti").unionByName(regrouped)


def _build_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of members not connected to the pivot (``apart``) with every block in its neighbourhood."""
    layout = members.groupBy("neighbourhood").agg(
        expr("ceil(sum(if(apart, load, 0))) AS rim"),
        expr("ceil(sum(if(apart, 0, load))) AS core"),
    )
    block_expr = "if(apart, pmod(xxhash64(vertex, 1), rim), rim + pmod(xxhash64(vertex, 1), core)) AS block"
    return (
        join_summary(members, layout.filter("rim > 0"), "neighbourhood")
        .selectExpr(
            "*",
            block_expr,
            "explode(sequence(0L, rim + if(apart, core, 0) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(neighbourhood, least(block, other), greatest(block, other)) AS tile",
            "true AS settled",
            "*",
        )
    )


def _label_tile_members(tiles: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute connected components within each tile.

    Each member's ``label`` is the first vertex of its component. ``apart`` is true if that vertex is not ``settled``.
    """
    tiles = tiles.select("tile", "settled", "neighbourhood", "vertex", "text")
    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), "tile")
    return map_batches(
        partitioned.sortWithinPartitions("tile", desc("settled"), "vertex"),
        partial(_compare_tiles, similarity=similarity),
        "neighbourhood long, vertex long, label long, apart boolean",
    )


def _compare_tiles(batches: Batches, similarity: SimilaritySettings) -> Batches:
    for batch in rebatch_by_key(split_batches(batches, "text"), "tile"):
        hashes, offsets = shingles.shingle_sets(batch["text"], similarity.words)
        tile_bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(batch["tile"].to_numpy())), len(batch)
        )
        edges = []
        for start, end in zip(tile_bounds[:-1], tile_bounds[1:], strict=True):
            tile_offsets = offsets[start : end + 1]
            sets = shingles.ShingleSets(
                hashes[tile_offsets[0] : tile_offsets[-1]],
                tile_offsets - tile_offsets[0],
            )
            edges.append(
                start + np.stack(shingles.similar_pairs(sets, similarity.percent))
            )
        roots = arrays.label_components(len(batch), *np.concatenate(edges, axis=1))
        label_cols = {
            "label": batch["vertex"].take(roots),
            "apart": ~np.asarray(batch["settled"])[roots],
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("neighbourhood", "vertex")} | label_cols
        )
