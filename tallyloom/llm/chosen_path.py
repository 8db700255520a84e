"""Chosen-path trees over MinHash sketches (Christiani, Pagh and Sivertsen, 2018).

Each tree node hashes its path to select two sketch positions, then routes each of its documents to two children keyed
by the document's MinHash tokens at those positions. Two documents with Jaccard similarity ``s`` collide in ``2 s``
children on average. Pairs above 0.5 tend to keep colliding at any depth, while pairs below it quickly separate.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.llm import arrays
from tallyloom.llm.shingles import SKETCH_SIZE
from tallyloom.llm.tasks import Batches, map_batches, rebatch_by_key
from tallyloom.plans.joins import broadcast_if_small, join_summary
from tallyloom.plans.lineage import (
    ScratchSpace,
    materialize_with_count,
    materialize_with_metrics,
)

# Minimum expected number of children in which a pair at the similarity threshold collides.
_PAIRS_PER_NODE = 1.5
_SIMILARITY_SAMPLE_SIZE = 64


class Forest:
    """A forest with enough independent trees to find a pair exactly at ``threshold`` with probability ``recall``.

    The false negative budget is split evenly between the sketch comparison and the trees. Both bounds account for the
    binomially distributed number of matching positions in a pair's sketches, and hold at any depth.
    """

    def __init__(self, threshold: float, recall: float, leaf_size: int):
        self._leaf_size = leaf_size
        self._branches = math.ceil(_PAIRS_PER_NODE / threshold)
        match_counts = np.arange(SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_SIZE, count)) for count in match_counts]
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SKETCH_SIZE - match_counts)
        )
        max_miss_prob = (1 - recall) / 2
        self.min_agreement = int(np.searchsorted(np.cumsum(pmf), max_miss_prob))
        if self.min_agreement * self._branches <= SKETCH_SIZE:
            self._branches = SKETCH_SIZE // max(1, self.min_agreement) + 1

        collision_prob = match_counts / SKETCH_SIZE
        miss_prob = np.zeros(SKETCH_SIZE + 1)
        for _ in range(1000):
            miss_prob = (
                1 - collision_prob + collision_prob * miss_prob
            ) ** self._branches
        passes_filter = match_counts >= max(1, self.min_agreement)
        self.trees = 1
        while (
            pmf[passes_filter] @ miss_prob[passes_filter] ** self.trees > max_miss_prob
        ):
            self.trees += 1

    def candidate_links(self, sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return edges ``src, dst`` between ``vertex, tokens`` rows, such that every candidate pair shares a ``dst``.

        Small nodes are compared exhaustively and emit one edge per member. Large nodes are split further, unless their
        members are so similar that splitting would increase the number of pairs. In that case all members are
        connected to one vertex, to be compared exactly later.
        """
        roots = sketches.selectExpr(
            "vertex", "tokens", f"explode(sequence(1L, {self.trees}L)) AS node"
        )
        # Single tokens collide by chance in a large corpus, so only start counting node sizes at depth two.
        paths = self._children(self._children(roots))
        is_large = f"size > {self._leaf_size}"
        leaf_dfs, dense_edge_dfs = [], []
        while True:
            level, metrics = materialize_with_metrics(
                scratch.keep,
                _drop_singleton_nodes(paths),
                in_large=f"count_if({is_large})",
            )
            leaf_dfs.append(level.filter(f"NOT {is_large}"))
            if not metrics["in_large"]:
                break
            parents = level.filter(is_large).join(sketches, "vertex")
            dense_nodes = broadcast_if_small(
                *materialize_with_count(scratch.keep, self._dense_nodes(parents))
            )
            dense_edge_dfs.append(
                level.join(dense_nodes, "node").select("vertex", "lead")
            )
            paths = self._children(parents.join(dense_nodes, "node", "left_anti"))

        leaves = reduce(DataFrame.union, leaf_dfs).join(sketches, "vertex")
        leaves = leaves.selectExpr(
            "node",
            "vertex",
            "transform(tokens, t -> tinyint((t >> 1 & 255) - 128)) AS marks",
        )
        leaf_edges = map_batches(
            leaves.repartition("node").sortWithinPartitions("node", "vertex"),
            partial(_compare_leaves, min_agreement=self.min_agreement),
            "src long, dst long",
        )
        return reduce(DataFrame.union, dense_edge_dfs, leaf_edges)

    def _children(self, members: DataFrame) -> DataFrame:
        token_expr = f"tokens[int(pmod(xxhash64(node, branch), {SKETCH_SIZE}))]"
        branched = members.withColumn(
            "branch", expr(f"explode(sequence(1, {self._branches}))")
        )
        return branched.withColumn(
            "node", expr(f"xxhash64(node, branch, {token_expr})")
        ).drop("branch")

    def _dense_nodes(self, members: DataFrame) -> DataFrame:
        """Return ``node, lead`` for nodes whose average pair of members would collide in at least one child.

        One bit of each token is used as a random sign. Its squared mean over the members estimates the fraction of
        pairs that match at that position. This gives the mean similarity from sums alone, without enumerating pairs.
        """
        sum_of_squares = " + ".join(
            f"pow(sum(tokens[{i}] & 2) / count(*) - 1, 2)"
            for i in range(_SIMILARITY_SAMPLE_SIZE)
        )
        nodes = members.groupBy("node").agg(
            F.min("vertex").alias("lead"), expr(f"{sum_of_squares} AS squares")
        )
        return nodes.filter(
            f"squares * {self._branches} >= {_SIMILARITY_SAMPLE_SIZE}"
        ).select("node", "lead")


def _drop_singleton_nodes(paths: DataFrame) -> DataFrame:
    """Return ``node, vertex, size`` for the members of nodes with more than one member."""
    sizes = paths.groupBy("node").agg(F.count("*").alias("size"))
    return join_summary(
        paths.select("node", "vertex"), sizes.filter("size > 1"), "node"
    )


def _compare_leaves(batches: Batches, min_agreement: int) -> Batches:
    """Compare all pairs in each leaf on one byte per token, and link matches to their component's lowest vertex."""
    for batch in rebatch_by_key(batches, "node"):
        _, leaf_ids, sizes = np.unique(
            batch["node"].to_numpy(), return_inverse=True, return_counts=True
        )
        # Sort the largest leaves first, so the rows to compare at any given lag always form a prefix.
        order = np.argsort(-sizes[leaf_ids], kind="stable")
        leaf_ids = leaf_ids[order]
        vertices = batch["vertex"].to_numpy()[order]
        signatures = (
            batch["marks"].flatten().to_numpy().reshape(-1, SKETCH_SIZE)[order].T.copy()
        )
        labels = np.arange(len(leaf_ids))
        for lag in range(1, sizes.max()):
            end = sizes[sizes > lag].sum()
            agreement = (
                (signatures[:, : end - lag] == signatures[:, lag:end])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
            left = np.flatnonzero(agreement >= min_agreement)
            left = left[
                (leaf_ids[left] == leaf_ids[left + lag])
                & (labels[left] != labels[left + lag])
            ]
            if len(left):
                labels = arrays.label_components(
                    len(leaf_ids), labels[left], labels[left + lag]
                )[labels]
        has_match = np.bincount(labels)[labels] > 1
        yield pa.record_batch(
            {"src": vertices[has_match], "dst": vertices[labels[has_match]]}
        )
