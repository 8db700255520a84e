"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH with exact reranking.

Both inputs have the columns ``vec_id`` and ``embedding``; others are ignored. Rows are dropped if the id is null or
the vector is null, empty, zero, or contains a null or non-finite component. Shorter vectors are zero-padded. Rows
that share an id are treated as one item, scored by its closest vector. An empty input produces an empty result.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, xxhash64

from tallyloom.llm import arrays
from tallyloom.llm.stable_hashing import HashTables
from tallyloom.llm.tasks import Batches, map_batches, split_batches
from tallyloom.plans.joins import broadcast_if_small
from tallyloom.plans.lineage import (
    ScratchSpace,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from tallyloom.plans.ranking import top_per_group

logger = logging.getLogger(__name__)

_BLOCK_VALUES = 1 << 19
_QUERIES_PER_PRODUCT = 256

# Parallel arrays of query ids, candidate ids and scores.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Layout and tuning parameters for the LSH index.

    Attributes:
        recall: target fraction of true neighbours to find. The search uses the fewest probes that reach it on a sample.
        sample_queries: size of the tuning sample. Its ground truth is computed by brute force over all rows.
        tables: number of independent hash tables, each of which indexes every vector once.
        width: quantisation width of a projection. At 3, each one carries a little over one bit about a unit vector.
        bucket_rows: target mean bucket size, which sets the number of projections per table. Raised to at least the
            square root of the vector count; otherwise enumerating a query's buckets would cost more than scoring them.
        max_probes: maximum probes per query and table. If the target recall needs more, coarser buckets are used.
        tile_values: approximate maximum number of vector components per side in a task. Does not affect the result.
    """

    recall: float = 0.97
    sample_queries: int = 200
    tables: int = 4
    width: float = 3.0
    bucket_rows: int = 32
    max_probes: int = 2048
    tile_values: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (
            self.sample_queries,
            self.tables,
            self.bucket_rows,
            self.max_probes,
            self.tile_values,
        )
        if not 0 < self.recall <= 1 or self.width <= 0 or min(counts) < 1:
            raise ValueError(
                "recall must lie in (0, 1], and all other settings but the seed must be positive."
            )


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query as ``query_id, rank, vec_id, score``.

    Each vector is hashed to one bucket per table, and each query probes its most likely buckets. Candidates are
    reranked by the exact cosine similarity of the original vectors in double precision. Ties go to the smaller id and
    self-matches are excluded. Queries with fewer than ``k`` candidates fall back to brute force, so each query gets
    ``k`` results whenever that many exist.
    """
    with ScratchSpace(free_shuffles=True) as scratch:
        job = _Search(vectors, queries, k, settings, scratch)
        neighbours = scratch.keep(job.nearest(job.queries, *job.tune()))
        complete_ids = neighbours.filter(f"rank = {k:d}").selectExpr("query_id AS id")
        fallback_queries, fallback_count = materialize_with_count(
            scratch.keep, job.queries.join(complete_ids, "id", "left_anti")
        )
        if not fallback_count:
            return scratch.retain(neighbours)
        return materialize(
            neighbours.join(
                complete_ids.toDF("query_id"), "query_id", "left_semi"
            ).union(job.exact(fallback_queries))
        )


def exact_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Like ``search``, but use blockwise brute force over all rows. Intended as ground truth for measuring recall."""
    with ScratchSpace(free_shuffles=True) as scratch:
        job = _Search(vectors, queries, k, settings, scratch)
        return materialize(job.exact(job.queries))


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``retrieved``, or 1 if there are none to find."""
    hits = ground_truth.join(
        retrieved.selectExpr("query_id", "vec_id", "1D AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(zeroifnull(hit)), 1D)").first()[0]


@dataclass(frozen=True)
class _VectorFormat:
    """Binary vector encoding. Components are serialised as raw bytes so Spark can copy each vector in one operation."""

    component: np.dtype
    dimensions: int

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode the vectors into a zero-padded, double-precision matrix with one row per vector."""
        data, offsets = arrays.flatten_bytes(
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        matrix = np.zeros((len(vectors), self.dimensions))
        lengths = np.diff(offsets) // self.component.itemsize
        matrix[np.arange(self.dimensions) < lengths[:, None]] = data.view(
            self.component
        )
        return matrix


class _Search:
    """Materialises the valid rows of both inputs and runs search passes over them."""

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        k: int,
        settings: SearchSettings,
        scratch: ScratchSpace,
    ):
        if k < 1:
            raise ValueError("k must be at least 1.")
        self._k = k
        self._settings = settings
        self._scratch = scratch
        # Single-precision vectors are shuffled as is, and upcast only in the task that scores them.
        input_types = {df.select("embedding").dtypes[0][1] for df in (vectors, queries)}
        vector_type = (
            "array<float>" if input_types == {"array<float>"} else "array<double>"
        )
        dtype = np.dtype(np.float32 if vector_type == "array<float>" else np.float64)
        metrics = {
            "size": "count(*)",
            "width": f"max(length(vector)) DIV {dtype.itemsize}",
        }
        self._points, vector_stats = materialize_with_metrics(
            scratch.keep, _prepare_vectors(vectors, vector_type), **metrics
        )
        self.queries, query_stats = materialize_with_metrics(
            scratch.keep, _prepare_vectors(queries, vector_type), **metrics
        )
        self._size = vector_stats["size"]
        self._dimensions = max(vector_stats["width"] or 1, query_stats["width"] or 1)
        self._format = _VectorFormat(dtype, self._dimensions)
        # Queries may be replicated to every tile, so scale tiles with the query count to keep replicas from dominating.
        target_rows = max(_BLOCK_VALUES // self._dimensions, 2 * query_stats["size"])
        self._tile_rows = max(
            1, min(target_rows, settings.tile_values // self._dimensions)
        )

    def tune(self) -> tuple[HashTables, int]:
        """Return the most selective hash tables and the fewest probes that reach the target recall on the sample."""
        query_vectors, neighbour_vectors = self._sample_pairs()
        bucket_rows = max(self._settings.bucket_rows, math.sqrt(self._size))
        num_hashes = (
            int(math.log2(max(1, self._size / bucket_rows)))
            if len(query_vectors)
            else 0
        )
        while num_hashes:
            tables = self._tables(self._settings.tables, num_hashes)
            required_probes = np.sort(
                np.concatenate(
                    list(
                        _probes_needed(
                            tables,
                            query_vectors,
                            neighbour_vectors,
                            self._settings.max_probes,
                        )
                    )
                )
            )
            probes = required_probes[
                math.ceil(self._settings.recall * len(required_probes)) - 1
            ]
            if np.isfinite(probes):
                sample_recall = np.mean(required_probes <= probes)
                logger.info(
                    "%d directions and %d probes per table reach a recall of %.3f.",
                    num_hashes,
                    probes,
                    sample_recall,
                )
                return tables, int(probes)
            num_hashes -= 1
        return self._tables(1, 0), 1

    def exact(self, queries: DataFrame) -> DataFrame:
        """Return the exact nearest neighbours by searching a single table with a single bucket."""
        return self.nearest(queries, self._tables(1, 0), 1)

    def nearest(self, queries: DataFrame, tables: HashTables, probes: int) -> DataFrame:
        """Return each query's top ``k`` candidates across all hash tables.

        Large tables are searched sequentially, so only one is on disk at a time. Each pass prunes candidates that
        score clearly below the current top ``k``.
        """
        first_table, *remaining_tables = (
            tables.apart()
            if self._size * self._dimensions > self._settings.tile_values
            else [tables]
        )
        top_k = self._ranked(
            self._met(
                queries.selectExpr("*", "double(NULL) AS to_beat"), first_table, probes
            )
        )
        for table in remaining_tables:
            top_k = self._scratch.keep(top_k)
            kth_scores = top_k.filter(f"rank = {self._k:d}").selectExpr(
                "query_id AS id", "score AS to_beat"
            )
            top_k = self._ranked(
                self._met(queries.join(kth_scores, "id", "left"), table, probes).union(
                    top_k.drop("rank")
                )
            )
        return top_k

    def _met(self, queries: DataFrame, tables: HashTables, probes: int) -> DataFrame:
        """Score candidates by cogrouping both sides by cell (a group of buckets), splitting skewed cells into tiles."""
        layout = {
            "tables": tables,
            "cells": math.ceil(
                2 * len(tables.origins) * max(1, self._size) / self._tile_rows
            ),
            "form": self._format,
        }
        schema = "cell long, buckets array<long>, id long, vector binary"
        index_cells = map_batches(
            self._points, partial(_assign_to_cells, probes=1, **layout), schema
        )
        query_cells = map_batches(
            queries,
            partial(_assign_to_cells, probes=probes, **layout),
            f"{schema}, to_beat double",
        )
        assignments = index_cells.selectExpr("cell", "true AS stored").union(
            query_cells.selectExpr("cell", "false")
        )
        split_counts = assignments.groupBy("cell").agg(
            expr(f"ceil(count_if(stored) / {self._tile_rows}) AS stored_parts"),
            expr(f"ceil(count_if(NOT stored) / {self._tile_rows}) AS asking_parts"),
        )
        split_counts = broadcast_if_small(
            *materialize_with_count(
                self._scratch.keep,
                split_counts.filter("stored_parts > 0 AND asking_parts > 0"),
            )
        )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.join(split_counts, "cell").selectExpr(
                "cell",
                f"pmod(xxhash64(id), {side}_parts) AS {side}_part",
                f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part",
                *df.columns[1:],
            )

        tile_keys = ["cell", "stored_part", "asking_part"]
        k = self._k
        form = self._format
        return (
            assign_tiles(index_cells, "stored", "asking")
            .groupBy(tile_keys)
            .cogroup(assign_tiles(query_cells, "asking", "stored").groupBy(tile_keys))
            .applyInArrow(
                lambda left, right: _top_k_in_tile(left, right, k, form),
                "query_id long, vec_id long, score double",
            )
        )

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        top_k = top_per_group(
            deduplicated, ["query_id"], [desc("score"), "vec_id"], self._k
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _tables(self, tables: int, num_hashes: int) -> HashTables:
        return HashTables.draw(
            self._dimensions,
            tables,
            num_hashes,
            self._settings.width,
            self._settings.seed,
        )

    def _sample_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return vectors of sampled queries and their true neighbours. Index rows pad the sample if it is too small."""
        sample_size = self._settings.sample_queries
        pool = self.queries.withColumn("spare", lit(False)).union(
            self._points.withColumn("spare", lit(True))
        )
        sample = self._scratch.keep(
            pool.orderBy("spare", xxhash64("id"))
            .limit(sample_size)
            .drop("spare")
            .distinct()
        )
        ground_truth = self._scratch.keep(
            self.exact(sample).join(
                broadcast(sample.toDF("query_id", "asking")), "query_id"
            )
        )
        pairs = self._points.toDF("vec_id", "answer").join(
            broadcast(ground_truth), "vec_id"
        )
        pairs = (
            pairs.orderBy("query_id", "vec_id").limit(sample_size * self._k).toArrow()
        )
        return self._format.matrix(pairs["asking"]), self._format.matrix(
            pairs["answer"]
        )


def _prepare_vectors(rows: DataFrame, vector_type: str) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS {vector_type}) AS vector"
    )
    return map_batches(
        typed.dropna(), _serialize_valid_vectors, "id long, vector binary"
    )


def _serialize_valid_vectors(batches: Batches) -> Batches:
    """Serialise vectors to bytes, keeping only rows with a positive, finite norm. Null components are read as NaN."""
    for batch in split_batches(batches, "vector", _BLOCK_VALUES):
        offsets = arrays.get_offsets(batch["vector"])
        values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            squared_norms = np.bincount(
                arrays.parent_indices(offsets),
                np.square(values, dtype=np.float64),
                len(batch),
            )
        rows = pa.record_batch(
            {"id": batch["id"], "vector": arrays.binary_array(values, offsets)}
        )
        yield rows.filter((squared_norms > 0) & (squared_norms < np.inf))


def _block_slices(num_rows: int, values_per_row: int) -> Iterator[slice]:
    step = max(1, _BLOCK_VALUES // values_per_row)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _probes_needed(
    tables: HashTables,
    query_vectors: np.ndarray,
    neighbour_vectors: np.ndarray,
    max_probes: int,
) -> Iterator[np.ndarray]:
    """Yield the probes per table each query needs to find its neighbour, or infinity if more than ``max_probes``."""
    unique_queries, query_idx = np.unique(query_vectors, axis=0, return_inverse=True)
    for block in _block_slices(len(unique_queries), len(tables.origins) * max_probes):
        in_block = (query_idx >= block.start) & (query_idx < block.stop)
        probed_buckets = tables.probes(unique_queries[block], max_probes)[
            query_idx[in_block] - block.start
        ]
        hits = (
            probed_buckets == tables.buckets(neighbour_vectors[in_block])[..., None]
        ).any(axis=1)
        yield np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)


def _assign_to_cells(
    batches: Batches, tables: HashTables, probes: int, cells: int, form: _VectorFormat
) -> Batches:
    """Group each vector's buckets into one row per cell, so the vector is shuffled to each cell at most once."""
    buckets_per_row = len(tables.origins) * probes
    for batch in batches:
        for block in _block_slices(
            len(batch), buckets_per_row + min(buckets_per_row, cells) * form.dimensions
        ):
            rows = batch[block]
            buckets = tables.probes(form.matrix(rows["vector"]), probes).reshape(
                len(rows), -1
            )
            cell_ids = (
                arrays.mix64(buckets.view(np.uint64)) % np.uint64(cells)
            ).astype(np.int64)
            row_cell_keys = (np.arange(len(rows))[:, None] * cells + cell_ids).ravel()
            order = np.argsort(row_cell_keys)
            run_starts = np.flatnonzero(arrays.run_start_mask(row_cell_keys[order]))
            row_idx, cell_ids = np.divmod(row_cell_keys[order][run_starts], cells)
            bucket_lists = arrays.list_array(
                buckets.ravel()[order], np.append(run_starts, len(order))
            )
            yield pa.record_batch(
                [cell_ids, bucket_lists, *rows.take(row_idx).columns],
                ["cell", "buckets", *rows.column_names],
            )


class _TileSide:
    """Decoded vectors for one side of a tile, with a mapping from bucket id to row indices."""

    def __init__(self, rows: pa.Table, form: _VectorFormat):
        self.ids = rows["id"].to_numpy()
        self.vectors = form.matrix(rows["vector"])
        self.norms = np.sqrt(np.einsum("nd,nd->n", self.vectors, self.vectors))
        self.units = np.divide(
            self.vectors,
            self.norms[:, None],
            out=np.empty(self.vectors.shape, np.float32),
        )
        bucket_lists = rows["buckets"].combine_chunks()
        buckets = bucket_lists.flatten().to_numpy()
        order = np.argsort(buckets, kind="stable")
        bucket_ids, run_starts = np.unique(buckets[order], return_index=True)
        row_indices = np.split(
            arrays.parent_indices(arrays.get_offsets(bucket_lists))[order],
            run_starts[1:],
        )
        self.by_bucket = dict(zip(bucket_ids.tolist(), row_indices, strict=False))


def _top_k_in_tile(
    index_rows: pa.Table, query_rows: pa.Table, k: int, form: _VectorFormat
) -> pa.Table:
    index = _TileSide(_limit_duplicate_vectors(index_rows, k + 1), form)
    queries = _TileSide(query_rows, form)
    kth_scores = query_rows["to_beat"].fill_null(-np.inf).to_numpy()
    scored_pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    unranked_count = 0
    for query_idx, vector_idx in _find_candidate_pairs(index, queries, kth_scores, k):
        for block in _block_slices(len(query_idx), form.dimensions):
            i, j = query_idx[block], vector_idx[block]
            # Unlike matmul, einsum sums every pair in the same order, so identical vectors get identical scores.
            dot_products = np.einsum("nd,nd->n", queries.vectors[i], index.vectors[j])
            scored_pairs.append(
                (
                    queries.ids[i],
                    index.ids[j],
                    dot_products / (queries.norms[i] * index.norms[j]),
                )
            )
        unranked_count += len(query_idx)
        if unranked_count > _BLOCK_VALUES:
            scored_pairs = [_top_k(scored_pairs, k)]
            unranked_count = 0
    return pa.table(list(_top_k(scored_pairs, k)), ["query_id", "vec_id", "score"])


def _limit_duplicate_vectors(rows: pa.Table, limit: int) -> pa.Table:
    """Keep the ``limit`` lowest ids per distinct vector, since lower ids win ties, and return the rows sorted by id."""
    ids = rows["id"].to_numpy()
    vector_codes = (
        rows["vector"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort((ids, vector_codes))
    order = order[
        arrays.run_start_mask(vector_codes[order]) | arrays.run_start_mask(ids[order])
    ]
    order = order[
        np.arange(len(order))
        - np.searchsorted(vector_codes[order], vector_codes[order])
        < limit
    ]
    return rows.take(order[np.argsort(ids[order])])


def _find_candidate_pairs(
    index: _TileSide, queries: _TileSide, kth_scores: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of query-vector pairs that share a bucket, pruning those that cannot reach the top ``k``.

    All pairs are scored by single-precision matrix multiplication. A pair is pruned only if it scores below ``k``
    others by more than the rounding tolerance. The ``index`` rows must be sorted by id.
    """
    tolerance = (index.units.shape[1] + 4) * float(np.finfo(np.float32).eps)
    thresholds = (kth_scores - tolerance).astype(np.float32)
    shared_buckets = index.by_bucket.keys() & queries.by_bucket.keys()
    for bucket in sorted(
        shared_buckets, key=lambda bucket_id: -len(index.by_bucket[bucket_id])
    ):
        for vector_block in _block_slices(
            len(index.by_bucket[bucket]), _QUERIES_PER_PRODUCT
        ):
            vector_idx = index.by_bucket[bucket][vector_block]
            unit_vectors = index.units[vector_idx]
            id_starts = np.flatnonzero(arrays.run_start_mask(index.ids[vector_idx]))
            group_starts = id_starts[:: max(1, len(id_starts) // (3 * (k + 1)))]
            for query_block in _block_slices(
                len(queries.by_bucket[bucket]), len(vector_idx)
            ):
                query_idx = queries.by_bucket[bucket][query_block]
                scores = queries.units[query_idx] @ unit_vectors.T
                has_candidates = scores.max(axis=1) >= thresholds[query_idx]
                scores = scores[has_candidates]
                query_idx = query_idx[has_candidates]
                if len(group_starts) > k:
                    # Groups have disjoint ids, so at least k of the top k + 1 group maxima are not self-matches.
                    group_maxima = np.sort(
                        np.maximum.reduceat(scores, group_starts, axis=1), axis=1
                    )
                    thresholds[query_idx] = np.maximum(
                        thresholds[query_idx], group_maxima[:, -k - 1] - tolerance
                    )
                row_idx, col_idx = np.divmod(
                    np.flatnonzero(scores >= thresholds[query_idx, None]),
                    len(vector_idx),
                )
                yield query_idx[row_idx], vector_idx[col_idx]


def _top_k(scored_pairs: list[_ScoredPairs], k: int) -> _ScoredPairs:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*scored_pairs, strict=True))
    # Deduplicate neighbours found in multiple tables, keeping the highest score.
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[
        (
            arrays.run_start_mask(query_ids[order])
            | arrays.run_start_mask(vec_ids[order])
        )
        & (query_ids != vec_ids)[order]
    ]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[order], vec_ids[order], scores[order]
