"""Tests for nearest neighbour search with multi-probe LSH."""

from itertools import product
from math import inf, nan

import numpy as np
import pytest

from tallyloom.llm import nearest, queries
from tallyloom.llm.stable_hashing import HashTables
from tests.support import assert_rows, peak_shuffle_bytes, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=5):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            (vec_id for vec_id in range(len(unit_vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def test_buckets_are_probed_in_distance_order():
    hash_tables = HashTables.draw(6, 1, 4, 3.0, seed=1)
    vector = np.eye(6)[:1]
    dist_to_lower = (hash_tables.directions[0, :, 0] + hash_tables.shifts[0]) % 1
    perturbations = np.array(list(product((-1, 0, 1), repeat=4)))
    costs = (
        (perturbations == -1) * dist_to_lower**2
        + (perturbations == 1) * (1 - dist_to_lower) ** 2
    ).sum(axis=1)
    expected = (
        hash_tables.buckets(vector)[0]
        + perturbations[np.argsort(costs)] @ hash_tables.coefficients[0]
    )
    assert hash_tables.probes(vector, 20)[0, 0].tolist() == expected[:20].tolist()


def test_meets_recall_and_breaks_ties_by_lowest_id_with_duplicate_vectors(table):
    vectors = np.random.default_rng(2).standard_normal((3000, 24))
    vectors[::3] = vectors[0]
    vectors_df = table(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    small_tile_settings = nearest.SearchSettings(
        sample_queries=60, tile_values=24 * 400
    )
    exact_df = nearest.exact_search(vectors_df, queries_df, 5, small_tile_settings)
    assert_rows(exact_df, brute_force_neighbours(vectors, range(0, 3000, 20)))
    approx_df = nearest.search(vectors_df, queries_df, 5, small_tile_settings)
    assert approx_df.count() == 150 * 5 and nearest.recall(approx_df, exact_df) >= 0.9
    assert rows(approx_df.filter("query_id = 60").orderBy("rank").select("vec_id")) == [
        (0,),
        (3,),
        (6,),
        (9,),
        (12,),
    ]


def test_exact_search_ranks_neighbours_indistinguishable_in_float32(table):
    vectors = 1 + 1e-4 * np.random.default_rng(3).standard_normal((400, 8))
    vectors_df = table(
        VECTORS_SCHEMA,
        [*enumerate(vectors.tolist()), *enumerate((2 * vectors).tolist())],
    )
    result_df = nearest.exact_search(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5
    )
    assert_rows(result_df, brute_force_neighbours(vectors, range(0, 400, 20)))


def test_peak_shuffle_size_stays_under_three_times_input_size(spark):
    embedding_expr = "transform(sequence(1, 512), place -> float(hash(id, place)))"
    vectors_df = spark.range(10_000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results = []
    peak_bytes = peak_shuffle_bytes(
        spark, lambda: results.append(nearest.search(vectors_df, queries_df, 5))
    )
    assert 0 < peak_bytes < 3 * (10_000 * 512 * 4)
    assert (
        results[0].count() == 500 * 5
        and nearest.recall(results[0], nearest.exact_search(vectors_df, queries_df, 5))
        >= 0.9
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, 0.0]),
        (13, [1.0, None]),
        (14, [nan, 1.0]),
        (15, [inf, 1.0]),
    ]
    valid_rows = [(1, [2.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0]), (3, [-1.0, 0.0])]
    vectors_df = table(
        f"{VECTORS_SCHEMA}, score int",
        [(*row, 0) for row in [*valid_rows, *invalid_rows, (None, [1.0, 1.0])]],
    )
    result_df = nearest.search(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert_rows(result_df, [(1, 1, 2, 0.6), (1, 2, 3, -1.0)])


def test_empty_input_returns_no_neighbours(table):
    assert nearest.search(
        table(VECTORS_SCHEMA, []), table(VECTORS_SCHEMA, []), 5
    ).isEmpty()


def test_query_meets_target_recall_on_sample_data(spark, data_dir):
    embedding_rows = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    query_indices = [
        index for index, row in enumerate(embedding_rows) if row.vec_id % 50 == 0
    ]
    expected = {
        (embedding_rows[a].vec_id, embedding_rows[b].vec_id): score
        for a, _, b, score in brute_force_neighbours(vectors, query_indices)
    }
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in rows(
            queries.nearest_neighbours(spark, data_dir)
        )
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )
