"""Tests for co-rating similarity against hand-computed cases and a brute-force reference implementation."""

import math
import random
import statistics
from collections import defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from tallyloom.operators.incremental import StoredSimilarities
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def sample():
    """Return ratings with nulls, out-of-range values, a heavily duplicated row and one user with about a third."""
    rng = random.Random(1)
    ratings = [
        (
            0 if i % 3 == 0 else rng.choice([None, *range(1, 25)]),
            rng.choice([None, 2**40, *range(18)]),
            rng.choice([None, -1, 0, 10, *range(1, 6), *range(1, 6)]),
            i,
        )
        for i in range(210)
    ]
    return (
        ratings + [(3, 5, 4, 7)] * 30 + [(99, movie_id, 3, 0) for movie_id in range(30)]
    )


def co_ratings(ratings):
    valid_ratings = [
        row for row in ratings if row[0] is not None and row[1] is not None
    ]
    return [
        (a[1], b[1], a[2], b[2])
        for a, b in permutations(valid_ratings, 2)
        if a[0] == b[0] and a[1] < b[1]
    ]


def group_by_movie_pair(ratings):
    grouped = defaultdict(list)
    for movie1, movie2, x, y in co_ratings(ratings):
        grouped[movie1, movie2].append((x, y))
    return grouped


def reference_cosine_similarities(ratings):
    result = []
    for pair, values in group_by_movie_pair(ratings).items():
        products = [x * y for x, y in values if x is not None and y is not None]
        norm = math.sqrt(sum((x or 0) ** 2 for x, _ in values)) * math.sqrt(
            sum((y or 0) ** 2 for _, y in values)
        )
        score = 0.0 if not norm else sum(products) / norm if products else None
        result.append((*pair, score, len(products)))
    return result


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, table, sample, tmp_path, any_scale
):
    store = StoredSimilarities(spark, tmp_path)
    for batch_id, batch in {
        "first": sample[:90],
        "second": sample[90:220],
        "third": sample[220:],
    }.items():
        assert store.refresh(table("ratings", batch), batch_id)
    assert not store.refresh(table("ratings", sample[220:]), "third")
    prev_counts = {
        (a, b): count for a, b, _, count in reference_cosine_similarities(sample[:220])
    }
    assert_rows(
        store.read(-1),
        [
            (*row, prev_counts.get(row[:2], 0))
            for row in reference_cosine_similarities(sample)
        ],
    )
