"""Tests for near-duplicate detection and removal."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import shingles
from tallyloom.llm.chosen_path import Forest
from tallyloom.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tallyloom.llm.rare_shingles import find_candidate_groups
from tallyloom.plans.lineage import ScratchSpace
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    near_duplicate_components,
    generate_text,
    shingle_set,
)
from tests.support import assert_rows, rows


def test_similar_pairs_are_exact_for_rare_and_common_shingles():
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            replace_random_words(generate_text(seed % 2, 90), seed, seed % 5)
            for seed in range(50)
        ),
        "One",
        "a b c d e",
    ]
    sets = list(map(shingle_set, texts))
    actual = shingles.similar_pairs(shingles.shingle_sets(pa.array(texts), 5), 75)
    pairs = combinations(range(len(sets)), 2)
    expected = {
        (a, b)
        for a, b in pairs
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert set(zip(*actual, strict=True)) == expected


def test_minhash_agreement_matches_independent_permutations():
    full_texts = [generate_text(seed, 104) for seed in range(400)]
    texts = pa.array(full_texts + [" ".join(text.split()[:79]) for text in full_texts])
    tokens = (
        shingles.sketch(texts, 5)
        .field("tokens")
        .flatten()
        .to_numpy()
        .reshape(2, 400, -1)
    )
    agreement = (tokens[0] == tokens[1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.75 * 0.25 / shingles.SKETCH_SIZE), rel=0.15
    )


def test_higher_recall_requires_more_trees():
    assert (
        Forest(0.75, 0.9, 256).trees
        < Forest(0.75, 0.999, 256).trees
        < Forest(0.75, 0.999999, 256).trees
    )
    assert Forest(1.0, 0.9999, 256).trees == 1 and Forest(0.2, 0.9999, 256).trees < 100


def test_shared_boilerplate_does_not_link_dissimilar_documents(table):
    texts = pa.array(
        [
            f"{generate_text('passage', 30)} {generate_text(seed, 50)}"
            for seed in range(2000)
        ]
    )
    tokens = shingles.sketch(texts, 5).field("tokens").to_pylist()
    with ScratchSpace() as scratch:
        sketches_df = scratch.keep(
            table("vertex bigint, tokens array<int>", enumerate(tokens))
        )
        assert Forest(0.75, 0.9999, 256).candidate_links(sketches_df, scratch).isEmpty()


def collect_linkable_parts(table, texts):
    members_df = table("member bigint, text string", enumerate(texts)).selectExpr(
        "*", "0L AS family"
    )
    with ScratchSpace() as scratch:
        return dict(rows(find_candidate_groups(members_df, 5, 75, scratch)))


def test_templated_pages_are_grouped_only_with_their_near_duplicates(table):
    pages = [
        f"{generate_text('template', 104)} {generate_text(seed, 17 + seed % 20)}"
        for seed in range(600)
    ]
    near_duplicates = [f"{page} more" for page in pages[:50]]
    assert collect_linkable_parts(table, pages + near_duplicates) == {
        member: member % 600 for member in [*range(50), *range(600, 650)]
    }


def test_candidate_groups_preserve_pairs_at_or_above_threshold(table):
    texts = [
        replace_random_words(generate_text(seed % 3, 100), seed, 1 + seed % 5)
        for seed in range(150)
    ]
    texts += [
        generate_text("edge", 104),
        generate_text("edge", 79),
        "short",
        "SHORT",
        "",
        None,
    ]
    sets = list(map(shingle_set, texts))
    group_ids = collect_linkable_parts(table, texts)
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert (150, 151) in similar_pairs and all(
        group_ids[a] == group_ids[b] for a, b in similar_pairs
    )


BLOCKING_CONFIGS = [
    SimilaritySettings(leaf_size=8, block_documents=16, tiled_blocks=blocks)
    for blocks in (1, 100)
]


@pytest.mark.parametrize("similarity", [SimilaritySettings(), *BLOCKING_CONFIGS])
def test_matches_brute_force_across_blocking_configs(table, similarity):
    words = generate_text("edge", 104).split()
    passage = generate_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "A\n b ",
        " ".join(words),
    ]
    texts += [
        " ".join(words[:79]),
        " ".join(words[26:]),
        generate_text("long", 60_000),
        generate_text("long", 59_000),
    ]
    texts += [
        replace_random_words(generate_text("base", 120), seed, seed % 7)
        for seed in range(120)
    ]
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(1, 80)]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    docs = list(
        zip(random.Random(3).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    component_ids = near_duplicate_components(docs)
    expected = [
        (
            doc_id,
            len(shingle_set(text)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in docs
    ]
    assert_rows(
        mark_near_duplicates(table(DOCUMENTS_SCHEMA, docs), similarity).drop("text"),
        expected,
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(table):
    text = generate_text(1, 200)
    input_rows = [
        (3, text, 1),
        (3, text, 1),
        (None, f"{text} more", 2),
        (3, "other", 3),
        (None, "alone", 4),
        (4, None, 5),
    ]
    deduped_df = drop_near_duplicates(
        table(f"{DOCUMENTS_SCHEMA}, kept int", input_rows)
    )
    assert_rows(
        deduped_df, [(3, text, 1), (3, "other", 3), (None, "alone", 4), (4, None, 5)]
    )


def test_empty_input_returns_no_rows(table):
    assert mark_near_duplicates(table(DOCUMENTS_SCHEMA, [])).isEmpty()
