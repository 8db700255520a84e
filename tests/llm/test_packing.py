"""Tests for document chunking and sequence packing."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm.packing import assemble_sequences, pack, token_pieces
from tallyloom.llm.packing_plan import plan_sequences
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows


def count_packed_sequences(length_counts, capacity):
    patterns = plan_sequences(length_counts, capacity)
    packed_counts = Counter()
    for lengths, copies in patterns:
        assert 0 < sum(lengths.elements()) <= capacity and copies > 0
        packed_counts.update(
            {length: count * copies for length, count in lengths.items()}
        )
    assert packed_counts == Counter(length_counts)
    return sum(pattern.copies for pattern in patterns)


@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
@settings(deadline=None, database=None)
def test_plan_includes_every_chunk_exactly_once(counts):
    total_tokens = sum(length * count for length, count in counts.items())
    assert count_packed_sequences(counts, 40) <= total_tokens / 20 + 1


def test_exact_complements_improve_on_best_fit_without_exhausting_small_chunks():
    assert count_packed_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100) == 9
    assert count_packed_sequences({3000: 8, 512: 16}, 4096) == 8


def test_packing_is_near_optimal_for_realistic_lengths():
    lengths = (
        np.random.default_rng(4).lognormal(6.2, 0.9, 50_000).clip(40, 4096).astype(int)
    )
    assert count_packed_sequences(Counter(lengths.tolist()), 4096) <= 1.001 * math.ceil(
        lengths.sum() / 4096
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_chunk_token_ids_match_tokenizer(table, tokenizer_dir, by_word):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 30_000)]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(ids, range(64, len(ids), 64))
        expected += [
            (doc_id, index, 64 * index, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    assert_rows(
        token_pieces(table(DOCUMENTS_SCHEMA, enumerate(texts)), path, 64, 1, by_word),
        expected,
    )


def test_assembled_sequences_contain_every_chunk_at_its_offset(table, tokenizer_dir):
    docs = [(seed, generate_text(seed, seed), 0) for seed in range(60)] + [
        (None, "same words", None)
    ] * 30
    chunks_df = token_pieces(
        table(f"{DOCUMENTS_SCHEMA}, rank int", docs),
        str(tokenizer_dir / "word_bpe_49k.json"),
        64,
        1,
    )
    packed_df = pack(chunks_df, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert len(packed_rows) == chunks_df.count() and sorted(sequences) == list(
        range(len(sequences))
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert all(
        row.length <= 64 and len(set(row.offsets)) == len(row.offsets)
        for row in sequences.values()
    )
    assert len(sequences) <= math.ceil(sum(row.length for row in packed_rows) / 64) + 1


def test_pack_handles_empty_input_and_rejects_invalid_lengths(table):
    assert pack(table("length bigint", []), 8).isEmpty()
    with pytest.raises(ValueError, match="3 piece"):
        pack(table("length bigint", [(None,), (0,), (9,), (8,)]), 8)
