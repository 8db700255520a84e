"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import random

import pytest
import tiktoken
from pyspark.errors import PythonException

from tallyloom.llm import byte_bpe
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_multi_50k.tiktoken"


def tiktoken_encoding(ranks_path):
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(table, ranks_path, texts):
    encoding = tiktoken_encoding(ranks_path)
    actual = byte_bpe.round_trip(
        table(DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(1), str(ranks_path)
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.ids == encoding.encode_ordinary(row.text or ""), row.doc_id
        assert row.decoded == (row.text or "").encode()


def test_matches_tiktoken_on_edge_case_random_and_long_texts(table, ranks_path):
    rng = random.Random(5)
    fragments = [*"  \n\t\u00a0\u3000\x1fé!語…🙂", "\r\n", "'s", "'ll", "the", "42"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)),
    ]
    texts += [
        generate_text(1, 100_000),
        "a" * 50_001,
        " " * 9000,
        "=" * 9001,
        "ab" * 9000,
        generate_text(2, 2000).replace(" ", ""),
    ]
    texts += ["x " + "a" * 50_000, "=" * 3000 + "-" * 5001 + "*" * 777 + "#" * 9000]
    assert_matches_tiktoken(table, ranks_path, texts)


def test_unicode_character_classes_match_tiktoken(table, ranks_path):
    code_points = [
        *range(0x1000),
        *range(0x1000, 0xD800, 7),
        *range(0xE000, 0x34000, 17),
    ]
    samples = [
        f"{chr(code_point)}'s 1{chr(code_point)}'ll" for code_point in code_points
    ]
    assert_matches_tiktoken(
        table, ranks_path, [" ".join(samples[start::100]) for start in range(100)]
    )


def test_merges_leftmost_lowest_rank_first_with_shuffled_ranks(table, tmp_path):
    rng = random.Random(6)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    path = tmp_path / "shuffled.tiktoken"
    path.write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    assert_matches_tiktoken(
        table,
        path,
        ["".join(rng.choices("ab", k=size)) for size in [*range(40), 6000] * 3],
    )


def test_encode_and_decode_handle_nulls_duplicates_and_empty_input(table, ranks_path):
    docs_df = table(
        f"{DOCUMENTS_SCHEMA}, ids string",
        [(None, "héllo wörld", "old")] * 2 + [(1, None, None)],
    ).coalesce(1)
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(docs_df, str(ranks_path)), str(ranks_path)
    )
    assert_rows(
        decoded_df.select("doc_id", "decoded"),
        [(None, "héllo wörld".encode())] * 2 + [(1, b"")],
    )
    assert_rows(
        byte_bpe.decode(table("ids array<int>", [(None,)]), str(ranks_path)),
        [(None, b"")],
    )
    assert byte_bpe.round_trip(table(DOCUMENTS_SCHEMA, []), str(ranks_path)).isEmpty()


def test_decode_raises_on_unknown_token_id(table, ranks_path):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        byte_bpe.decode(
            table("ids array<int>", [([1, 99_999],)]), str(ranks_path)
        ).collect()
