"""Compare the digests from whole-table queries on the sample tables with reference computations."""

import hashlib
import math
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tallyloom.llm import queries
from tallyloom.llm.__main__ import main
from tests.llm.corpus import (
    near_duplicate_components,
    bytes_outside_spans,
    reference_repeated_spans,
    shingle_set,
)
from tests.llm.test_byte_bpe import tiktoken_encoding
from tests.llm.test_warc import payload_length_and_digest
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    documents = queries.read_corpus_table(spark, data_dir, "documents").orderBy(
        "doc_id"
    )
    return {row.doc_id: row.text or "" for row in documents.collect()}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_suffix_dedup(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(b"".join(bytes_outside_spans(text, spans))),
        )
        for (doc_id, text), spans in zip(
            texts.items(), reference_repeated_spans(texts.values()), strict=True
        )
    ]
    assert_rows(queries.suffix_dedup(spark, data_dir), expected)


def test_near_duplicates(spark, data_dir, texts):
    component_ids = near_duplicate_components(texts.items())
    expected = [
        (doc_id, len(shingle_set(texts[doc_id])), min_doc_id, min_doc_id == doc_id)
        for doc_id, min_doc_id in component_ids.items()
    ]
    assert_rows(queries.near_duplicates(spark, data_dir), expected)


def test_warc_round_trip(spark, data_dir):
    first_id_by_html, expected = {}, []
    for page in (
        queries.read_corpus_table(spark, data_dir, "pages").orderBy("page_id").collect()
    ):
        original_id = first_id_by_html.setdefault(page.html or "", page.page_id)
        type_and_ref = (
            ("response", None)
            if original_id == page.page_id
            else ("revisit", original_id)
        )
        expected.append(
            (page.page_id, *payload_length_and_digest(page.html), *type_and_ref)
        )
    assert_rows(queries.warc_round_trip(spark, data_dir), expected)


def test_ring_shards_via_cli(spark, data_dir, texts, tmp_path):
    main(["ring_shards", data_dir, str(tmp_path / "shards")])
    actual = rows(spark.read.parquet(str(tmp_path / "shards")))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    shard_sizes = Counter(row[4] for row in actual)
    assert sorted(row[:3] for row in actual) == expected
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_packed_sequences(spark, data_dir, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    token_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in texts.items()
    }
    chunks = (
        queries.packed_sequences(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .toPandas()
    )
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert chunks.groupby("doc_id").length.sum().to_dict() == token_counts
    assert (
        end_offsets == chunks.offset + chunks.length
    ).all() and end_offsets.max() == 4096
    assert (
        chunks.sequence_id.nunique() <= math.ceil(sum(token_counts.values()) / 4096) + 1
    )


def test_byte_bpe_round_trip(spark, data_dir, texts, tokenizer_dir):
    encoded = map(
        tiktoken_encoding(
            tokenizer_dir / "byte_bpe_multi_50k.tiktoken"
        ).encode_ordinary,
        texts.values(),
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids)).encode()),
            sha256(text.encode()),
        )
        for (doc_id, text), token_ids in zip(texts.items(), encoded, strict=True)
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)
