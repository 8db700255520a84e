"""Tests for the corpus jobs on synthetic documents, simulating a cluster with a shared checkpoint mount."""

import pytest

import corpus_pipeline
from tallyloom.llm import queries
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_on_cluster")

TEXTS = {1: generate_text(1, 90), 2: generate_text(1, 90), 3: generate_text(3, 90)}
TABLES = {
    "documents": (DOCUMENTS_SCHEMA, TEXTS.items()),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        [(0, [1.0, 0.0]), (1, [1.0, 0.5]), (2, [0.5, 1.0])],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [(page_id, None, text) for page_id, text in TEXTS.items()],
    ),
}


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    for name, (schema, data) in TABLES.items():
        table(schema, data).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_packs_each_distinct_text_once(spark, folder):
    assert_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "sequence_id"),
        [(1, 0), (3, 0)],
    )


@pytest.mark.parametrize(
    ("name", "property_sql"),
    [
        (
            "suffix_dedup",
            "count(*) = 3 AND every(n_removed = if(doc_id = 2, n_bytes, 0))",
        ),
        (
            "nearest_neighbours",
            "count(*) = 2 AND every(query_id = 0 AND rank = vec_id)",
        ),
        (
            "warc_round_trip",
            "count(*) = 3 AND every(refers_to <=> if(page_id = 2, 1, NULL))",
        ),
        (
            "ring_shards",
            "count(*) = 3 AND count(DISTINCT shard) = 3 AND every(slot = 0)",
        ),
        (
            "packed_sequences",
            "count(*) = 3 AND every(sequence_id = 0) AND max(offset + length) = sum(length)",
        ),
        ("quality_ledger", "count(*) = 3 AND every(n_words = 90 AND kept)"),
        (
            "byte_bpe_round_trip",
            f"count(*) = 3 AND count_if(decoded_sha256 = sha2('{TEXTS[1]}', 256)) = 2",
        ),
        (
            "near_duplicates",
            "count(*) = 3 AND every(component_id = if(doc_id = 2, 1, doc_id))",
        ),
    ],
)
def test_query_returns_expected_rows(spark, folder, name, property_sql):
    assert getattr(queries, name)(spark, folder).selectExpr(property_sql).first()[0]
