"""End-to-end tests for the corpus pipeline on synthetic documents."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, lang string, kept string, n_chars bigint"


def make_documents(table, texts):
    return table(
        SCHEMA,
        [
            (doc_id, text, None, "own", text and len(text) or None)
            for doc_id, text in texts.items()
        ],
    )


def test_each_stage_consumes_previous_stage_output(
    spark, table, tmp_path, tokenizer_dir
):
    footer = "\nabout us\ncontact\nlegal notice"
    passage = generate_text("passage", 55)
    expected_texts = {
        1: generate_text(1, 90) + footer,
        2: generate_text(2, 90),
        3: f"{generate_text(3, 90)} <{passage}>",
        4: f"{generate_text(4, 90)} []",
    }
    input_texts = expected_texts | {
        2: expected_texts[2] + footer,
        4: f"{generate_text(4, 90)} [{passage}]",
    }
    input_texts |= {
        5: expected_texts[1],
        6: replace_random_words(expected_texts[2], 6, 1),
        7: generate_text(7, 90).upper(),
    } | dict(enumerate(EDGE_CASE_TEXTS, 8))
    make_documents(table, input_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")), 0)
        for doc_id, ids in ids_by_doc.items()
    ]
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(
        packed_df.select("doc_id", "length", "ids_crc32", "sequence_id"), expected
    )


def test_quality_stage_rejects_unlabelled_documents_with_toxic_terms(
    spark, table, tmp_path
):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(3, 41)} | {
        41: f"{generate_text(41, 80)} zorp"
    }
    toxic_texts = {
        doc_id: f"Zorp! {generate_text(doc_id, 80)} zorp" for doc_id in (0, 1, 2, 42)
    }
    labels_df = table(
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(40)],
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    filtered_df = corpus_pipeline.quality_rules(
        spark, make_documents(table, clean_texts | toxic_texts), str(tmp_path)
    )
    assert_rows(filtered_df, make_documents(table, clean_texts).collect())


def test_line_dedup_updates_n_chars_and_preserves_other_columns_and_edge_case_rows(
    spark, table
):
    docs_df = make_documents(
        table, {1: "a\nb\nc", 2: "a\nb\nc\né", 3: "a\nb\nc\n ", 4: None, None: ""}
    )
    expected_df = make_documents(table, {1: "a\nb\nc", 2: "é", 4: None, None: ""})
    assert_rows(corpus_pipeline.line_dedup(spark, docs_df, ""), expected_df.collect())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(spark, table, name, stage):
    docs_df = make_documents(table, {})
    result_df = stage(spark, docs_df, "")
    assert result_df.isEmpty() and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )
