"""Tests for deduplicating repeated line windows."""

import random

from tallyloom.llm import queries
from tallyloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import DOCUMENTS_SCHEMA, reference_deduplicate_lines
from tests.support import assert_matches_sql, assert_rows, get_executed_plan


def test_matches_brute_force_on_overlapping_windows_and_long_texts(table):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices(["a", "b", "é", "a ", "", " "], k=rng.randrange(12)))
        for _ in range(150)
    ]
    texts.append("\n".join(str(i % 30_000) for i in range(100_000)))
    expected = [
        (
            doc_id,
            "\n".join(deduped_lines),
            text.count("\n") + 1,
            text.count("\n") + 1 - len(deduped_lines),
        )
        for doc_id, (text, deduped_lines) in enumerate(
            zip(texts, reference_deduplicate_lines(texts), strict=True)
        )
    ]
    assert_rows(
        remove_repeated_lines(table(DOCUMENTS_SCHEMA, list(enumerate(texts))[::-1])),
        expected,
    )


def test_handles_nulls_duplicate_rows_and_column_name_collisions(table):
    input_rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "a\nb\nc\nd"),
        (2, None),
        (3, ""),
        (4, "a\nb"),
        (4, "x\na\nb\nc"),
    ]
    docs_df = table(
        f"{DOCUMENTS_SCHEMA}, lines int, row int, n_lines string",
        [(*row, 7, None, "old") for row in input_rows],
    )
    texts = ["a\nb\nc", "a\nb\nc", "d", None, "", "a\nb", "x"]
    counts = [(3, 0), (3, 0), (4, 3), (0, 0), (1, 0), (2, 0), (4, 3)]
    expected = [
        (row[0], text, 7, None, *count)
        for row, text, count in zip(input_rows, texts, counts, strict=True)
    ]
    assert_rows(remove_repeated_lines(docs_df), expected)
    assert remove_repeated_lines(table(DOCUMENTS_SCHEMA, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    result_df = queries.line_dedup(spark, data_dir)
    assert assert_matches_sql(result_df, queries.LINE_DEDUP_SQL, data_dir) > 0
    assert not any(
        keyword in get_executed_plan(result_df) for keyword in ("Python", "Arrow")
    )
