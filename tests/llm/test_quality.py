"""Tests for the quality ledger, its policies and ablations. The low-quality texts are synthetic."""

from pathlib import Path

from tallyloom.llm import quality, queries
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_matches_sql, assert_rows, rows

CLEAN_TEXT = generate_text(1, 80)
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(2, 49),
    "repeated_phrases": f"{generate_text(3, 30)} " * 2,
    "symbol_heavy": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "w" * 25 + " "),
    "few_letters": " ".join(map(str, range(100, 200))),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "•" + CLEAN_TEXT.replace(" ", "\n•"),
    "trailing_off": f"{CLEAN_TEXT}…",
    "repeated_lines": f"{CLEAN_TEXT}\nhome\n \nhome",
    "blocked_words": f"{CLEAN_TEXT} (Spam!)",
}


def retention_rate_by_label(df, label_col):
    return dict(
        rows(
            df.selectExpr(label_col, "int(kept) AS kept").groupBy(label_col).avg("kept")
        )
    )


def test_base_measures_match_sql_on_edge_case_texts(spark, table, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "a b c",
        "a b c",
        "x\nx \nx\n\n\n",
        generate_text(4, 100_000) * 2,
    ]
    table(DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ledger = queries.quality_ledger(spark, str(tmp_path))
    assert_matches_sql(
        ledger.select(ledger.columns[:7]),
        queries.BASE_QUALITY_MEASURES_SQL,
        str(tmp_path),
    )


def test_each_rule_sets_its_own_bit(table):
    cases = LOW_QUALITY_TEXTS | {"abusive": f"spam {CLEAN_TEXT} spam"}
    docs = table(
        "failed string, text string, name string",
        [("old", text, name) for name, text in cases.items()],
    )
    ledger = quality.build_ledger(docs, blocked_words=["spam"])
    expected_masks = {name: 1 << bit for bit, name in enumerate(quality.RULES)}
    expected_masks["abusive"] |= expected_masks["blocked_words"]
    assert_rows(ledger.select("name", "failed"), expected_masks.items())


def test_policies_and_ablations_require_only_the_failure_bitmask(table):
    docs = table(
        DOCUMENTS_SCHEMA,
        [
            (None, text)
            for text in [
                CLEAN_TEXT,
                CLEAN_TEXT,
                None,
                "SHORT AND LOUD",
                *LOW_QUALITY_TEXTS.values(),
            ]
        ],
    )
    ledger = quality.build_ledger(docs, blocked_words=["spam"]).select("failed")
    assert_rows(
        quality.apply_policy(ledger, quality.STRICT).filter("kept"),
        [(0, True, "strict-1")] * 2,
    )
    report = {row[:2]: row[2:] for row in rows(quality.ablations(ledger))}
    assert report["standard-1", "shouting"] == (True, 2, 5, 6)
    assert report["standard-1", "too_few_words"] == (True, 3, 5, 7)
    assert report["base-1", "shouting"] == (False, 2, 10, 9)
    assert quality.ablations(
        quality.build_ledger(table(DOCUMENTS_SCHEMA, []))
    ).isEmpty()


def test_quality_ledger_matches_sql_and_labels(spark, data_dir):
    ledger = queries.quality_ledger(spark, data_dir)
    assert (
        assert_matches_sql(
            ledger.select(ledger.columns[:7]),
            queries.BASE_QUALITY_MEASURES_SQL,
            data_dir,
        )
        > 0
    )
    labelled = ledger.filter("NOT base_failed").join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_by_quality = retention_rate_by_label(
        quality.apply_policy(labelled, quality.STANDARD), "quality"
    )
    assert retention_by_quality[1] > 0.99 and retention_by_quality[0] < 0.1
    retention_by_toxicity = retention_rate_by_label(
        labelled.filter("quality = 1"), "toxic"
    )
    assert retention_by_toxicity[0] > 0.99 and retention_by_toxicity[1] < 0.5


def test_learned_blocked_words_filter_held_out_toxic_documents(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.1"))
    docs, labels = (
        queries.read_corpus_table(spark, larger_data_dir, name)
        for name in ("documents", "labels")
    )
    blocked_words = quality.learn_blocked_words(docs, labels.filter("doc_id % 4 > 0"))
    ledger = quality.build_ledger(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"),
        blocked_words=blocked_words,
    )
    retention_by_toxicity = retention_rate_by_label(
        quality.apply_policy(
            quality.apply_policy(ledger).filter("kept"), quality.CIVIL
        ),
        "toxic",
    )
    assert retention_by_toxicity[0] > 0.99 and retention_by_toxicity[1] < 0.15


def test_learn_blocked_words_handles_edge_case_labels_and_texts(table):
    texts = (
        [f"{CLEAN_TEXT} Spam!"] * 3
        + [f"{CLEAN_TEXT} once"]
        + [CLEAN_TEXT] * 40
        + EDGE_CASE_TEXTS
    )
    docs = table(
        DOCUMENTS_SCHEMA,
        [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, "spam")],
    )
    docs = docs.selectExpr("*", "'own' AS toxic")
    label_rows = [(doc_id, int(doc_id < 4)) for doc_id in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (9, None),
        (999, 1),
    ]
    labels = table("doc_id bigint, toxic int", label_rows)
    assert quality.learn_blocked_words(docs, labels) == ["spam"]
    assert quality.learn_blocked_words(docs, labels, max_labelled=2) == []
    assert quality.learn_blocked_words(docs, labels.filter("toxic = 1")) == []
    assert (
        quality.learn_blocked_words(docs, table("doc_id bigint, toxic int", [])) == []
    )
    assert quality.learn_blocked_words(table(DOCUMENTS_SCHEMA, []), labels) == []


def test_abusive_rule_requires_two_blocked_words_and_one_percent_density(table):
    texts = [
        f"{CLEAN_TEXT} spam",
        f"{generate_text(5, 198)} spam SPAM.",
        f"{generate_text(5, 199)} spam spam",
        None,
    ]
    ledger = quality.build_ledger(
        table(DOCUMENTS_SCHEMA, enumerate(texts)), blocked_words=["spam"]
    )
    assert_rows(
        quality.apply_policy(ledger, quality.CIVIL).filter("kept").select("doc_id"),
        [(0,), (2,)],
    )
