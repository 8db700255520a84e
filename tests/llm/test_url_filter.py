"""Tests for URL allowlists and blocklists. All URLs and rules are synthetic."""

import pytest

from tallyloom.llm import queries
from tallyloom.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.support import assert_matches_sql, assert_rows, get_executed_plan

CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/en/1#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://É.com/de/\n://org/", "É.com", "/de/\n://org/", "com/de/", "block"),
    (
        "://" + "a." * 9000 + "com/fr/" + "b" * 50_000,
        "a." * 9000 + "com",
        "/fr/" + "b" * 50_000,
        "com/fr/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("prefix_bits", [32, 1])
def test_classifies_edge_case_urls_despite_hash_prefix_collisions(table, prefix_bits):
    pages = table("url string, host int", [(case[0], 1) for case in CASES * 2])
    assert_rows(
        classify_urls(
            pages, table(RULE_SCHEMA, queries.URL_RULES), prefix_bits=prefix_bits
        ),
        CASES * 2,
    )


def test_equal_length_rules_prefer_longer_host_then_block(table):
    rules = [
        ("A.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("b.org", None, "allow"),
        ("b.org", "", "block"),
    ]
    pages = table("url string", [("h://a.org/xy",), ("h://b.org",), ("h://c.net",)])
    classified = classify_urls(
        pages, table(RULE_SCHEMA, [*rules, (None, "/", "allow")]), default="block"
    )
    assert_rows(
        classified.select("rule", "verdict"),
        [("a.org/", "allow"), ("b.org", "block"), (None, "block")],
    )


def test_handles_empty_inputs_and_rejects_unknown_verdicts(table):
    pages = table("url string", [("h://a.org/",)])
    assert_rows(
        classify_urls(pages, table(RULE_SCHEMA, [])),
        [("h://a.org/", "a.org", "/", None, "allow")],
    )
    assert classify_urls(
        table("url string", []), table(RULE_SCHEMA, queries.URL_RULES)
    ).isEmpty()
    with pytest.raises(ValueError, match="1 rule"):
        classify_urls(pages, table(RULE_SCHEMA, [("org", "/", "deny")]))


def test_url_verdicts_match_sql_without_python_udfs(spark, data_dir):
    result = queries.url_verdicts(spark, data_dir)
    assert assert_matches_sql(result, queries.URL_VERDICTS_SQL, data_dir) > 0
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )
