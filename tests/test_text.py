"""Tests for the word and hashtag operators. All posts are synthetic test data."""

import math
import random
from collections import Counter
from datetime import date, datetime

from tallyloom import jobs
from tallyloom.functions.sql import (
    register_function,
    register_hashtag_functions,
    register_table_function,
)
from tallyloom.operators import hashtags, words
from tallyloom.queries.posts import PYTHON_HASHTAG
from tests.support import assert_rows, rows

HASHTAG_CASES = {
    "Try #Spark and #BigTables!": ["#Spark", "#BigTables"],
    "#café #x² #日本 #cafe\u0301": ["#café", "#x²", "#日本", "#cafe"],
    "##a b#a #_1 #": ["#a", "#a", "#_1"],
    "none here": [],
    "": [],
    None: [],
}


def test_word_count_tokenizes_ascii_word_characters_only(spark, table):
    text_df = table(
        "body string",
        [("The cat, the CAT; the end.",), ("Don't café a_1 \u212a",), ("",), (None,)],
    )
    expected = [
        ("a_1", 1),
        ("caf", 1),
        ("don", 1),
        ("end", 1),
        ("t", 1),
        ("cat", 2),
        ("the", 3),
    ]
    assert rows(jobs.word_count(spark, text_df, text_column="body")) == expected


def test_word_count_accepts_inline_string(spark):
    assert rows(jobs.word_count(spark, inline="b a\nB")) == [("a", 1), ("b", 2)]


def test_unicode_words_are_not_split_or_normalized(table):
    books = table(
        "book_lines", [(1, 1, "Café cafe\u0301 ΟΔΟΣ"), (2, 2, "CAFÉ's"), (3, 2, None)]
    )
    assert_rows(
        words.unicode_word_counts(books),
        [("café", 2, 2), ("cafe\u0301", 1, 1), ("οδος", 1, 1), ("s", 1, 1)],
    )


def test_book_keywords_includes_empty_books_in_idf(table):
    books = table("book_lines", [(1, 1, "sea sea the"), (2, 2, "the"), (3, 3, None)])
    expected = [
        (1, 1, "sea", 2, 2 * math.log(3)),
        (1, 2, "the", 1, math.log(1.5)),
        (2, 1, "the", 1, math.log(1.5)),
    ]
    assert_rows(words.book_keywords(books), expected)
    assert rows(words.book_keywords(books.filter("book_id < 3")).select("word")) == [
        ("sea",)
    ]


def test_frequent_word_counts_are_within_error_bound(lines):
    rng = random.Random(2)
    corpus = [f"w{int(rng.paretovariate(0.3))}" for _ in range(120_000)]
    texts = [
        " ".join(corpus[start : start + 500]) for start in range(0, len(corpus), 500)
    ]
    approx = {
        word: (count, total)
        for word, count, total in rows(
            words.frequent_words(lines(*texts, None, ""), 0.01)
        )
    }
    exact = Counter(corpus)
    assert {word for word, count in exact.items() if count >= 1200} <= approx.keys()
    for word, (count, total) in approx.items():
        assert (
            total == len(corpus)
            and exact[word] >= 900
            and 0 <= exact[word] - count <= 300
        )


def test_native_sql_and_python_hashtag_results_match(spark, table):
    posts = table("text string", [(text,) for text in HASHTAG_CASES])
    mentions = [(text, tag) for text, tags in HASHTAG_CASES.items() for tag in tags]
    assert_rows(hashtags.extract_hashtags(posts), mentions)
    assert_rows(
        jobs.hashtags(spark, posts, "notes"),
        [(*row, len(HASHTAG_CASES[row[0]])) for row in mentions],
    )
    counts = [(text, len(tags)) for text, tags in HASHTAG_CASES.items()]
    assert_rows(hashtags.count_hashtags(posts), counts)
    assert_rows(spark.sql("SELECT text, count_hashtags(text) FROM notes"), counts)
    assert {
        text: PYTHON_HASHTAG.findall(text or "") for text in HASHTAG_CASES
    } == HASHTAG_CASES


def test_sql_functions_accept_literals(spark):
    register_hashtag_functions(spark)
    assert rows(spark.sql("SELECT * FROM extract_hashtags('#a b #c')")) == [
        ("#a",),
        ("#c",),
    ]
    assert rows(
        spark.sql("SELECT count_hashtags('#a b #c'), count_hashtags(NULL)")
    ) == [(2, 0)]


def test_registers_custom_python_udfs_and_udtfs(spark):
    class RepeatTwiceUDTF:
        def eval(self, word):
            yield from [(word,), (word,)]

    register_function(spark, "shout", lambda word: word.upper(), "string")
    register_table_function(
        spark, "letters", lambda word: [(letter,) for letter in word], "letter string"
    )
    register_table_function(spark, "twice", RepeatTwiceUDTF, "copy string")
    assert_rows(
        spark.sql("SELECT shout(copy) FROM letters('ab'), LATERAL twice(letter)"),
        [("A",), ("B",)] * 2,
    )


def test_popularity_and_cooccurrence_deduplicate_posts(table):
    posts = table(
        "posts",
        [(1, None, "#Go #GO #GO #b")] * 3
        + [(2, None, "#Go #B"), (3, None, "#b"), (4, None, None)],
    )
    assert rows(hashtags.popularity(posts)) == [
        ("#go", 4, 2, "#GO"),
        ("#b", 3, 3, "#b"),
    ]
    assert_rows(hashtags.hashtag_cooccurrence(posts), [("#b", "#go", 2, 2 / 6**0.5)])


def test_trending_compares_with_previous_calendar_day(table):
    daily_posts = [
        (1, 1, "#a #b"),
        (2, 2, "#a #b"),
        (3, 2, "#A #a"),
        (3, 2, "#A #a"),
        (4, 4, "#a"),
    ]
    timestamped_posts = [
        (post_id, datetime(2024, 12, day, 23, 59), text)
        for post_id, day, text in daily_posts
    ]
    posts = table("posts", [*timestamped_posts, (5, None, "#a")])
    expected = [
        (1, 1, "#a", 1, 0),
        (1, 2, "#b", 1, 0),
        (2, 1, "#a", 2, 1),
        (4, 1, "#a", 1, 0),
    ]
    assert_rows(
        hashtags.trending(posts),
        [(date(2024, 12, day), *rest) for day, *rest in expected],
    )
