"""Queries over the table ``book_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.learning import topics
from tallyloom.operators import words
from tallyloom.sources.tables import read_table

_ASCII_WORDS = r"""(
    SELECT book_id, lower(token) AS word
    FROM (SELECT book_id, unnest(regexp_split_to_array(line, '\W+')) AS token FROM book_lines) WHERE token <> ''
)"""

WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS word_count FROM {_ASCII_WORDS} GROUP BY word"
)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word across all books, sorted by ascending count."""
    return jobs.word_count(spark, _read_book_lines(spark, data_dir))


WORD_COUNT_UNICODE_SQL = r"""
SELECT lower(token) AS word, count(*) AS word_count, count(DISTINCT book_id) AS book_count
FROM (SELECT book_id, unnest(regexp_extract_all(line, '[\pL\pM\pN_]+')) AS token FROM book_lines) GROUP BY word
"""


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct books for each word, using Unicode-aware tokenization."""
    return words.unicode_word_counts(_read_book_lines(spark, data_dir))


BOOK_KEYWORDS_SQL = f"""
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, word)::INT AS rank,
       word, word_count, score
FROM (
    SELECT book_id, word, count(*) AS word_count,
           word_count * ln((SELECT count(DISTINCT book_id) FROM book_lines) / count(*) OVER (PARTITION BY word))
               AS score
    FROM {_ASCII_WORDS} GROUP BY book_id, word
) WHERE score > 0 QUALIFY rank <= 10
"""


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords for each book by TF-IDF score."""
    return words.book_keywords(_read_book_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus without counting the full vocabulary."""
    return words.frequent_words(_read_book_lines(spark, data_dir))


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each book's topic distribution with the terms of each topic."""
    return topics.book_topics(_read_book_lines(spark, data_dir)).summary()


def _read_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")
