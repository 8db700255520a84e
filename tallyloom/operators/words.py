"""Word statistics over lines of text."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, lower

from tallyloom.functions.text import (
    ASCII_WORD_PATTERN,
    UNICODE_WORD_PATTERN,
    extract_matches,
)
from tallyloom.plans.joins import join_summary
from tallyloom.plans.lineage import checkpoint, materialize, materialize_with_metrics
from tallyloom.plans.ranking import top_per_group

KEYWORD_DECIMALS = 9


def words(
    lines: DataFrame,
    *keep_columns: str,
    text_column: str = "line",
    pattern: str = ASCII_WORD_PATTERN,
) -> DataFrame:
    """Tokenise lines into one row per word occurrence, then lower-case the words. Retains ``keep_columns``."""
    tokens = lines.select(
        *keep_columns, explode(extract_matches(text_column, pattern)).alias("word")
    )
    return tokens.withColumn("word", lower("word"))


def word_counts(
    lines: DataFrame, text_column: str = "line", pattern: str = ASCII_WORD_PATTERN
) -> DataFrame:
    """Count the occurrences of each word, rarest first. By default, non-ASCII characters act as delimiters."""
    return (
        words(lines, text_column=text_column, pattern=pattern)
        .groupBy("word")
        .agg(count("*").alias("word_count"))
        .orderBy("word_count", "word")
    )


def book_word_counts(
    book_lines: DataFrame, pattern: str = ASCII_WORD_PATTERN
) -> DataFrame:
    """Return ``book_id, word, word_count`` for every word of every book."""
    tokens = words(book_lines, "book_id", pattern=pattern)
    return tokens.groupBy("book_id", "word").agg(count("*").alias("word_count"))


def unicode_word_counts(book_lines: DataFrame) -> DataFrame:
    """Return the occurrence count and book count for words in any script. No Unicode normalisation is applied."""
    return (
        book_word_counts(book_lines, UNICODE_WORD_PATTERN)
        .groupBy("word")
        .agg(F.sum("word_count").alias("word_count"), count("*").alias("book_count"))
    )


def book_keywords(book_lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return each book's top words by TF-IDF, count × ln(books / books with the word), excluding words in every book."""
    total_books = book_lines.select("book_id").distinct().count()
    term_counts = materialize(book_word_counts(book_lines))
    doc_frequencies = (
        term_counts.groupBy("word").count().filter(f"count < {total_books}")
    )
    scored = join_summary(term_counts, doc_frequencies, "word").withColumn(
        "score", expr(f"word_count * ln({total_books} / count)")
    )
    ranked = top_per_group(
        scored, ["book_id"], [F.round("score", KEYWORD_DECIMALS).desc(), "word"], limit
    )
    return ranked.select("book_id", "rank", "word", "word_count", "score")


def frequent_words(
    lines: DataFrame, min_share: float = 0.001, text_column: str = "line"
) -> DataFrame:
    """Return ``word, approx_count, total_words`` for every word that makes up at least ``min_share`` of the text.

    Runs in one pass with only ``4 / min_share`` counters per task. Counts are never overestimated, and are
    underestimated by at most ``total_words * min_share / 4``. Words within that margin of the threshold may be included.
    """
    capacity = math.ceil(4 / min_share)
    summaries = _summarise_partitions(words(lines, text_column=text_column), capacity)
    merged = summaries.groupBy("word").agg(F.sum("count").alias("approx_count"))
    counts, metrics = materialize_with_metrics(
        checkpoint, merged, total="coalesce(sum(approx_count), 0)"
    )
    total_words = metrics["total"]
    is_frequent = col("word").isNotNull() & (
        col("approx_count") >= total_words * (min_share - 1 / capacity)
    )
    return counts.filter(is_frequent).withColumn(
        "total_words", lit(total_words).cast("bigint")
    )


def _summarise_partitions(tokens: DataFrame, capacity: int) -> DataFrame:
    """Build a Misra-Gries summary ``word, count`` per partition. A row with a null word holds the discarded count."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.string()), ("count", pa.int64())])
        counters, token_count = schema.empty_table(), 0
        for batch in batches:
            token_count += batch.num_rows
            batch_counts = pa.table(
                pc.value_counts(batch["word"]).flatten(), schema=schema
            )
            grouped = pa.concat_tables([counters, batch_counts]).group_by(
                "word", use_threads=False
            )
            counters = grouped.aggregate([("count", "sum")]).rename_columns(
                schema.names
            )
            if counters.num_rows > capacity:
                counters = counters.sort_by([("count", "descending")])
                decremented = pc.subtract(
                    counters["count"], counters["count"][capacity]
                )
                counters = counters.set_column(1, "count", decremented).filter(
                    pc.greater(decremented, 0)
                )
        yield from counters.to_batches()
        yield pa.record_batch(
            [[None], [token_count - pc.sum(counters["count"], min_count=0).as_py()]],
            schema=schema,
        )

    return tokens.mapInArrow(summarise, "word string, count bigint")
