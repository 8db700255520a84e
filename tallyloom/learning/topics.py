"""Topic modelling on book word counts with probabilistic latent semantic analysis (PLSA; Hofmann, 1999).

Each word is drawn either from a corpus-wide background distribution or from one of the book's topics. The background
absorbs common words in any language, so no stop word list or vocabulary limit is needed. The model is a single table
with one row per word and one per book, and each expectation-maximisation (EM) iteration is a join and an aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyloom.functions.text import UNICODE_WORD_PATTERN
from tallyloom.operators.words import book_word_counts
from tallyloom.plans.joins import broadcast_if_small
from tallyloom.plans.lineage import ScratchSpace, materialize, materialize_with_metrics
from tallyloom.plans.ranking import top_per_group

# Additive smoothing for the word-topic and book-topic counts, so that no probability is exactly zero.
SMOOTHING = 1e-6


@dataclass(frozen=True)
class BookTopics:
    """The output of a fitted topic model.

    Attributes:
        topic_words: ``topic, rank, word, weight``, each topic's most distinctive words and their probabilities.
        book_mixes: ``book_id, topic, share``, the topic distribution of each book. Shares sum to 1 per book.
    """

    topic_words: DataFrame
    book_mixes: DataFrame

    def summary(self) -> DataFrame:
        """Return ``book_mixes`` with a ``top_words`` column listing each topic's words in rank order."""
        top_words_expr = expr(
            "array_join(array_sort(collect_list(struct(rank, word))).word, ' ') AS top_words"
        )
        words = self.topic_words.groupBy("topic").agg(top_words_expr)
        return self.book_mixes.join(broadcast(words), "topic", "left").select(
            *self.book_mixes.columns, "top_words"
        )


class _TopicModel(NamedTuple):
    stored: DataFrame
    words: DataFrame
    books: DataFrame


def book_topics(
    book_lines: DataFrame,
    topics: int = 12,
    words_per_topic: int = 10,
    background_weight: float = 0.85,
    iterations: int = 20,
    seed: int = 0,
) -> BookTopics:
    """Fit a topic model on the full text of all books.

    Topics capture what books have in common, so each word count is weighted by the fraction of the word's occurrences
    that are in other books. Words unique to one book, such as character names, get zero weight, and a book that shares
    no words with any other gets a uniform topic distribution.

    Args:
        topics: the number of topics, which are numbered from 1.
        background_weight: the fraction of all text attributed to the background distribution.
    """
    if topics < 1 or iterations < 1 or not 0 < background_weight < 1:
        raise ValueError(
            "topics and iterations must be at least 1, and background must lie between 0 and 1."
        )
    topic_cols = [f"theme_{i}" for i in range(topics)]
    topic_array = f"array({', '.join(topic_cols)})"
    with ScratchSpace() as scratch:
        term_weights, vocabulary = _build_term_weights(
            scratch.keep(book_word_counts(book_lines, UNICODE_WORD_PATTERN)), scratch
        )
        model = _maximisation_step(
            _init_responsibilities(term_weights, topic_cols, seed), topic_cols, scratch
        )
        for _ in range(iterations):
            prev_model, model = model, _maximisation_step(
                _expectation_step(term_weights, model, topic_cols, background_weight),
                topic_cols,
                scratch,
            )
            scratch.release(prev_model.stored)

        weights = model.words.join(vocabulary, "term").selectExpr(
            "*", f"posexplode({topic_array}) AS (place, weight)"
        )
        by_relevance = expr("float(weight * ln(weight / frequency))").desc()
        topic_words = top_per_group(
            weights, ["place"], [by_relevance, "word"], words_per_topic
        )
        book_mixes = (
            book_lines.select("book_id")
            .distinct()
            .join(model.books, "book_id", "left")
            .selectExpr("book_id", f"posexplode({topic_array}) AS (place, share)")
            .selectExpr(
                "book_id",
                "place + 1 AS topic",
                f"coalesce(share, 1 / {topics}) AS share",
            )
        )
        topic_words = topic_words.selectExpr(
            "place + 1 AS topic", "rank", "word", "weight"
        )
        return BookTopics(materialize(topic_words), materialize(book_mixes))


def _build_term_weights(
    word_counts: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return term weights (``book_id, term, amount, frequency``) and vocabulary (``term, word, uses, frequency``)."""
    totals = word_counts.groupBy("word").agg(
        expr("sum(word_count) AS uses"),
        expr("sum(double(word_count) * word_count) AS squares"),
    )
    terms = totals.selectExpr(
        "xxhash64(word) AS term", "word", "uses", "uses - squares / uses AS amount"
    )
    vocabulary, metrics = materialize_with_metrics(
        scratch.keep, terms.filter("amount > 0"), amount="sum(amount)"
    )
    vocabulary = vocabulary.selectExpr(
        "term", "word", "uses", f"amount / {metrics['amount'] or 1}D AS frequency"
    )
    weight_exprs = [
        "book_id",
        "term",
        "word_count * (1 - word_count / uses) AS amount",
        "frequency",
    ]
    return (
        scratch.keep(word_counts.join(vocabulary, "word").selectExpr(*weight_exprs)),
        vocabulary,
    )


def _init_responsibilities(
    term_weights: DataFrame, topic_cols: Sequence[str], seed: int
) -> DataFrame:
    """Initialise the responsibilities by assigning most of each book's weight to one pseudo-random topic."""
    initial_topic = f"pmod(xxhash64({seed}, book_id), {len(topic_cols)})"
    topic_exprs = (
        f"amount * if({initial_topic} = {i}, 1D, 0.01D) AS {name}"
        for i, name in enumerate(topic_cols)
    )
    return term_weights.selectExpr("book_id", "term", *topic_exprs)


def _expectation_step(
    term_weights: DataFrame,
    model: _TopicModel,
    topic_cols: Sequence[str],
    background_weight: float,
) -> DataFrame:
    """Compute each topic's weighted responsibility for every (book, term) pair."""
    background_odds = background_weight / (1 - background_weight)
    return (
        term_weights.join(model.words.alias("word"), "term")
        .join(model.books.alias("book"), "book_id")
        .selectExpr(
            *term_weights.columns,
            *(f"word.{name} * book.{name} AS {name}" for name in topic_cols),
        )
        .selectExpr(
            "*",
            f"amount / ({background_odds}D * frequency + {' + '.join(topic_cols)}) AS scale",
        )
        .selectExpr(
            "book_id", "term", *(f"{name} * scale AS {name}" for name in topic_cols)
        )
    )


def _maximisation_step(
    responsibilities: DataFrame, topic_cols: Sequence[str], scratch: ScratchSpace
) -> _TopicModel:
    """Estimate the topic-word and book-topic distributions, aggregating by term and by book in a single pass."""
    sums = (
        responsibilities.selectExpr(
            "stack(2, true, term, false, bigint(book_id)) AS (is_word, key)",
            *topic_cols,
        )
        .groupBy("is_word", "key")
        .agg(*(expr(f"sum({name}) + {SMOOTHING}D AS {name}") for name in topic_cols))
    )
    totals = {name: f"sum(if(is_word, {name}, 0))" for name in topic_cols}
    materialized, metrics = materialize_with_metrics(
        scratch.keep,
        sums,
        words="count_if(is_word)",
        books="count_if(NOT is_word)",
        **totals,
    )
    words = materialized.filter("is_word").selectExpr(
        "key AS term", *(f"{x} / {metrics[x] or 1}D AS {x}" for x in topic_cols)
    )
    books = materialized.filter("NOT is_word").selectExpr(
        "*", f"{' + '.join(topic_cols)} AS total"
    )
    books = books.selectExpr(
        "key AS book_id", *(f"{name} / total AS {name}" for name in topic_cols)
    )
    return _TopicModel(
        materialized,
        broadcast_if_small(words, metrics["words"]),
        broadcast_if_small(books, metrics["books"]),
    )
