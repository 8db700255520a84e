"""Tests for the ML models: held-out accuracy, data leakage, and handling of small or edge-case inputs."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tallyloom.learning import click_model, hashtag_model, segments, topics
from tallyloom.queries import ads, books, posts, purchases
from tallyloom.sources.tables import read_table
from tests.support import assert_rows, connect_duckdb, rows


def test_click_predictions_outperform_global_ctr_baseline(spark, data_dir):
    train_filter = "impressions > 0 AND clicks BETWEEN 0 AND impressions AND delivery_date < '2024-10-01'"
    [(baseline_ctr,)] = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT sum(clicks) / sum(impressions) FROM ad_delivery WHERE {train_filter}"
        )
        .fetchall()
    )
    result = ads.ad_ctr_prediction(spark, data_dir).toPandas()

    def compute_abs_error(ctr):
        return (ctr * result.total_impressions - result.total_clicks).abs().sum()

    assert result.predicted_ctr.between(0, 1).all() and compute_abs_error(
        result.predicted_ctr
    ) < 0.5 * compute_abs_error(baseline_ctr)


def test_click_predictions_handle_null_and_unseen_categories(table):
    placement_schema = "campaign string, site string, device string, channel string"
    schema = (
        f"{placement_schema}, impressions bigint, clicks bigint, delivery_date date"
    )
    train_date = date(2024, 1, 1)
    holdout_date = date(2024, 2, 1)
    delivery = [
        (*[key] * 4, 100_000, clicks, train_date)
        for key, clicks in [(None, 1000), ("a", 9000), ("a", 200_000)]
    ]
    delivery += [(*[key] * 4, 10, 10, holdout_date) for key in (None, "new")]
    predictions = dict(
        rows(
            click_model.predict_held_out(table(schema, delivery), holdout_date).select(
                "site", "predicted_ctr"
            )
        )
    )
    assert predictions == pytest.approx({None: 0.01, "new": 0.05}, rel=0.02)


def test_segments_are_compact_and_ordered_by_spend(spark, data_dir):
    customers = (
        purchases.customer_segments(spark, data_dir)
        .orderBy("total_spent", "customer_id")
        .toPandas()
    )
    features = np.log(customers[["purchase_count", "total_spent"]])
    centroids = features.groupby(customers.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.total_spent.is_monotonic_increasing
    )
    nearest_segment = (
        np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert (nearest_segment == customers.segment).mean() > 0.97

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(customers.segment) < 0.8 * compute_inertia(
        np.arange(len(features)) * 5 // len(features)
    )


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_identical_customers_share_the_first_segment(table, customers):
    identical_purchases = [
        (customer, 1, Decimal(5)) for customer in [*range(customers), None]
    ]
    orders = table("purchases", [*identical_purchases, (9, 1, Decimal(0))])
    assert_rows(
        segments.customer_segments(orders),
        [(customer, 1, 5.0, 1) for customer in range(customers)],
    )


def test_hashtag_suggestions_outperform_popularity_baseline(spark, data_dir):
    valid_posts = set(rows(read_table(spark, data_dir, "posts").dropna()))
    tags_by_post = {
        post_id: {tag.lower() for tag in re.findall(r"#\w+", text)}
        for post_id, _, text in valid_posts
    }
    holdout_ids = {
        post_id
        for post_id, posted_at, _ in valid_posts
        if posted_at.date() >= posts.SUGGEST_FROM
    }
    train_tag_counts = Counter(
        tag
        for post_id in tags_by_post.keys() - holdout_ids
        for tag in tags_by_post[post_id]
    )
    suggestions = defaultdict(set)
    for post_id, _, tag in rows(posts.hashtag_suggestion(spark, data_dir)):
        suggestions[post_id].add(tag)
    assert suggestions.keys() == holdout_ids and all(
        len(tags & train_tag_counts.keys()) == 3 for tags in suggestions.values()
    )
    baseline_hits = sum(
        bool(tags_by_post[post_id] & dict(train_tag_counts.most_common(3)).keys())
        for post_id in holdout_ids
    )
    assert (
        sum(
            bool(tags_by_post[post_id] & suggestions[post_id])
            for post_id in holdout_ids
        )
        > 1.5 * baseline_hits
    )


def test_held_out_hashtags_do_not_leak_into_suggestions(table):
    # These posts are synthetic test data.
    train_texts = ["rain #wet"] * 3 + ["#dry"] * 3
    holdout_texts = ["#wet", "rain #new", "", None]
    post_rows = [
        (datetime(2024, 1, day), text)
        for day, texts in [(1, train_texts), (2, holdout_texts)]
        for text in texts
    ]
    posts_df = table(
        "posts", [(post_id, *row) for post_id, row in enumerate(post_rows)]
    )
    assert_rows(
        hashtag_model.suggest_for_held_out(posts_df, date(2024, 1, 2)),
        [
            (6, 1, "#dry"),
            (6, 2, "#wet"),
            (7, 1, "#wet"),
            (7, 2, "#dry"),
            (8, 1, "#dry"),
            (8, 2, "#wet"),
        ],
    )


def test_model_associates_trailing_hashtag_with_first_words_of_long_post(table):
    # These posts are synthetic test data.
    long_post = " ".join(f"word{index}" for index in range(300)) + " #long"
    model = hashtag_model.HashtagModel.fit(
        table("post_id bigint, text string", [(1, long_post), (2, "so #brief")])
    )
    assert model.cues.where("hashtag = '#long'").count() == 300
    assert rows(
        model.suggest(table("post_id bigint, text string", [(3, "word0")]), limit=1)
    ) == [(3, 1, "#long")]


def test_sample_book_topics_are_distinct_and_representative(spark, data_dir):
    summary = books.book_topics(spark, data_dir).toPandas()
    word_counts_by_book = defaultdict(Counter)
    for _, book_id, line in rows(read_table(spark, data_dir, "book_lines").dropna()):
        word_counts_by_book[book_id].update(re.findall(r"\w+", line.lower()))
    corpus_counts = sum(word_counts_by_book.values(), Counter())

    def compute_frequency(counts, words):
        return sum(counts[word] for word in words.split()) / counts.total()

    dominant_topics = (
        summary.sort_values("share").groupby("book_id").tail(1).itertuples()
    )
    lifts = [
        compute_frequency(word_counts_by_book[row.book_id], row.top_words)
        / compute_frequency(corpus_counts, row.top_words)
        for row in dominant_topics
    ]
    assert summary.top_words.nunique() == 12 and np.median(lifts) > 2


def test_topic_model_recovers_synthetic_topics(table):
    rng = random.Random(6)
    true_topics = ["sea", "war", "art", "law"]

    def generate_line(book_id):
        return " ".join(
            [
                "the",
                "of",
                f"hero{book_id}",
                *(f"{true_topics[book_id % 4]}{rng.randrange(8)}" for _ in range(4)),
            ]
        )

    texts = [
        (book_id, generate_line(book_id)) for book_id in range(40) for _ in range(25)
    ] + [(99, None)]
    model = topics.book_topics(
        table(
            "book_lines", [(line_number, *row) for line_number, row in enumerate(texts)]
        ),
        8,
        5,
    )
    summary = model.summary().toPandas()
    assert summary.groupby("book_id").share.sum().to_numpy() == pytest.approx(
        np.ones(41)
    )
    assert set(summary[summary.book_id == 99].share) == {1 / 8}
    for _, dominant_topic in (
        summary[summary.book_id < 99]
        .sort_values("share")
        .groupby("book_id")
        .tail(1)
        .iterrows()
    ):
        assert {word[:3] for word in dominant_topic.top_words.split()} == {
            true_topics[dominant_topic.book_id % 4]
        }


def test_books_without_topic_words_get_uniform_distribution(table):
    summary = topics.book_topics(
        table("book_lines", [(1, 1, "so short")]), topics=2
    ).summary()
    assert_rows(summary, [(1, 1, 0.5, None), (1, 2, 0.5, None)])
