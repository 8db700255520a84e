"""Hashtag recommendation based on word-hashtag co-occurrence."""

import datetime
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, count, desc, expr

from tallyloom.functions.text import (
    HASHTAG_PATTERN,
    UNICODE_WORD_PATTERN,
    lowercase_distinct,
    extract_matches,
    strip_hashtags,
)
from tallyloom.plans.joins import join_summary
from tallyloom.plans.lineage import materialize_with_count, materialize
from tallyloom.plans.ranking import top_per_group

# Pseudo-count of chunks added for every word, which shrinks estimates for rare words toward the hashtag prior.
PRIOR_CHUNKS = 20

# Hashtags relate to nearby words, so long posts are split into training chunks of this many tokens, each labeled with
# the nearest hashtags. Chunking also keeps the cost linear in the text length.
CHUNK_TOKENS = 100


@dataclass(frozen=True)
class HashtagModel:
    """Co-occurrence model that scores each hashtag by the maximum P(hashtag | word) over a post's words.

    Attributes:
        shares: ``hashtag, share``, the fraction of chunks labeled with each hashtag, used as its fallback score.
        cues: ``word, hashtag, chance``, the smoothed P(hashtag | word) for every co-occurring pair.
    """

    shares: DataFrame
    cues: DataFrame

    @classmethod
    def fit(cls, posts: DataFrame) -> Self:
        """Train on the full text of posts that contain hashtags, deduplicated by ``post_id`` and ``text``."""
        tagged = (
            posts.filter("contains(text, '#')").select("post_id", "text").distinct()
        )
        examples, example_count = materialize_with_count(
            materialize, _chunk_posts(tagged).filter("hashtags IS NOT NULL")
        )
        priors = materialize(
            examples.selectExpr("explode(hashtags) AS hashtag")
            .groupBy("hashtag")
            .agg(expr(f"count(*) / {max(example_count, 1)} AS share"))
        )
        occurrences = examples.selectExpr("hashtags", "explode(words) AS word")
        pair_counts = (
            occurrences.selectExpr("word", "explode(hashtags) AS hashtag")
            .groupBy("word", "hashtag")
            .agg(count("*").alias("together"))
        )
        probability_sql = f"(together + {PRIOR_CHUNKS} * share) / (passages + {PRIOR_CHUNKS}) AS chance"
        pair_stats = join_summary(
            pair_counts,
            occurrences.groupBy("word").agg(count("*").alias("passages")),
            "word",
        )
        return cls(
            priors,
            materialize(
                pair_stats.join(priors, "hashtag").selectExpr(
                    "word", "hashtag", probability_sql
                )
            ),
        )

    def suggest(self, posts: DataFrame, limit: int = 3) -> DataFrame:
        """Return the top ``limit`` hashtags per post as ``post_id, rank, hashtag``.

        A post's existing hashtags are masked, and the most frequent hashtags serve as fallbacks. Because the score is
        a maximum, joining only the top ``limit`` hashtags per word gives exact results while avoiding join fan-out on
        common words.
        """
        posts = materialize(
            posts.select("post_id", _non_hashtag_words().alias("words")).distinct()
        )
        top_hashtags = self.shares.orderBy(desc("share"), "hashtag").limit(limit)
        fallback = top_hashtags.agg(
            expr("collect_list(struct(hashtag, share AS chance))")
        ).scalar()
        scores = (
            posts.selectExpr("post_id", "explode(words) AS word")
            .join(
                materialize(
                    top_per_group(
                        self.cues, ["word"], [desc("chance"), "hashtag"], limit
                    )
                ),
                "word",
            )
            .select("post_id", "hashtag", "chance")
            .unionByName(
                posts.withColumn("fallback", fallback).selectExpr(
                    "post_id", "inline(fallback)"
                )
            )
            .groupBy("post_id", "hashtag")
            .agg(F.max("chance").alias("score"))
        )
        ranked = top_per_group(scores, ["post_id"], [desc("score"), "hashtag"], limit)
        return ranked.select("post_id", "rank", "hashtag")


def suggest_for_held_out(posts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on posts before ``cutoff`` and suggest hashtags for posts with non-null text from ``cutoff`` onward."""
    posts = posts.filter("text IS NOT NULL")
    is_train = expr(f"posted_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
    return HashtagModel.fit(posts.filter(is_train)).suggest(posts.filter(~is_train))


def _chunk_posts(posts: DataFrame) -> DataFrame:
    """Split posts into chunks and return each chunk's lowercased ``hashtags`` and ``words``.

    Missing hashtags are backfilled from the next tagged chunk, or else forward-filled from the previous one.
    """
    starts_sql = f"sequence(1, greatest(size(tokens), 1), {CHUNK_TOKENS})"
    chunks_sql = (
        f"transform({starts_sql}, start -> slice(tokens, start, {CHUNK_TOKENS}))"
    )
    chunk_hashtags = lowercase_distinct(
        expr("filter(passage, token -> startswith(token, '#'))")
    )
    nearest_hashtags = (
        expr("last(if(size(own) > 0, own, NULL), true)").over(
            Window.partitionBy("post_id").orderBy(sort_order)
        )
        for sort_order in (desc("place"), asc("place"))
    )
    return (
        posts.select(
            "post_id",
            extract_matches("text", f"{HASHTAG_PATTERN}|{UNICODE_WORD_PATTERN}").alias(
                "tokens"
            ),
        )
        .selectExpr("post_id", f"posexplode({chunks_sql}) AS (place, passage)")
        .withColumn("own", chunk_hashtags)
        .select(
            coalesce(*nearest_hashtags).alias("hashtags"),
            lowercase_distinct(
                expr("filter(passage, token -> NOT startswith(token, '#'))")
            ).alias("words"),
        )
    )


def _non_hashtag_words() -> Column:
    return lowercase_distinct(
        extract_matches(strip_hashtags("text"), UNICODE_WORD_PATTERN)
    )
