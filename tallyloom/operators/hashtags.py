"""Hashtag statistics for posts: ``post_id, posted_at, text``. Redelivered posts are always exact duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    lower,
    posexplode,
    size,
    to_date,
    unix_date,
    zeroifnull,
)

from tallyloom.functions.sql import register_hashtag_functions
from tallyloom.functions.text import (
    distinct_hashtags,
    lowercase_distinct,
    hashtag_count,
    hashtags,
)
from tallyloom.plans.overlap import co_occurrence
from tallyloom.plans.ranking import top_per_group


def extract_hashtags(posts: DataFrame, text_column: str = "text") -> DataFrame:
    """Explode posts into one row per ``hashtag`` occurrence, preserving case. Posts without hashtags are dropped."""
    return posts.withColumn("hashtag", explode(hashtags(text_column)))


def count_hashtags(posts: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``num_hashtags`` column with each row's hashtag count."""
    return posts.withColumn("num_hashtags", hashtag_count(text_column))


def register_posts_view(posts: DataFrame, view_name: str = "posts") -> None:
    """Register the posts as a temp view, along with the ``extract_hashtags`` and ``count_hashtags`` SQL functions."""
    register_hashtag_functions(posts.sparkSession)
    posts.createOrReplaceTempView(view_name)


def post_hashtags(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per distinct lower-cased ``hashtag`` and drop the text column."""
    return posts.withColumn("hashtag", explode(distinct_hashtags("text"))).drop("text")


def popularity(posts: DataFrame) -> DataFrame:
    """Deduplicate posts and return use count, post count and top spelling per lower-cased hashtag, most used first."""
    distinct_posts = (
        posts.filter("contains(text, '#')")
        .select("post_id", hashtags("text").alias("spellings"))
        .distinct()
    )
    # Explode each post's original spellings followed by its distinct hashtags to count uses and posts in one pass.
    mentions = distinct_posts.select(
        size("spellings").alias("uses"),
        posexplode(concat("spellings", lowercase_distinct("spellings"))).alias(
            "position", "spelling"
        ),
    )
    return (
        mentions.groupBy("spelling")
        .agg(
            expr("count_if(position < uses) AS uses"),
            expr("count_if(position >= uses) AS posts"),
        )
        .groupBy(lower("spelling").alias("hashtag"))
        .agg(
            F.sum("uses").alias("use_count"),
            F.sum("posts").alias("post_count"),
            expr("min_by(spelling, struct(-uses, spelling)) AS top_spelling"),
        )
        .orderBy(desc("use_count"), "hashtag")
    )


def hashtag_cooccurrence(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return lower-cased hashtag pairs that co-occur in at least ``min_posts`` posts, with their cosine similarity."""
    pairs = co_occurrence(post_hashtags(posts), "post_id", "hashtag", min_posts)
    return pairs.toDF("hashtag1", "hashtag2", "post_count", "score")


def trending(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top lower-cased hashtags by increase in post count over the previous calendar day."""
    # The window runs over daily counts, so even a hot key contributes only one row per day.
    previous_day_window = (
        Window.partitionBy("hashtag")
        .orderBy(unix_date("post_date"))
        .rangeBetween(-1, -1)
    )
    rising_hashtags = (
        post_hashtags(posts.filter("posted_at IS NOT NULL"))
        .groupBy(to_date("posted_at").alias("post_date"), "hashtag")
        .agg(count_distinct("post_id").alias("post_count"))
        .withColumn(
            "previous_count", zeroifnull(F.sum("post_count").over(previous_day_window))
        )
        .filter("post_count > previous_count")
    )
    ranked = top_per_group(
        rising_hashtags,
        ["post_date"],
        [expr("previous_count - post_count"), "hashtag"],
        limit,
    )
    return ranked.select("post_date", "rank", "hashtag", "post_count", "previous_count")
