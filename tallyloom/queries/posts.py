"""Hashtag queries over the table ``posts``."""

import datetime
import re

from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.functions.sql import register_function, register_table_function
from tallyloom.learning import hashtag_model
from tallyloom.operators import hashtags
from tallyloom.sources.tables import read_table

SUGGEST_FROM = datetime.date(2024, 12, 29)

# Hashtag pattern for Python's regex engine, where \w is Unicode-aware.
PYTHON_HASHTAG = re.compile(r"#\w+")

_TAGS = r"regexp_extract_all(text, '#[\pL\pN_]+')"
_MENTIONS = f"""
mentions AS (
    SELECT *, lower(spelling) AS hashtag
    FROM (SELECT post_id, posted_at, unnest({_TAGS}) AS spelling FROM (SELECT DISTINCT * FROM posts))
)"""

EXTRACT_HASHTAGS_SQL = f"SELECT post_id, unnest({_TAGS}) AS hashtag FROM posts"


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each hashtag with its post ID, preserving the original case."""
    return hashtags.extract_hashtags(_read_posts(spark, data_dir)).select(
        "post_id", "hashtag"
    )


def extract_hashtags_in_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implement ``extract_hashtags`` with a Python UDTF, showing how to add logic that SQL cannot express."""
    register_table_function(
        spark,
        "python_hashtags",
        lambda text: [(tag,) for tag in PYTHON_HASHTAG.findall(text or "")],
        "hashtag string",
    )
    query = "SELECT post_id, hashtag FROM {posts}, LATERAL python_hashtags(text)"
    return spark.sql(query, posts=_read_posts(spark, data_dir))


COUNT_HASHTAGS_SQL = (
    f"SELECT post_id, text, coalesce(len({_TAGS}), 0)::INT AS num_hashtags FROM posts"
)


def count_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its hashtag count."""
    return hashtags.count_hashtags(
        _read_posts(spark, data_dir).select("post_id", "text")
    )


def count_hashtags_in_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implement ``count_hashtags`` with a Python UDF, showing how to add logic that SQL cannot express."""
    register_function(
        spark,
        "python_hashtag_count",
        lambda text: len(PYTHON_HASHTAG.findall(text or "")),
        "int",
    )
    return _read_posts(spark, data_dir).selectExpr(
        "post_id", "text", "python_hashtag_count(text) AS num_hashtags"
    )


LATERAL_HASHTAGS_SQL = f"SELECT post_id, text, unnest({_TAGS}) AS hashtag, len({_TAGS})::INT AS num_hashtags FROM posts"


def lateral_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each post into one row per hashtag using a SQL lateral join."""
    return jobs.hashtags(spark, _read_posts(spark, data_dir)).drop("posted_at")


HASHTAG_POPULARITY_SQL = f"""
WITH {_MENTIONS}
SELECT hashtag, count(*) AS use_count, count(DISTINCT post_id) AS post_count,
       first(spelling ORDER BY spelling_uses DESC, spelling) AS top_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS spelling_uses FROM mentions) GROUP BY hashtag
"""


def hashtag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hashtags by usage count, grouping case-insensitively."""
    return hashtags.popularity(_read_posts(spark, data_dir))


HASHTAG_PAIRS_SQL = f"""
WITH {_MENTIONS},
tagged AS (
    SELECT post_id, hashtag, count(*) OVER (PARTITION BY hashtag) AS reach FROM mentions GROUP BY post_id, hashtag
)
SELECT a.hashtag AS hashtag1, b.hashtag AS hashtag2, count(*) AS post_count, count(*) / sqrt(a.reach * b.reach) AS score
FROM tagged a JOIN tagged b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY hashtag1, hashtag2, a.reach, b.reach HAVING post_count >= 2
"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two posts, with their cosine similarity."""
    return hashtags.hashtag_cooccurrence(_read_posts(spark, data_dir))


TRENDING_HASHTAGS_SQL = f"""
WITH {_MENTIONS},
daily AS (
    SELECT posted_at::DATE AS post_date, hashtag, count(DISTINCT post_id) AS post_count
    FROM mentions WHERE posted_at IS NOT NULL GROUP BY post_date, hashtag
),
gains AS (
    SELECT daily.*, coalesce(before.post_count, 0) AS previous_count
    FROM daily LEFT JOIN daily before ON before.hashtag = daily.hashtag AND before.post_date = daily.post_date - 1
)
SELECT post_date,
       row_number() OVER (PARTITION BY post_date ORDER BY post_count - previous_count DESC, hashtag)::INT AS rank,
       hashtag, post_count, previous_count
FROM gains WHERE post_count > previous_count QUALIFY rank <= 10
"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by day-over-day increase in post count."""
    return hashtags.trending(_read_posts(spark, data_dir))


def hashtag_suggestion(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = SUGGEST_FROM
) -> DataFrame:
    """Suggest three hashtags for each post on or after ``cutoff`` using a text model trained on earlier posts."""
    return hashtag_model.suggest_for_held_out(_read_posts(spark, data_dir), cutoff)


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")
