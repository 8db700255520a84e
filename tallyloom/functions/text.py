"""Native Spark expressions for tokenization and hashtag extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rlike,
    transform,
)

# Word and hashtag patterns. The JVM's \w is ASCII only, so other scripts need Unicode categories.
ASCII_WORD_PATTERN = r"\w+"
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return an array of all matches of ``pattern`` in order; null for null text."""
    return regexp_extract_all(text, lit(pattern), 0)


def has_content(text: Column | str) -> Column:
    """Return true if the text contains any character other than ASCII whitespace; null for null text."""
    return rlike(text, lit(r"\S"))


def hashtags(text: Column | str) -> Column:
    """Extract hashtags, preserving case, the leading ``#`` and duplicates."""
    return extract_matches(text, HASHTAG_PATTERN)


def hashtag_count(text: Column | str) -> Column:
    """Count hashtags, including duplicates; 0 for null text."""
    return coalesce(regexp_count(text, lit(HASHTAG_PATTERN)), lit(0))


def lowercase_distinct(tokens: Column | str) -> Column:
    """Lowercase and deduplicate an array of strings."""
    return array_distinct(transform(tokens, lambda token: lower(token)))


def distinct_hashtags(text: Column | str) -> Column:
    """Extract hashtags, lowercased and deduplicated."""
    return lowercase_distinct(hashtags(text))


def strip_hashtags(text: Column | str) -> Column:
    """Replace each hashtag with a space."""
    return regexp_replace(text, HASHTAG_PATTERN, " ")
