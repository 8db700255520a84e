"""Parsing for the raw title file: ``id|title|...`` lines, encoded as ISO-8859-1 by default."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, split
from pyspark.sql.types import LongType, StringType

from tallyloom.functions.numbers import parse_as
from tallyloom.sources.delimited import TITLES
from tallyloom.sources.lines import decoded


def decode_title_lines(
    raw_lines: DataFrame, encoding: str = TITLES.encoding
) -> DataFrame:
    """Decode ``line_no, line_bytes`` into ``line_no, line``."""
    return raw_lines.select(
        "line_no", decoded(col("line_bytes"), encoding).alias("line")
    )


def split_title_lines(lines: DataFrame) -> DataFrame:
    """Parse pipe-delimited lines into ``line_no, movie_id, title``, treating quotes as literal characters.

    Lines without a numeric id or without a second field are skipped. An empty title becomes null.
    """
    fields = split("line", r"\|", 3)
    return (
        lines.filter(col("line").contains(TITLES.separator))
        .select(
            "line_no",
            parse_as(get(fields, 0), LongType()).alias("movie_id"),
            parse_as(get(fields, 1), StringType()).alias("title"),
        )
        .filter("movie_id IS NOT NULL")
    )
