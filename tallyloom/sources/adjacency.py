"""Parser for adjacency lists: each line holds a hero ID followed by its neighbour IDs, separated by whitespace.

An ID has 1 to 18 ASCII digits. One malformed token invalidates the whole line. A hero's list may span several lines,
each starting with its ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tallyloom.functions.text import has_content, extract_matches

# The quantifiers are possessive because keeping backtracking points would overflow the stack on a long line.
_VALID_LINE_PATTERN = r"\A\s*+(?:[0-9]{1,18}+(?:\s++|\z))++\z"


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse each valid line into a ``hero_id, neighbours`` row, preserving duplicates and self-loops."""
    ids = extract_matches("line", "[0-9]+").cast("array<bigint>")
    return (
        lines.filter(_is_valid_line())
        # The generator blocks predicate pushdown, which would rerun the tokeniser for each downstream filter.
        .select(explode(array(ids)).alias("ids")).selectExpr(
            "ids[0] AS hero_id", "slice(ids, 2, size(ids)) AS neighbours"
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that ``parse_adjacency`` skips, preserving all columns."""
    return lines.filter(has_content("line") & ~_is_valid_line())


def _is_valid_line() -> Column:
    return col("line").rlike(_VALID_LINE_PATTERN)
