"""DuckDB SQL fragments for parsing raw lines, shared by the ``*_SQL`` constants."""

# Decodes title_lines to ``line_no, line``. In ISO-8859-1 each byte equals the code point of its character.
DECODED_TITLE_LINES = """(
    SELECT line_no,
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], '') AS line
    FROM title_lines
)"""


def split_lines(relation: str, separator: str) -> str:
    """Build a subquery that adds a list of unquoted ``fields`` to each non-blank line. Empty fields become null."""
    raw_fields_sql = f"""regexp_extract_all('{separator}' || line, '[{separator}]("[^"]*"|[^{separator}]*)', 1)"""
    unquote_sql = """nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')"""
    return f"(SELECT *, [{unquote_sql} FOR field IN {raw_fields_sql}] AS fields FROM {relation} WHERE regexp_matches(line, '[^\\s\\v]'))"


def split_feed_lines(feed: str, separator: str) -> str:
    """Build the ``split_lines`` subquery for one feed in the ``feed_lines`` table."""
    return split_lines(f"(FROM feed_lines WHERE feed = '{feed}')", separator)


def parse_integer_sql(field: str, sql_type: str = "BIGINT") -> str:
    """Build an expression that casts ``field`` to an integer type. Invalid values become null."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {sql_type}) END"


def parse_numeric_sql(field: str, sql_type: str) -> str:
    """Build an expression that casts ``field`` to a numeric type, allowing decimals. Invalid values become null."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9.]+') THEN try_cast({field} AS {sql_type}) END"
