"""Allow and block lists for URLs, matched through hashed expressions with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, translate

from tallyloom.llm.rows import nest_columns, unnest_columns
from tallyloom.plans.joins import join_summary

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bits: int = 32
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the ``rule`` that decides it, and the ``verdict``.

    A rule ``host, path, verdict`` fits its host and all subdomains where the path starts with its own. The longest
    rule wins; then the one with the longer host; then a block. Without one, ``rule`` is null and ``default`` holds.

    Each distinct address is expanded into its host suffixes times its path prefixes, at only those depths and lengths
    that some rule has. The expressions meet the rules in an equi-join on the first ``prefix_bits`` of their SHA-256,
    and the whole digest confirms a hit. The rules are a table, so there may be any number of them.

    The host follows the first ``://``, with A-Z lower-cased and any port or user name left on it. A URL that is null or
    has no ``://`` has an empty host and path. Rows are judged by their URL alone, so ids and repeats play no part; a
    column with the name of a result is replaced. A rule without a host is ignored, one without a path fits all paths,
    and one with an unknown verdict is a ``ValueError``.
    """
    if default not in VERDICTS or not 1 <= prefix_bits <= 60:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bits between 1 and 60."
        )
    listed = rules.filter("host != ''").select(
        _ascii_lower(col("host")).alias("rule_host"),
        expr("coalesce(path, '') AS rule_path"),
        "verdict",
    )
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    rows = nest_columns(pages, host=_ascii_lower(host), path=path)

    expressions = _build_lookup_expressions(
        rows.select("host", "path").distinct(), *_rule_shapes(listed)
    )
    hits = _with_hash_prefix(expressions, prefix_bits).selectExpr(
        "host", "path", "prefix", "digest AS url_digest"
    )
    hits = hits.join(_with_hash_prefix(listed, prefix_bits), "prefix").filter(
        "startswith(url_digest, digest)"
    )
    precedence = "struct(length(rule_host || rule_path), length(rule_host), verdict, rule_host || rule_path AS rule)"
    winners = hits.groupBy("host", "path").agg(expr(f"max({precedence}) AS winner"))

    results = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
        "verdict": coalesce("winner.verdict", lit(default)),
    }
    return unnest_columns(
        join_summary(rows, winners, ["host", "path"], "left"), results
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _rule_shapes(listed: DataFrame) -> tuple[list[int], list[int]]:
    """The numbers of host labels and the path lengths in use: at most as many as the longest rule has characters."""
    shapes = listed.selectExpr(
        "collect_set(size(split(rule_host, '[.]'))) AS depths",
        "collect_set(length(rule_path)) AS lengths",
        f"count_if(verdict IS NULL OR verdict NOT IN {VERDICTS}) AS unknown",
    ).first()
    if shapes.unknown:
        raise ValueError(
            f"{shapes.unknown} rule(s) have a verdict other than {' or '.join(VERDICTS)}."
        )
    return shapes.depths, shapes.lengths


def _build_lookup_expressions(
    addresses: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """``host, path, rule_host, rule_path``: every rule of a shape in use that would fit the address."""

    def each_up_to(values: list[int], most: str) -> Column:
        return expr(
            f"explode(filter(CAST(array({', '.join(map(str, values))}) AS array<int>), n -> n <= {most}))"
        )

    return (
        addresses.withColumn(
            "depth", each_up_to(depths, "length(host) - length(replace(host, '.')) + 1")
        )
        .withColumn("length", each_up_to(lengths, "length(path)"))
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -depth) AS rule_host",
            "left(path, length) AS rule_path",
        )
    )


def _with_hash_prefix(expressions: DataFrame, prefix_bits: int) -> DataFrame:
    # No host of a URL holds a "#", so the digest tells where the host ends.
    digested = expressions.withColumn(
        "digest", expr("unhex(sha2(rule_host || '#' || rule_path, 256))")
    )
    leading_60_bits = "bigint(conv(left(hex(substring(digest, 1, 8)), 15), 16, 10))"
    return digested.withColumn(
        "prefix", expr(f"shiftright({leading_60_bits}, {60 - prefix_bits})")
    )
