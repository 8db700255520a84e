"""Removal of repeated runs of lines, written with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
)

from tallyloom.llm.rows import DOCUMENT_KEY, with_document_key, unnest_columns
from tallyloom.plans.joins import join_summary


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line covered by ``window`` consecutive lines that also start earlier in the corpus.

    Lines end at ``\\n`` and are compared as they are, by a 128-bit hash of each window. Windows overlap and are all
    judged on the input. The first occurrence of each stays, unless another repeated window covers it.

    Returns the rows with ``text`` cut and with ``n_lines`` (before) and ``n_removed_lines``. A null text stays null
    and has no lines; an empty text is one line. A text with fewer lines than a window is unchanged, and so is a run
    of blank lines, since a window must hold a word. Ids, ties and other columns are treated as ``rows`` describes.
    """
    if window < 1:
        raise ValueError("A window must hold at least one line.")
    keyed = with_document_key(docs)
    lines = F.split("row.text", "\n")
    repeats = _find_duplicate_windows(
        _hash_windows(keyed.withColumn("lines", lines), window)
    )
    starts = repeats.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("start")).alias("starts")
    )

    # What survives lies between the end of one repeated window and the start of the next; overlaps leave nothing.
    uncovered = f"""
        flatten(zip_with(
            array_prepend(starts, -{window}), array_append(starts, size(lines)),
            (before, after) -> slice(lines, before + {window} + 1, greatest(after - before - {window}, 0))))"""
    cut = (
        join_summary(keyed, starts, DOCUMENT_KEY, "left")
        .withColumn("lines", lines)
        .withColumn("kept", expr(uncovered))
    )
    results = {
        "text": coalesce(array_join("kept", "\n"), "row.text"),
        "n_lines": expr("bigint(coalesce(array_size(lines), 0))"),
        "n_removed_lines": expr(
            "bigint(coalesce(array_size(lines) - array_size(kept), 0))"
        ),
    }
    return unnest_columns(cut, results)


def _hash_windows(split: DataFrame, window: int) -> DataFrame:
    """``doc, variant, start, high, low``: the place and the two hash halves of every window that holds a word."""
    shifted = (
        expr(f"slice(lines, {k + 1}, greatest(size(lines) - {window - 1}, 0))")
        for k in range(window)
    )
    return (
        split.select(
            *DOCUMENT_KEY, posexplode(arrays_zip(*shifted)).alias("start", "lines")
        )
        .select(
            *DOCUMENT_KEY, "start", concat_ws("\n", array("lines.*")).alias("joined")
        )
        .filter(col("joined").rlike(r"\S"))
        .selectExpr(
            *DOCUMENT_KEY,
            "start",
            "xxhash64(1, joined) AS high",
            "xxhash64(2, joined) AS low",
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """The windows that are not the first of their kind. However common one is, a task sends one row to find out."""
    place = struct(*DOCUMENT_KEY, "start")
    repeated = windows.groupBy("high", "low").agg(
        F.min(place).alias("earliest"), count("*").alias("times")
    )
    return join_summary(windows, repeated.filter("times > 1"), ["high", "low"]).filter(
        place != col("earliest")
    )
