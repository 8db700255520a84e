"""Readers that load text files as DataFrames with one row per line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    split,
    struct,
)

from tallyloom.plans.lineage import materialize

UTF8 = "UTF-8"


def decoded(line_bytes: Column, encoding: str) -> Column:
    """Decode bytes to text. Invalid UTF-8 sequences become replacement characters instead of failing the job."""
    if encoding.upper() == UTF8:
        return make_valid_utf8(line_bytes.cast("string"))
    return decode(line_bytes.cast("binary"), encoding)


def read_lines(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """Read text files into a ``line`` column. The encoding must use ASCII-compatible line endings."""
    return spark.read.text(path).select(decoded(col("value"), encoding).alias("line"))


def read_ordered_lines(
    spark: SparkSession, path: str, encoding: str = UTF8
) -> DataFrame:
    """Read text files as ``line_no, line``, for order-dependent logic such as keep-last deduplication.

    Here ``line_no`` is a struct sort key rather than a number: it orders by file path, then by position in the file.
    Large files are still read once, in parallel splits.
    """
    sort_key = struct(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
    )
    return spark.read.text(path).select(
        sort_key.alias("line_no"), decoded(col("value"), encoding).alias("line")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, encoding: str = UTF8
) -> DataFrame:
    """Read text files as ``file_name, line_no, line``, with full paths and per-file line numbers.

    Each split's offset comes from a running total of line counts, so the window processes only one row per split.
    """
    # Positions depend on how the scan is split, so materialize them before using them twice.
    lines = materialize(
        read_ordered_lines(spark, path, encoding).select("line_no.*", "line")
    )
    split_keys = ["file_name", "split_start"]
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(count("*").alias("line_count"), F.max("position").alias("last_position"))
        .select(*split_keys, (last_line_no - col("last_position")).alias("shift"))
    )
    return lines.join(split_offsets, split_keys).selectExpr(
        "file_name", "position + shift AS line_no", "line"
    )


def lines_from_string(spark: SparkSession, text: str) -> DataFrame:
    """Split a string into one row per line, in a ``line`` column."""
    return spark.range(1).select(explode(split(lit(text), r"\r\n|\r|\n")).alias("line"))
