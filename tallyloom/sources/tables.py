"""Schemas of the standard tables and helpers for reading and writing Parquet."""

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

logger = logging.getLogger(__name__)

# Standard tables in a data directory. All columns are nullable except line_no, book_id, post_id, feed and file_name.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "movies": "line_no bigint, movie_id bigint, title string",
    "ad_delivery": (
        "campaign string, site string, device string, channel string, impressions bigint, clicks bigint, "
        "actualized_spend decimal(18,2), engagements bigint, video_views bigint, video_completes bigint, "
        "delivery_date date, reported_at timestamp_ntz"
    ),
    "graph_lines": "line_no bigint, line string",
    "hero_name_lines": "line_no bigint, line string",
    "weather": "station_id string, obs_date int, measure_type string, temperature float",
    "purchases": "customer_id bigint, item_id bigint, amount_spent decimal(12,2)",
    "people": "person_id bigint, name string, age int, friends int",
    "book_lines": "line_no bigint, book_id bigint, line string",
    "posts": "post_id bigint, posted_at timestamp_ntz, text string",
    "title_lines": "line_no bigint, line_bytes binary",
    "feed_lines": "line_no bigint, feed string, file_name string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_or_log(
    input_name: str, path: str, read_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Read an input with ``read_fn``. On a Spark error, log the input name and cause, then re-raise."""
    try:
        return read_fn(str(path))
    except PySparkException as exc:
        logger.error("Cannot read %s from %s: %s", input_name, path, exc)
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return read_or_log(
        name, table_path(data_dir, name), spark.read.schema(SCHEMAS[name]).parquet
    )


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw lines of one feed as ``file_name, line_no, line``."""
    lines = read_table(spark, data_dir, "feed_lines")
    return lines.filter(col("feed") == feed).select("file_name", "line_no", "line")


def write_table(df: DataFrame, path: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists.

    ``cluster_by`` range-partitions and sorts the data so that a filter on its first column can skip most files.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
