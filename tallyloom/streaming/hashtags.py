"""Streaming reports on post hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, window

from tallyloom.functions.text import distinct_hashtags
from tallyloom.sources.stored_table import MergeOnReadTable, StoredTable, add_up
from tallyloom.streaming.live_report import LiveReport

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "30 minutes"


class LiveHashtagWindows(LiveReport):
    """Post counts per lowercased hashtag over one-hour sliding windows.

    Late posts are always counted. By default posts are deduplicated indefinitely, so the state store keeps the id of
    every post containing a ``#``. If duplicates are known to arrive within a fixed time of the first delivery, pass
    that duration as ``remember_for`` (e.g. "7 days") to keep the state bounded.
    """

    source = "posts"

    def __init__(self, spark: SparkSession, path: str, remember_for: str | None = None):
        super().__init__(spark, path)
        self._remember_for = remember_for

    def _open_table(self, spark: SparkSession, path: str) -> StoredTable:
        schema = "window_start timestamp_ntz, hashtag string, post_count bigint"
        return MergeOnReadTable(
            spark, path, schema, ["window_start", "hashtag"], add_up
        )

    def _with_state(self, stream_df: DataFrame) -> DataFrame:
        tagged_df = stream_df.filter("posted_at IS NOT NULL AND contains(text, '#')")
        posts_df = tagged_df.select(
            "post_id", "posted_at", distinct_hashtags("text").alias("hashtags")
        )
        if self._remember_for is None:
            return posts_df.dropDuplicates(["post_id"])
        # Watermark on processing time so that no post is dropped as late.
        watermarked_df = posts_df.withColumn(
            "arrived_at", current_timestamp()
        ).withWatermark("arrived_at", self._remember_for)
        return watermarked_df.dropDuplicatesWithinWatermark(["post_id"])

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            batch_df.selectExpr("posted_at", "explode(hashtags) AS hashtag")
            .groupBy(window("posted_at", WINDOW_LENGTH, WINDOW_SLIDE), "hashtag")
            .agg(count("*").alias("post_count"))
            .selectExpr("window.start AS window_start", "hashtag", "post_count")
        )
