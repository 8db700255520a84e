"""Streaming reports on ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tallyloom.functions.dates import is_plausible_epoch
from tallyloom.functions.numbers import ratio
from tallyloom.operators.movies import rank_by_count, rating_counts
from tallyloom.sources.stored_table import MergeOnReadTable, StoredTable
from tallyloom.streaming.live_report import LiveAggregate, LiveReport

SESSION_GAP_SECONDS = 1800


class LivePopularity(LiveAggregate):
    """Running rating count per movie."""

    source = "ratings"
    schema = "movie_id bigint, rating_count bigint"
    key = "movie_id"

    def ranking(self, movies_df: DataFrame) -> DataFrame:
        """Rank movies by descending rating count. Titles are joined at read time so they are never stale."""
        return rank_by_count(self.read(), movies_df)

    def _with_state(self, stream_df: DataFrame) -> DataFrame:
        return rating_counts(stream_df)


class LiveSessions(LiveReport):
    """Rating sessions per user, split on more than 30 minutes of inactivity.

    Open sessions are included, and a late rating can extend a stored session or merge two. Spark's built-in
    session windows would either drop late rows at a watermark or re-emit every session in every batch.
    """

    source = "ratings"

    def read(self) -> DataFrame:
        """Return ``user_id, started_at, ended_at, rating_count, mean_rating``."""
        return (
            self.table.read()
            .withColumn("mean_rating", ratio("stars", "rated"))
            .drop("stars", "rated")
        )

    def _open_table(self, spark: SparkSession, path: str) -> StoredTable:
        schema = "user_id bigint, started_at bigint, ended_at bigint, rating_count bigint, rated bigint, stars bigint"
        return MergeOnReadTable(
            spark,
            path,
            schema,
            ["user_id", "started_at"],
            lambda df, _: _merge_sessions(df),
        )

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        valid_df = batch_df.filter("user_id IS NOT NULL").filter(
            is_plausible_epoch("rated_at")
        )
        # A user's ratings in the same 30-minute bucket always share a session. Pre-aggregating them limits skew:
        # the window function sees at most one row per bucket, even for the most active user.
        buckets_df = valid_df.groupBy(
            "user_id", expr(f"rated_at DIV {SESSION_GAP_SECONDS} AS half_hour")
        ).agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            count("*").alias("rating_count"),
            count("rating").alias("rated"),
            F.sum("rating").alias("stars"),
        )
        return _merge_sessions(buckets_df)


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = (F.sum(name).alias(name) for name in ("rating_count", "rated", "stars"))
    return (
        sessions_df.withColumn(
            "after_gap", col("started_at") - prev_max_end > SESSION_GAP_SECONDS
        )
        .withColumn("sitting", count_if("after_gap").over(user_window))
        .groupBy("user_id", "sitting")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sums,
        )
        .drop("sitting")
    )
