"""Streaming reports on weather station readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.operators.weather import DAILY_LOW, daily_extremes, filter_valid_readings
from tallyloom.sources.stored_table import MergeOnReadTable, StoredTable
from tallyloom.streaming.live_report import LiveAggregate, LiveReport


class LiveRecordLows(LiveAggregate):
    """Each station's lowest valid daily minimum, the date it first occurred, and the latest observation date."""

    source = "weather"
    schema = (
        "station_id string, min_temperature double, record_date int, latest_date int"
    )
    key = "station_id"

    def _with_state(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_readings(stream_df, DAILY_LOW)
            .groupBy("station_id")
            .agg(
                expr("min(struct(temperature, obs_date)) AS record"),
                F.max("obs_date").alias("latest_date"),
            )
            .selectExpr(
                "station_id",
                "record.temperature AS min_temperature",
                "record.obs_date AS record_date",
                "latest_date",
            )
        )


class LiveDailyRanges(LiveReport):
    """Daily low and high per station. Incomplete days are stored but not reported until both values arrive."""

    source = "weather"

    def read(self) -> DataFrame:
        """Return days with both a low and a high, in Celsius. ``inverted`` flags a high that is below the low."""
        return (
            self.table.read()
            .dropna(subset=["low", "high"])
            .selectExpr(
                "station_id",
                "obs_date",
                "low / 10 AS low_c",
                "high / 10 AS high_c",
                "(high - low) / 10 AS range_c",
                "high < low AS inverted",
            )
        )

    def _open_table(self, spark: SparkSession, path: str) -> StoredTable:
        schema = "station_id string, obs_date int, low double, high double"
        return MergeOnReadTable(
            spark, path, schema, ["station_id", "obs_date"], _merge_daily_ranges
        )

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return daily_extremes(batch_df)


def _merge_daily_ranges(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    return days.groupBy(*keys).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
