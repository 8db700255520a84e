"""Streaming reports on ad delivery."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.ads import (
    COST_TOTALS_SCHEMA,
    cost_totals,
    report_filter,
    reported_totals,
    unit_costs,
)
from tallyloom.sources.stored_table import MergeOnReadTable, StoredTable, add_up
from tallyloom.streaming.live_report import LiveReport


class LiveCampaignMetrics(LiveReport):
    """Daily click-through rate and cost per click by campaign and device. Late data counts toward its delivery date."""

    source = "ad_delivery"
    _KEYS = ("campaign", "device", "delivery_date")

    def read(self) -> DataFrame:
        """Return the grouping keys and totals, with ``ctr_pct`` and ``cpc``."""
        return self.table.read().select(*self._KEYS, *reported_totals(), *unit_costs())

    def _open_table(self, spark: SparkSession, path: str) -> StoredTable:
        schema = (
            f"campaign string, device string, delivery_date date, {COST_TOTALS_SCHEMA}"
        )
        return MergeOnReadTable(spark, path, schema, self._KEYS, add_up)

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            batch_df.filter(report_filter("costs"))
            .filter("delivery_date IS NOT NULL")
            .groupBy(*self._KEYS)
            .agg(*cost_totals())
        )
