"""Streaming reports on purchases."""

from pyspark.sql import DataFrame

from tallyloom.operators.purchases import customer_totals
from tallyloom.streaming.live_report import LiveAggregate


class LiveCustomerTotals(LiveAggregate):
    """Running purchase count and total spend per customer, exact to the cent."""

    source = "purchases"
    schema = "customer_id bigint, purchase_count bigint, total_spent decimal(38,2)"
    key = "customer_id"

    def read(self) -> DataFrame:
        """Return ``customer_id, purchase_count, total_spent``."""
        return (
            super()
            .read()
            .selectExpr(
                "customer_id", "purchase_count", "double(total_spent) AS total_spent"
            )
        )

    def _with_state(self, stream_df: DataFrame) -> DataFrame:
        return customer_totals(stream_df)
