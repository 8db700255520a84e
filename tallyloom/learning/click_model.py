"""Click-through rate (CTR) prediction for ad placements."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyloom.operators.ads import PLACEMENT_KEYS
from tallyloom.plans.lineage import materialize, materialize_with_metrics


def placement_totals(delivery: DataFrame) -> DataFrame:
    """Aggregate ``total_impressions`` and ``total_clicks`` per placement, over rows with a CTR between 0 and 1."""
    return (
        delivery.filter("impressions > 0 AND clicks BETWEEN 0 AND impressions")
        .groupBy(*PLACEMENT_KEYS)
        .agg(
            F.sum("impressions").alias("total_impressions"),
            F.sum("clicks").alias("total_clicks"),
        )
    )


@dataclass(frozen=True)
class ClickModel:
    """Multiplicative CTR model: the base rate times one factor each for campaign, site, device and channel.

    This is a Poisson regression. It generalises to new combinations, and unseen values get a factor of 1.

    Attributes:
        factors: maps each placement key to a ``value, factor`` DataFrame.
    """

    base_rate: float
    factors: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, delivery: DataFrame, prior_clicks: float = 10.0, iterations: int = 2
    ) -> Self:
        """Fit each key's factors in turn as observed / expected clicks, smoothed by adding ``prior_clicks`` to both."""
        placements, metrics = materialize_with_metrics(
            materialize,
            placement_totals(delivery),
            rate="coalesce(sum(total_clicks) / sum(total_impressions), 0)",
        )
        factor = f"(sum(total_clicks) + {prior_clicks}D) / (sum(predicted_ctr * total_impressions) + {prior_clicks}D)"
        factors: dict[str, DataFrame] = {}
        # Fit low-cardinality keys first so that channel effects are not attributed to campaigns.
        for key in PLACEMENT_KEYS[::-1] * iterations:
            factors.pop(key, None)
            scored_df = cls(metrics["rate"], factors).predict(placements)
            factors[key] = materialize(
                scored_df.groupBy(expr(f"{key} AS value")).agg(
                    expr(f"{factor} AS factor")
                )
            )
        return cls(metrics["rate"], factors)

    def predict(self, placements: DataFrame) -> DataFrame:
        """Add ``predicted_ctr``, a fraction from 0 to 1, to rows containing the placement keys."""
        scored_df = placements.withColumn("predicted_ctr", lit(self.base_rate))
        for key, factor_df in self.factors.items():
            scored_df = scored_df.join(
                factor_df, expr(f"{key} <=> value"), "left"
            ).selectExpr(
                *placements.columns,
                "predicted_ctr * coalesce(factor, 1) AS predicted_ctr",
            )
        return scored_df.withColumn("predicted_ctr", expr("least(predicted_ctr, 1)"))


def predict_held_out(delivery: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on data before ``cutoff`` and add ``predicted_ctr`` to the placement totals from ``cutoff`` onward."""
    model = ClickModel.fit(delivery.filter(col("delivery_date") < cutoff))
    return model.predict(
        placement_totals(delivery.filter(col("delivery_date") >= cutoff))
    )
