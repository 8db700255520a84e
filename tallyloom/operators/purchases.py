"""Reports on purchases: ``customer_id, item_id, amount_spent``.

Amounts are summed as decimals, so totals are exact to the cent in any row order, then cast to double for output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
)

from tallyloom.plans.lineage import materialize
from tallyloom.plans.overlap import co_occurrence
from tallyloom.plans.ranking import running_totals

SPEND_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate batch or streaming purchases into ``customer_id, purchase_count, total_spent`` with decimal totals."""
    return purchases.groupBy("customer_id").agg(
        count("*").alias("purchase_count"), F.sum("amount_spent").alias("total_spent")
    )


def total_spent(purchases: DataFrame) -> DataFrame:
    """Return each customer's spend net of refunds, lowest first. Guests (null id) are grouped into one row."""
    totals = customer_totals(purchases).selectExpr(
        "customer_id", "double(round(total_spent, 2)) AS total_spent"
    )
    return totals.orderBy("total_spent", "customer_id")


def spend_ranking(purchases: DataFrame) -> DataFrame:
    """Rank the customers with a positive total, adding their decile and the cumulative share of revenue.

    Customers with equal totals get the same rank, decile and cumulative share.
    """
    totals = materialize(_non_null_customer_totals(purchases).filter("total_spent > 0"))
    cumulative = running_totals(
        totals.groupBy("total_spent").agg(
            count("*").alias("tied"), F.sum("total_spent").alias("tied_spend")
        ),
        [desc("total_spent")],
        {"customers": "tied", "revenue": "tied_spend"},
    )
    return totals.join(cumulative, "total_spent").selectExpr(
        "customer_id",
        "double(total_spent) AS total_spent",
        "1 + customers - tied AS spend_rank",
        "int(1 + 10 * (customers - tied) DIV final.customers) AS decile",
        "double(revenue) / double(final.revenue) AS cumulative_share",
    )


def approx_spend_percentiles(
    purchases: DataFrame,
    percentiles: Sequence[int] = SPEND_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of customer spend with a mergeable sketch, with relative rank error up to ``1 / accuracy``."""
    estimates = percentile_approx(
        expr("double(total_spent)"), [pct / 100 for pct in percentiles], accuracy
    )
    return (
        _non_null_customer_totals(purchases)
        .agg(estimates.alias("estimates"), count("*").alias("customer_count"))
        .select(
            inline(arrays_zip(lit(list(percentiles)), "estimates")), "customer_count"
        )
        .toDF("percentile", "approx_total", "customer_count")
    )


def bought_together(purchases: DataFrame, min_customers: int = 3) -> DataFrame:
    """Return item pairs with at least ``min_customers`` paying customers in common, with their cosine similarity."""
    pairs = co_occurrence(
        purchases.filter("amount_spent > 0"), "customer_id", "item_id", min_customers
    )
    return pairs.toDF("item1", "item2", "common_customers", "score")


def _non_null_customer_totals(purchases: DataFrame) -> DataFrame:
    return customer_totals(
        purchases.dropna(subset=["customer_id", "amount_spent"])
    ).drop("purchase_count")
