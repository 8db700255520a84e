"""Queries over the table ``purchases`` and the purchase files in ``feed_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom import jobs
from tallyloom.learning import segments
from tallyloom.operators import purchases
from tallyloom.operators.incremental import CustomerTotals
from tallyloom.plans.lineage import scratch_path
from tallyloom.queries.sql_fragments import (
    split_feed_lines,
    parse_numeric_sql,
    parse_integer_sql,
)
from tallyloom.sources.tables import read_feed, read_table

CUSTOMER_TOTAL_SPENT_SQL = """
SELECT customer_id, sum(amount_spent)::DOUBLE AS total_spent FROM purchases GROUP BY customer_id
"""


def customer_total_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend per customer, sorted in ascending order."""
    return jobs.total_spent(spark, _read_purchases(spark, data_dir))


CUSTOMER_SPEND_RANKING_SQL = """
SELECT customer_id, total::DOUBLE AS total_spent, rank() OVER (ORDER BY total DESC) AS spend_rank,
       (1 + 10 * (spend_rank - 1) // count(*) OVER ())::INT AS decile,
       (sum(total) OVER (ORDER BY total DESC))::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT customer_id, sum(amount_spent) AS total FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE total > 0
"""


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend, with deciles and the cumulative share of revenue."""
    return purchases.spend_ranking(_read_purchases(spark, data_dir))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
    SELECT customer_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers FROM purchases
    WHERE customer_id IS NOT NULL AND item_id IS NOT NULL AND amount_spent > 0 GROUP BY customer_id, item_id
)
SELECT a.item_id AS item1, b.item_id AS item2, count(*) AS common_customers,
       count(*) / sqrt(a.buyers * b.buyers) AS score
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item_id < b.item_id
GROUP BY item1, item2, a.buyers, b.buyers HAVING common_customers >= 3
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs with at least three customers in common, along with their cosine similarity."""
    return purchases.bought_together(_read_purchases(spark, data_dir))


CUSTOMER_TOTALS_MERGE_SQL = f"""
SELECT customer_id, count(*) AS purchase_count, sum(amount_spent)::DOUBLE AS total_spent,
       CASE WHEN bool_and(from_file) THEN 'inserted' WHEN bool_or(from_file) THEN 'updated' ELSE 'unchanged' END
           AS change
FROM (
    SELECT customer_id, amount_spent, false AS from_file FROM purchases
    UNION ALL
    SELECT {parse_integer_sql("fields[1]")}, {parse_numeric_sql("fields[3]", "DECIMAL(12,2)")}, true
    FROM {split_feed_lines("purchases", ",")}
) WHERE customer_id IS NOT NULL AND amount_spent IS NOT NULL GROUP BY customer_id
"""


def customer_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the initial customer totals, then upsert totals from the new purchase files."""
    totals = CustomerTotals(spark, scratch_path(spark, "customer-totals"))
    totals.open_with(_read_purchases(spark, data_dir))
    totals.merge_files(read_feed(spark, data_dir, "purchases"))
    return totals.read()


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of customer spend without a global sort."""
    return purchases.approx_spend_percentiles(_read_purchases(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency and spend."""
    return segments.customer_segments(_read_purchases(spark, data_dir))


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")
