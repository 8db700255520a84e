"""Customer segmentation by purchase frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from tallyloom.operators.purchases import customer_totals
from tallyloom.plans.lineage import materialize, materialize_with_metrics


def customer_segments(
    purchases: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``customer_id, purchase_count, total_spent, segment``, using only purchases with a positive amount.

    Customers are clustered by k-means on log-transformed purchase count and spend, so that a few bulk buyers do not
    dominate the clusters. Segments are numbered from 1 in ascending order of mean log spend.
    """
    totals = customer_totals(
        purchases.filter("customer_id IS NOT NULL AND amount_spent > 0")
    )
    customers, metrics = materialize_with_metrics(
        materialize,
        totals.withColumn("total_spent", expr("double(total_spent)")),
        varies="min(purchase_count) < max(purchase_count) OR min(total_spent) < max(total_spent)",
    )
    if not metrics["varies"]:
        return customers.withColumn("segment", lit(1))
    features = customers.withColumn(
        "features", array_to_vector(expr("array(ln(purchase_count), ln(total_spent))"))
    )
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
        .fit(features)
        .transform(features)
    )
    clusters_by_spend = (
        clustered.groupBy("prediction")
        .agg(expr("avg(ln(total_spent)) AS spend"))
        .agg(expr("array_sort(collect_list(struct(spend, prediction))).prediction"))
    )
    segment = array_position(clusters_by_spend.scalar(), col("prediction")).cast("int")
    return clustered.select(*customers.columns, segment.alias("segment"))
