"""Helpers for applying a plan computed from row counts to the underlying rows."""

from collections.abc import Sequence
from math import inf

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyloom.plans.ranking import running_totals


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` by ``order_by``. Range partitioning splits up a skewed leading key."""
    return (
        running_totals(df, order_by, {"rank": lit(1)})
        .withColumn("rank", col("rank") - 1)
        .drop("final")
    )


def with_segment(df: DataFrame, column: str, starts: Sequence[int]) -> DataFrame:
    """Add ``segment``, the index of the last value in the ascending ``starts`` that is at most ``column``.

    Uses a binary search in the JVM, which is exact for values below 2 ** 53.
    """
    bucketizer = Bucketizer(
        splits=[-inf, *(starts or [0]), inf], inputCol=column, outputCol="segment"
    )
    return bucketizer.transform(df).withColumn(
        "segment", col("segment").cast("int") - 1
    )


def with_plan(
    df: DataFrame, plan: Sequence[tuple[int, ...]], fields: Sequence[str]
) -> DataFrame:
    """Join ranked rows to the ``fields`` of their ``plan`` segment. The first field is the segment's starting rank.

    The plan is broadcast, so its length must not depend on the number of rows.
    """
    plan = sorted(plan)
    columns = {"segment": range(len(plan))} | {
        name: [row[i] for row in plan] for i, name in enumerate(fields)
    }
    plan_table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    segmented = with_segment(df, "rank", columns[fields[0]])
    return segmented.join(
        broadcast(df.sparkSession.createDataFrame(plan_table)), "segment", "left"
    )
