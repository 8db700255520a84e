"""Rankings and running totals that avoid sorting an entire table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct, zeroifnull

from tallyloom.plans.lineage import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per group, ranked by ``order_by``, with a 1-based ``rank`` column.

    Spark applies a row-number limit (of up to 1,000 by default) on both sides of the shuffle, so even a heavily
    skewed group shuffles at most ``limit`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(f"rank <= {limit:d}")


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums up to and including the current row, plus a ``final`` struct with the group totals.

    Rows are range-partitioned into similarly sized partitions. Each partition is summed in its own task and then
    offset by the total of the preceding partitions, so the only serial step processes one row per partition.

    Args:
        order_by: sort columns; they should uniquely identify a row within its group.
        totals: mapping from each output column name to the column or expression to sum.
        within: non-null grouping columns; the sums restart from zero for each group.
    """
    ranges_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*within)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy(*within, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_over(window: WindowSpec) -> Column:
        return struct(
            *(zeroifnull(F.sum(name).over(window)).alias(name) for name in totals)
        )

    offsets_df = (
        ranges_df.groupBy(*within, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *within,
            "_range",
            sum_over(offset_window).alias("_before"),
            sum_over(group_window).alias("final"),
        )
    )
    return (
        ranges_df.withColumns(
            {name: F.sum(value).over(local_window) for name, value in totals.items()}
        )
        .join(offsets_df, [*within, "_range"])
        .selectExpr(
            *df.columns,
            *(f"{name} + _before.{name} AS {name}" for name in totals),
            "final",
        )
    )
