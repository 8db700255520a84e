"""Data profiling for the input columns that the jobs require."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyloom.sources.inputs import (
    ColumnNames,
    find_columns,
    standard_columns,
    select_standard_columns,
)


def profile_columns(
    df: DataFrame, table_name: str, columns: ColumnNames | None = None
) -> DataFrame:
    """Validate that ``df`` has every column of the standard table ``table_name``, and profile each one.

    Returns ``table_name, column_name, source_column, row_count, null_count, distinct_count``. Distinct values are
    counted exactly, in one scan for all columns; an empty table gives zeros.

    Args:
        columns: mapping from standard column names to source column names, where they differ.
    """
    resolved_columns = find_columns(
        df, standard_columns(table_name), table_name, columns
    )
    profiles = (
        struct(
            lit(table_name).alias("table_name"),
            lit(standard_name).alias("column_name"),
            lit(source_name).alias("source_column"),
            count("*").alias("row_count"),
            count_if(isnull(standard_name)).alias("null_count"),
            count_distinct(standard_name).alias("distinct_count"),
        )
        for standard_name, source_name in resolved_columns.items()
    )
    return (
        select_standard_columns(df, resolved_columns)
        .agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
    )
