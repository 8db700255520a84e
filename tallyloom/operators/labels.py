"""Deduplicate catalogues to one title or name per id.

Entries are ordered by ``line_no``, or by label if the catalogue has no such column.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_label_per_id(
    catalogue: DataFrame, key_column: str, label_column: str
) -> DataFrame:
    """Return one row per id with the label of its first entry, even if that label is null."""
    return _deduplicate_labels(catalogue, key_column, label_column, "min_by")


def last_label_per_id(
    catalogue: DataFrame, key_column: str, label_column: str
) -> DataFrame:
    """Return one row per id with the label of its last entry, even if that label is null."""
    return _deduplicate_labels(catalogue, key_column, label_column, "max_by")


def _deduplicate_labels(
    catalogue: DataFrame, key_column: str, label_column: str, agg_function: str
) -> DataFrame:
    order_column = "line_no" if "line_no" in catalogue.columns else label_column
    return (
        catalogue.filter(f"{key_column} IS NOT NULL")
        .groupBy(key_column)
        .agg(expr(f"{agg_function}({label_column}, {order_column}) AS {label_column}"))
    )
