"""Helpers for keying documents and attaching operator results to the input rows.

These rules apply to every operator that takes documents:

- A document is identified by its integer ``doc_id`` and its ``text``. Rows that match on both are duplicates of one
  document and get the same result; rows that share only the id are different documents.
- Corpus order is by ``doc_id``, nulls last, with ties broken by a hash of the text.
- Other columns pass through regardless of name, except that a result column replaces an input column of the same name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_KEY = ["doc", "variant"]
NULL_ID = 2**63 - 1


def nest_columns(df: DataFrame, **derived: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the ``derived`` columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in derived.items())
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``row, doc, variant``: the nested input columns and a non-null key that sorts in corpus order."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID))
    return nest_columns(docs, doc=doc_id, variant=xxhash64("text"))


def unnest_columns(
    df: DataFrame, results: Sequence[str] | Mapping[str, Column]
) -> DataFrame:
    """Restore the input columns from ``row`` and add ``results``, replacing any columns of the same name in place."""
    result_cols = (
        dict(results)
        if isinstance(results, Mapping)
        else {name: col(name) for name in results}
    )
    input_cols = [
        result_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *input_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    nested = nest_columns(df, result=struct_col)
    return unnest_columns(
        nested,
        {name: col("result")[name] for name in nested.schema["result"].dataType.names},
    )


def utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")
