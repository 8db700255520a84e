"""SQL registration for the built-in hashtag functions and custom Python UDFs and UDTFs."""

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from pyspark.sql.functions import udf, udtf

from tallyloom.functions.text import HASHTAG_PATTERN


def register_hashtag_functions(spark: SparkSession) -> None:
    """Register the SQL functions ``extract_hashtags(text)`` (one row per hashtag) and ``count_hashtags(text)``.

    Both accept literals and columns. Spark inlines SQL functions into the calling query, so execution stays in
    the JVM and ``LATERAL extract_hashtags(text)`` runs without a join or a shuffle.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION extract_hashtags(text STRING) RETURNS TABLE (hashtag STRING)
        RETURN SELECT explode(regexp_extract_all(text, r'{HASHTAG_PATTERN}', 0))
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION count_hashtags(text STRING) RETURNS INT
        RETURN coalesce(regexp_count(text, r'{HASHTAG_PATTERN}'), 0)
    """)


def register_function(
    spark: SparkSession, name: str, function: Callable, return_type: str
) -> None:
    """Register a Python function as an Arrow-optimized scalar UDF for use in SQL.

    >>> register_function(spark, "to_upper", lambda text: text.upper(), "string")
    """
    spark.udf.register(name, udf(function, return_type, useArrow=True))


def register_table_function(
    spark: SparkSession,
    name: str,
    func_or_class: type | Callable[..., Iterable[tuple]],
    return_type: str,
) -> None:
    """Register an Arrow-optimized Python UDTF for use in SQL, including ``LATERAL`` joins.

    ``func_or_class`` is either a function that returns or yields tuples, or a class with an ``eval`` method that does
    the same.

    >>> register_table_function(spark, "letters", lambda word: [(letter,) for letter in word], "letter string")
    """

    class FunctionUDTF:
        def eval(self, *args):
            yield from func_or_class(*args)

    handler = func_or_class if isinstance(func_or_class, type) else FunctionUDTF
    spark.udtf.register(name, udtf(handler, returnType=return_type, useArrow=True))
