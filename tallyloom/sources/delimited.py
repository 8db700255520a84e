"""Readers for headerless delimited text with an explicit schema, from files or from a DataFrame of lines.

Both follow the same parsing rules. Blank lines are skipped. A field wrapped in double quotes may contain the
separator. Extra fields are ignored. A field that is empty, missing or invalid for its column's type becomes null,
and the rest of the row is kept.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline
from pyspark.sql.types import StructType

from tallyloom.functions.numbers import parse_as
from tallyloom.functions.text import has_content
from tallyloom.sources.lines import UTF8
from tallyloom.sources.tables import SCHEMAS, write_table


@dataclass(frozen=True)
class Layout:
    """The schema, separator and encoding of a delimited file format."""

    schema: str
    separator: str
    encoding: str = UTF8


# Source file formats.
RATINGS = Layout(SCHEMAS["ratings"], "\t")
WEATHER = Layout(SCHEMAS["weather"], ",")
PURCHASES = Layout(SCHEMAS["purchases"], ",")
TITLES = Layout("movie_id bigint, title string", "|", "ISO-8859-1")
HERO_NAMES = Layout("hero_id bigint, name string", " ")


def read_delimited(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read delimited files into a DataFrame with the layout's schema."""
    schema = StructType.fromDDL(layout.schema)
    raw_df = spark.read.options(**_csv_options(layout), encoding=layout.encoding).csv(
        path, schema=_to_string_schema(schema)
    )
    return raw_df.select(*_cast_columns(schema))


def parse_delimited(
    lines: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the delimited ``line`` column into typed columns, preceded by the passthrough columns in ``keep``."""
    schema = StructType.fromDDL(layout.schema)
    parsed = from_csv("line", _to_string_schema(schema), _csv_options(layout))
    # The generator blocks predicate pushdown, which would reparse the line for each downstream filter.
    raw_df = lines.filter(has_content("line")).select(*keep, inline(array(parsed)))
    return raw_df.select(*keep, *_cast_columns(schema))


def load_delimited(
    spark: SparkSession, path: str, layout: Layout, table_path: str
) -> DataFrame:
    """Load delimited files into a new typed Parquet table, and return that table."""
    return write_table(read_delimited(spark, path, layout), table_path)


def _csv_options(layout: Layout) -> dict[str, str]:
    return {"sep": layout.separator, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _to_string_schema(schema: StructType) -> str:
    return ", ".join(f"{name} string" for name in schema.names)


def _cast_columns(schema: StructType) -> list[Column]:
    return [
        parse_as(col(field.name), field.dataType).alias(field.name) for field in schema
    ]
