"""Loaders for job inputs, each given as either a DataFrame or a path to raw files."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyloom.sources import delimited
from tallyloom.sources.adjacency import parse_adjacency
from tallyloom.sources.headed import REQUIRED_PEOPLE_COLUMNS, FilesWithHeaders
from tallyloom.sources.lines import (
    lines_from_string,
    read_lines,
    read_numbered_lines,
    read_ordered_lines,
)
from tallyloom.sources.tables import SCHEMAS, read_or_log
from tallyloom.sources.titles import split_title_lines

Source = DataFrame | str
Titles = Source | Mapping[int, str]

# Maps standard column names to the caller's source column names, where they differ.
ColumnNames = Mapping[str, str]


def standard_columns(table_name: str) -> list[str]:
    """Return the column names of a standard table."""
    return StructType.fromDDL(SCHEMAS[table_name]).names


def find_columns(
    df: DataFrame,
    required_columns: Sequence[str],
    input_name: str,
    column_mapping: ColumnNames | None = None,
) -> ColumnNames:
    """Map each required column to its name in ``df``, ignoring case. Raises ``ValueError`` listing any missing."""
    columns_by_lowercase = {column.lower(): column for column in reversed(df.columns)}
    source_names = {
        name: (column_mapping or {}).get(name, name) for name in required_columns
    }
    missing = [
        source_name
        for source_name in source_names.values()
        if source_name.lower() not in columns_by_lowercase
    ]
    if missing:
        raise ValueError(
            f"The {input_name} input lacks the column(s) {', '.join(missing)}; it has {df.columns}."
        )
    return {
        name: columns_by_lowercase[source_name.lower()]
        for name, source_name in source_names.items()
    }


def select_standard_columns(df: DataFrame, column_mapping: ColumnNames) -> DataFrame:
    """Select the columns resolved by ``find_columns`` and alias them to their standard names."""
    return df.select(
        *(
            col(f"`{source_name.replace('`', '``')}`").alias(name)
            for name, source_name in column_mapping.items()
        )
    )


def require_columns(
    df: DataFrame, required_columns: Sequence[str], input_name: str
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing its missing columns. Matching is case-insensitive, as in Spark."""
    find_columns(df, required_columns, input_name)
    return df


def load_ratings(
    spark: SparkSession,
    source: Source,
    column_mapping: ColumnNames | None = None,
    required_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load ratings from a DataFrame or headerless TSV files, selecting ``required_columns`` (default: all)."""
    return _load_standard_table(
        spark, "ratings", source, delimited.RATINGS, column_mapping, required_columns
    )


def load_weather(
    spark: SparkSession,
    source: Source,
    column_mapping: ColumnNames | None = None,
    required_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load station readings from a DataFrame or headerless CSV files, selecting ``required_columns`` (default: all)."""
    return _load_standard_table(
        spark, "weather", source, delimited.WEATHER, column_mapping, required_columns
    )


def load_purchases(
    spark: SparkSession,
    source: Source,
    column_mapping: ColumnNames | None = None,
    required_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load purchases from a DataFrame or headerless CSV files, selecting ``required_columns`` (default: all)."""
    return _load_standard_table(
        spark,
        "purchases",
        source,
        delimited.PURCHASES,
        column_mapping,
        required_columns,
    )


def ad_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Load ad delivery data from a DataFrame or Parquet files."""
    return _resolve_source("ad delivery", source, spark.read.parquet)


def load_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Load posts from a DataFrame or Parquet files."""
    return _resolve_source("posts", source, spark.read.parquet)


def load_titles(
    spark: SparkSession,
    source: Titles,
    encoding: str = delimited.TITLES.encoding,
    quoted: bool = True,
) -> DataFrame:
    """Load the movie catalogue from a DataFrame, an ID-to-title mapping or pipe-separated files.

    With ``quoted=False``, double quotes in the files are treated as literal text and do not escape pipes.
    """

    def read(path: str) -> DataFrame:
        lines = read_ordered_lines(spark, path, encoding)
        return (
            delimited.parse_delimited(lines, delimited.TITLES, ["line_no"])
            if quoted
            else split_title_lines(lines)
        )

    if isinstance(source, Mapping):
        return spark.createDataFrame(list(source.items()), delimited.TITLES.schema)
    return _resolve_source("titles", source, read)


def load_graph(spark: SparkSession, source: Source) -> DataFrame:
    """Load ``hero_id, neighbours`` adjacency rows from a DataFrame of lines or text files."""
    return parse_adjacency(
        _resolve_source("graph", source, lambda path: read_lines(spark, path))
    )


def hero_names(spark: SparkSession, source: Source) -> DataFrame:
    """Load ``line_no, hero_id, name`` rows from a DataFrame of numbered lines or space-separated files."""
    lines = _resolve_source(
        "hero names", source, lambda path: read_ordered_lines(spark, path)
    )
    return delimited.parse_delimited(lines, delimited.HERO_NAMES, ["line_no"])


def people(
    spark: SparkSession, df: DataFrame | None = None, path: str | None = None
) -> DataFrame:
    """Load people from ``df`` if given, otherwise from CSV files using per-file headers and inferred types.

    Raises ``ValueError`` identifying the input or file if the ``age`` or ``friends`` column is missing.
    """

    def read(csv_path: str) -> DataFrame:
        return FilesWithHeaders(read_numbered_lines(spark, csv_path)).inferred_rows(
            REQUIRED_PEOPLE_COLUMNS
        )

    if df is None and path is None:
        raise ValueError(
            "Give the people either as a table or as the path of CSV files."
        )
    people_df = _resolve_source("people", path if df is None else df, read)
    return require_columns(people_df, REQUIRED_PEOPLE_COLUMNS, "people")


def text(
    spark: SparkSession,
    source: Source | None = None,
    inline: str | None = None,
    column: str = "line",
) -> DataFrame:
    """Load text into ``column`` from the ``inline`` string if given, otherwise from a DataFrame or text files."""
    if inline is not None:
        return lines_from_string(spark, inline).toDF(column)
    if source is None:
        raise ValueError(
            "Give the text as a table, as the path of text files or as an inline string."
        )
    lines = _resolve_source(
        "text", source, lambda path: read_lines(spark, path).toDF(column)
    )
    return require_columns(lines, [column], "text")


def _load_standard_table(
    spark: SparkSession,
    table_name: str,
    source: Source,
    layout: delimited.Layout,
    column_mapping: ColumnNames | None,
    required_columns: Sequence[str] | None,
) -> DataFrame:
    df = _resolve_source(
        table_name, source, lambda path: delimited.read_delimited(spark, path, layout)
    )
    effective_mapping = column_mapping if isinstance(source, DataFrame) else None
    return select_standard_columns(
        df,
        find_columns(
            df,
            required_columns or standard_columns(table_name),
            table_name,
            effective_mapping,
        ),
    )


def _resolve_source(
    input_name: str, source: Source, reader: Callable[[str], DataFrame]
) -> DataFrame:
    return (
        source
        if isinstance(source, DataFrame)
        else read_or_log(input_name, source, reader)
    )
