"""Reader for CSV files with per-file headers.

Spark's CSV reader applies one file's header to all files, which silently misaligns columns when their order
differs. This module parses each file using its own header, while still splitting large files across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    count,
    count_if,
    every,
    expr,
    length,
    lit,
    min_by,
    nullifzero,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from tallyloom.functions.numbers import FLOAT_PATTERN, INTEGER_PATTERN, parse_as
from tallyloom.functions.text import has_content
from tallyloom.plans.lineage import materialize
from tallyloom.sources.lines import read_numbered_lines
from tallyloom.sources.tables import SCHEMAS, write_table

REQUIRED_PEOPLE_COLUMNS = ("age", "friends")

_NUMBER_TYPES = (IntegerType(), LongType(), DoubleType())
_MAX_REPORTED_FILES = 20

# Matches a comma and the next field: either fully quoted, with "" as an escaped quote, or anything up to a comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'


class FilesWithHeaders:
    """CSV source files, given as ``file_name, line_no, line``. A file's first non-blank line is its header."""

    def __init__(self, lines: DataFrame):
        self._lines = lines.filter(has_content("line")).select(
            "file_name", "line_no", "line"
        )
        self._headers = materialize(
            self._lines.groupBy("file_name").agg(
                F.min("line_no").alias("header_no"),
                _split_fields(min_by("line", "line_no")).alias("header"),
            )
        )

    def rejected(self, required_columns: Sequence[str]) -> DataFrame:
        """Return ``file_name, missing_columns`` for each file whose header is missing a required column."""
        return self._headers.select(
            "file_name", _missing_columns(required_columns).alias("missing_columns")
        ).filter("size(missing_columns) > 0")

    def rows(self, schema: str, required_columns: Sequence[str] = ()) -> DataFrame:
        """Parse data lines into ``file_name`` and the columns of ``schema``, skipping rejected files.

        Columns are resolved by case-insensitive name, using the first match. Missing or invalid values become null.
        """
        target_schema = StructType.fromDDL(schema)
        positions = [
            nullifzero(array_position(_lowercase_header(), name.lower())).cast("int")
            for name in target_schema.names
        ]
        valid_headers = self._headers.filter(
            size(_missing_columns(required_columns)) == 0
        ).select("file_name", "header_no", array(*positions).alias("places"))
        typed_columns = [
            parse_as(
                expr(f"try_element_at(fields, places[{index}])"), field.dataType
            ).alias(field.name)
            for index, field in enumerate(target_schema)
        ]
        return self._data_lines(valid_headers).select("file_name", *typed_columns)

    def inferred_rows(self, required_columns: Sequence[str]) -> DataFrame:
        """Read ``required_columns``, casting each to the narrowest type that fits its values across all files.

        Candidate types are int, bigint, double and string. Raises ``ValueError`` if any file is missing a column.
        """
        if (
            rejected_files := self.rejected(required_columns)
            .orderBy("file_name")
            .take(_MAX_REPORTED_FILES + 1)
        ):
            errors = [
                f"{row.file_name} lacks {', '.join(row.missing_columns)}"
                for row in rejected_files[:_MAX_REPORTED_FILES]
            ]
            raise ValueError(
                f"Columns are missing: {'; '.join(errors + ['and more'] * (len(rejected_files) - len(errors)))}."
            )
        raw_df = materialize(
            self.rows(", ".join(f"{name} string" for name in required_columns)).drop(
                "file_name"
            )
        )

        def check_numeric_casts(name: str) -> Column:
            can_cast = (
                count(name) == count(parse_as(trim(name), data_type))
                for data_type in _NUMBER_TYPES
            )
            return array(*can_cast).alias(name)

        cast_checks = (
            raw_df.agg(*map(check_numeric_casts, required_columns)).first().asDict()
        )
        numeric_types = {
            name: _NUMBER_TYPES[can_cast.index(True)]
            for name, can_cast in cast_checks.items()
            if any(can_cast)
        }
        return raw_df.withColumns(
            {
                name: parse_as(trim(name), data_type)
                for name, data_type in numeric_types.items()
            }
        )

    def inferred_schemas(self) -> DataFrame:
        """Return ``file_name, column_no, column_name, inferred_type, null_count`` for each header field.

        A column is ``integer`` or ``double`` if all its non-empty fields are, and otherwise ``string``. Inference
        scans every line. ``null_count`` counts the lines where the field is empty or missing.
        """
        column_counts = self._headers.selectExpr(
            "file_name", "header_no", "size(header) AS width"
        )
        field = expr("nullif(try_element_at(fields, column_no), '')")
        column_stats = (
            self._data_lines(column_counts)
            .selectExpr(
                "file_name", "fields", "explode(sequence(1, width)) AS column_no"
            )
            .groupBy("file_name", "column_no")
            .agg(
                every(field.rlike(INTEGER_PATTERN)).alias("all_whole"),
                every(field.rlike(FLOAT_PATTERN)).alias("all_numbers"),
                count_if(field.isNull()).alias("null_count"),
            )
        )
        header_columns = self._headers.selectExpr(
            "file_name", "posexplode(header) AS (index, column_name)"
        ).selectExpr("file_name", "index + 1 AS column_no", "column_name")
        return header_columns.join(
            column_stats, ["file_name", "column_no"], "left"
        ).selectExpr(
            "file_name",
            "column_no",
            "column_name",
            "CASE WHEN all_whole THEN 'integer' WHEN all_numbers THEN 'double' ELSE 'string' END AS inferred_type",
            "coalesce(null_count, 0) AS null_count",
        )

    def _data_lines(self, headers: DataFrame) -> DataFrame:
        lines = self._lines.join(headers, "file_name").filter("line_no > header_no")
        return lines.withColumn("fields", _split_fields(col("line")))


@dataclass(frozen=True)
class PeopleLoadResult:
    """The result of loading people files: the typed rows and the rejected files."""

    people: DataFrame
    rejected_files: DataFrame


def load_people(spark: SparkSession, path: str, output_path: str) -> PeopleLoadResult:
    """Load people files with differing headers into ``<output_path>/people``.

    Files missing the ``age`` or ``friends`` column are skipped and listed in ``<output_path>/rejected_files``.
    """
    files = FilesWithHeaders(read_numbered_lines(spark, path))
    return PeopleLoadResult(
        write_table(
            files.rows(SCHEMAS["people"], REQUIRED_PEOPLE_COLUMNS),
            f"{output_path}/people",
        ),
        write_table(
            files.rejected(REQUIRED_PEOPLE_COLUMNS), f"{output_path}/rejected_files"
        ),
    )


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = substr(field, lit(2), length(field) - 2)
        return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1), unquote
    )


def _lowercase_header() -> Column:
    return expr("transform(header, name -> lower(name))")


def _missing_columns(required_columns: Sequence[str]) -> Column:
    required_lowercase = lit([name.lower() for name in required_columns]).cast(
        "array<string>"
    )
    return array_except(required_lowercase, _lowercase_header())
