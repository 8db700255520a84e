"""Safe division and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType

# Numeric formats accepted in input files.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
FLOAT_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Compute ``scale * numerator / denominator`` as a double column; null unless the denominator is positive."""
    return expr(
        f"CASE WHEN {denominator} > 0 THEN {scale} * double({numerator}) / double({denominator}) END"
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``; null if the value is empty, out of range or malformed.

    Spark's casts alone are too permissive for corrupt files: they accept ``NaN``, ``1f`` and ``0x1p3`` as floats.
    """
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), value)
    if isinstance(data_type, DecimalType):
        return when(text.rlike(DECIMAL_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(FLOAT_PATTERN) & (F.abs(value) < float("inf")), value)
    return when(text != "", value)
