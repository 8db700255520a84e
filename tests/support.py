"""Helpers for comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that ``df`` contains exactly the expected rows, rounding floats to nine decimal places."""

    def normalize_rows(records: Iterable[tuple]) -> list[tuple]:
        rounded = [tuple(map(_normalize_value, row)) for row in records]
        return rounded if ordered else sorted(rounded, key=repr)

    assert normalize_rows(rows(df)) == normalize_rows(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the columns, types and rows match DuckDB's result for ``sql``, and return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    ordered_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in ordered_fields]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        assert (
            pa.types.is_nested(expected_col.type)
            or actual_col.type == expected_col.type
        ), name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.cast(expected_col.type).equals(expected_col), name
    return actual.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files currently on disk for a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def peak_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the peak disk usage of its shuffle files, in bytes."""

    def poll_peak_bytes() -> int:
        peak_bytes = 0
        while not stop_event.wait(0.05):
            with suppress(FileNotFoundError):
                peak_bytes = max(
                    peak_bytes,
                    sum(
                        file.stat().st_size
                        for file in list_shuffle_files(spark) - existing_files
                    ),
                )
        return peak_bytes

    existing_files = list_shuffle_files(spark)
    stop_event = Event()
    with ThreadPoolExecutor() as pool:
        peak_future = pool.submit(poll_peak_bytes)
        try:
            action()
        finally:
            stop_event.set()
    return peak_future.result()


def count_remaining_shuffles(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count how many of its shuffles still have files on disk when it returns."""
    existing_files = list_shuffle_files(spark)
    action()
    return len(
        {file.name.split("_")[1] for file in list_shuffle_files(spark) - existing_files}
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9) + 0.0
    return value
