"""Helpers for running vectorised Python in Spark tasks on size-bounded Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyloom.llm.arrays import get_offsets
from tallyloom.plans.lineage import scratch_path
from tallyloom.sources.filesystem import HadoopFolder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_PACKAGE = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    folder = HadoopFolder(spark, scratch_path(spark, "code"))
    folder.publish(f"{_PACKAGE.name}-tasks.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{_PACKAGE.name}-tasks.zip")
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's iterator of Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_values(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to a string, binary or array column.

    Each call receives a slice of about ``max_size`` bytes or elements and returns one result per value.
    """
    ship_package(SparkSession.active())

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in slices_by_size(array, max_size):
                yield func(array[row_slice])

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(column)


def slices_by_size(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``max_size`` bytes or elements each. An oversized value gets its own slice."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``max_bytes`` bytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_size(batch[column], max_bytes)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans two batches. The caller must bound group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
