"""Materialize intermediate results to shared storage, so executor loss recomputes one step instead of the whole job."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.filesystem import HadoopFolder, UniqueSubfolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHARED_MOUNT_SETTING = "spark.tallyloom.sharedMount"

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITE_OPTIONS = {
    # Disabling dictionary encoding speeds up writes and makes file size a better estimate for broadcast planning.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_proven_mounts: set[tuple[str, str]] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors must be able to access.

    The path comes from ``spark.checkpoint.dir``. It may be unset only in local mode, which falls back to a temporary
    directory. On a cluster, a local file system path may be either a shared mount or executor-local disk, so it is
    validated once and rejected if files written by the executors cannot be read back. Setting
    ``spark.tallyloom.sharedMount`` skips this check.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    on_cluster = not re.fullmatch(r"local(\[.*\])?", sc.master)
    if not folder:
        if on_cluster:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tallyloom-")
    elif on_cluster and _is_executor_local(spark, folder):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is {folder}, on the local file system, and files that executors wrote there "
            "could not be read back. Name a folder that all executors share."
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, for reuse and to truncate lineage."""
    return _write(rows, scratch_path(rows.sparkSession, "step"))


class ScratchSpace:
    """Context manager that materializes temporary tables, like ``materialize``, and deletes them on exit.

    Results needed after the ``with`` block must be saved with ``materialize`` or ``checkpoint`` inside it.

    Args:
        free_shuffles: also delete a step's shuffle files as soon as its output is written, instead of waiting for
            garbage collection. Jobs that shuffle full text then only need disk space for their largest step.
    """

    def __init__(self, free_shuffles: bool = False):
        self._free_shuffles = free_shuffles
        self._folders: dict[DataFrame, UniqueSubfolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table that lasts until it is released or the context exits."""
        spark = rows.sparkSession
        folder = UniqueSubfolder(spark, _application_folder(spark))
        with _override_conf(
            spark, {_SHUFFLE_CLEANUP_SETTING: "true"} if self._free_shuffles else {}
        ):
            materialized_df = _write(rows, folder.path)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep`` that are no longer needed. Untracked tables are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()

    def retain(self, table: DataFrame) -> DataFrame:
        """Exclude a table returned by ``keep`` from cleanup on exit."""
        self._folders.pop(table, None)
        return table


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, a lower-overhead alternative to ``materialize`` for small results or iteration state.

    A materialized table gives the optimiser its actual size, but a checkpoint inherits its plan's size estimate, and
    joins multiply estimates. A loop that self-joins its state must therefore use ``materialize``; otherwise the
    estimate is squared on every iteration until query planning alone takes minutes.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    keep: Materializer, rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` using ``keep`` and compute named SQL aggregates in the same pass."""
    observation = Observation()
    materialized_df = keep(
        rows.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()),
        )
    )
    return materialized_df, observation.get


def materialize_with_count(
    keep: Materializer, rows: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` using ``keep`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        keep, rows, row_count="count(*)"
    )
    return materialized_df, metrics["row_count"]


def _is_executor_local(spark: SparkSession, folder: str) -> bool:
    mount_key = (spark.sparkContext.applicationId, folder)
    is_shared = (
        mount_key in _proven_mounts
        or spark.conf.get(SHARED_MOUNT_SETTING, "false").lower() == "true"
    )
    if is_shared or not HadoopFolder(spark, folder).uri().startswith("file:"):
        return False
    if _passes_round_trip_check(spark, folder):
        _proven_mounts.add(mount_key)
    return mount_key not in _proven_mounts


def _passes_round_trip_check(spark: SparkSession, folder: str) -> bool:
    """Write one row per core and check that all are read back. Spark silently omits files on executor-local disk."""
    num_tasks = spark.sparkContext.defaultParallelism
    probe_folder = UniqueSubfolder(spark, folder)
    try:
        return (
            _write(
                spark.range(num_tasks, numPartitions=num_tasks), probe_folder.path
            ).count()
            == num_tasks
        )
    finally:
        probe_folder.remove()


def _application_folder(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/{spark.sparkContext.applicationId}"


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
