"""Versioned Parquet tables with exactly-once batch merges.

Overwriting Parquet in place is not safe: a job that fails midway leaves a mix of old and new files, and a retry
double-counts rows. Instead, each merge writes to a new directory and then commits a small manifest that lists the
table's current directories and applied batches::

    <path>/data/<id>/...             data written by one merge
    <path>/versions/<number>.json    manifest after that many merges

Readers always see a consistent snapshot from before or after a merge. A single writer is assumed. This module never
deletes files; anything under ``data`` that is not in ``current_folders`` may be expired once no reader uses it.
"""

import json
import math
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyloom.plans.lineage import (
    checkpoint,
    materialize_with_count,
    materialize_with_metrics,
)
from tallyloom.sources.filesystem import HadoopFolder
from tallyloom.sources.tables import write_table

ROWS_PER_FILE = 4_000_000

# Takes rows from several merges and the table's key columns, and returns one row per key.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows by summing all non-key columns per key."""
    return rows.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in rows.columns if name not in keys)
    )


def keep_latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``batch``. The table must have a ``batch`` column."""
    latest_values = (
        expr(f"max_by({name}, batch) AS {name}")
        for name in rows.columns
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*latest_values)


class Batch(NamedTuple):
    """The idempotency key of a merge: a named load, or a stream name with an increasing batch number."""

    name: str
    number: int = 0


@dataclass
class _Version:
    number: int = 0
    folders: dict[str, str | int] = field(default_factory=dict)
    journals: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch) -> bool:
        return self.batches.get(batch.name, -1) >= batch.number


class StoredTable(ABC):
    """A table with one row per key, updated by incremental merges.

    Args:
        schema: the table schema, as a DDL string.
        keys: the columns that uniquely identify a row.
        merge_fn: combines rows from different merges. Must be associative, as it may be applied in stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: MergeFunction,
    ):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._keys = keys
        self._fold = merge_fn
        self._versions = HadoopFolder(spark, f"{self.path}/versions")

    @abstractmethod
    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later merges do not affect the returned DataFrame."""

    def merge(
        self,
        changes: DataFrame,
        batch: Batch | None = None,
        journals: Mapping[str, DataFrame] | None = None,
    ) -> bool:
        """Merge ``changes`` into the table. Returns False without writing if ``batch`` was already applied.

        Args:
            changes: rows in the table's schema, at most one per key.
            batch: idempotency key that makes the merge safe to retry.
            journals: rows to add to append-only side tables, committed atomically with the changes.
        """
        manifest = self._state()
        if batch is not None and manifest.includes(batch):
            return False
        folder = f"data/{uuid.uuid4().hex}"
        cast_exprs = [
            f"{column.name}::{column.dataType.simpleString()} AS {column.name}"
            for column in self._schema
        ]
        manifest.folders = self._write(
            changes.selectExpr(*cast_exprs), manifest.folders, folder
        )
        for name, entries in (journals or {}).items():
            entries.write.parquet(f"{self.path}/{folder}/{name}")
            manifest.journals.setdefault(name, []).append(f"{folder}/{name}")
        if batch is not None:
            manifest.batches[batch.name] = batch.number
        manifest.number += 1
        self._versions.publish(f"{manifest.number}.json", json.dumps(asdict(manifest)))
        return True

    def journal(self, name: str, schema: str) -> DataFrame:
        """Read all rows appended to the named journal."""
        return self._scan(self._state().journals.get(name, ()), schema)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been merged into the table."""
        return self._state().includes(batch)

    def version(self) -> int:
        """Return the latest version (the merge count). Versions are contiguous, so no directory listing is needed."""
        upper_bound = 1
        while self._versions.has(f"{upper_bound}.json"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._versions.has(f"{number}.json"),
        )

    def current_folders(self) -> list[str]:
        """Return the directories referenced by the latest version."""
        manifest = self._state()
        return [
            f"{self.path}/{folder}"
            for folders in [manifest.folders, *manifest.journals.values()]
            for folder in folders
        ]

    @abstractmethod
    def _write(self, changes: DataFrame, folders: dict, new_folder: str) -> dict:
        """Write under ``new_folder`` and return the table's updated mapping of directories to their metadata."""

    def _state(self, version: int | None = None) -> _Version:
        number = self.version() if version is None else version
        return (
            _Version(**json.loads(self._versions.read(f"{number}.json")))
            if number
            else _Version()
        )

    def _scan(self, folders: Iterable[str], schema: str | None = None) -> DataFrame:
        return self._spark.read.schema(schema or self._schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


class TimePartitionedTable(StoredTable):
    """A table partitioned by day or month. A merge rewrites only the affected partitions.

    Args:
        period: SQL partition expression over the keys, returning a date or an integer. Must never change for a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        period: str,
    ):
        super().__init__(spark, path, schema, keys, merge_fn)
        self._period = f"coalesce(string({period}), 'none')"

    def read(self, version: int | None = None) -> DataFrame:
        return self._scan(self._state(version).folders)

    def _write(
        self, changes: DataFrame, folders: dict[str, str], new_folder: str
    ) -> dict[str, str]:
        rows, metrics = materialize_with_metrics(
            checkpoint, changes, periods=f"collect_set({self._period})", size="count(*)"
        )
        affected_periods = set(metrics["periods"])
        row_count = metrics["size"]
        unchanged_folders = {
            folder: period
            for folder, period in folders.items()
            if period not in affected_periods
        }
        if stale_folders := folders.keys() - unchanged_folders.keys():
            rows, row_count = materialize_with_count(
                checkpoint,
                self._fold(self._scan(stale_folders).unionByName(rows), self._keys),
            )
        num_partitions = max(
            math.ceil(row_count / ROWS_PER_FILE),
            min(len(affected_periods), self._spark.sparkContext.defaultParallelism),
            1,
        )
        (
            rows.withColumn("period", expr(self._period))
            # Unlike hash partitioning by period, range partitioning spreads a skewed period across tasks.
            .repartitionByRange(num_partitions, "period", *self._keys)
            .write.partitionBy("period")
            .parquet(f"{self.path}/{new_folder}/rows")
        )
        return unchanged_folders | {
            f"{new_folder}/rows/period={period}": period
            for period in sorted(affected_periods)
        }


class MergeOnReadTable(StoredTable):
    """A merge-on-read table for scattered updates, where no partitioning scheme would avoid a full rewrite.

    Changes are written as a delta layer and compacted into the previous layer once they reach half its size.
    This keeps small batches cheap regardless of table size, and a read merges only a logarithmic number of layers.
    """

    def read(self, version: int | None = None) -> DataFrame:
        return self._folded(list(self._state(version).folders))

    def _write(
        self, changes: DataFrame, folders: dict[str, int], new_folder: str
    ) -> dict[str, int]:
        base_layers = dict(folders)
        top_layers = self._write_layer(changes, f"{new_folder}/changes")
        while base_layers and next(reversed(base_layers.values())) <= 2 * sum(
            top_layers.values()
        ):
            top_layers.update([base_layers.popitem()])
        if len(top_layers) > 1:
            top_layers = self._write_layer(
                self._folded(list(top_layers)), f"{new_folder}/rows"
            )
        return base_layers | top_layers

    def _write_layer(self, rows: DataFrame, folder: str) -> dict[str, int]:
        _, row_count = materialize_with_count(
            lambda observed_df: write_table(observed_df, f"{self.path}/{folder}"), rows
        )
        return {folder: row_count}

    def _folded(self, layers: list[str]) -> DataFrame:
        return (
            self._fold(self._scan(layers), self._keys)
            if len(layers) > 1
            else self._scan(layers)
        )
