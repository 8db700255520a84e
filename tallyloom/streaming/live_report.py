"""Base classes for streaming reports that write to a stored table with exactly-once semantics."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources.filesystem import HadoopFolder
from tallyloom.sources.stored_table import (
    Batch,
    MergeOnReadTable,
    StoredTable,
    keep_latest,
)
from tallyloom.sources.tables import SCHEMAS


class LiveReport(ABC):
    """A report stored in a table at ``path`` and updated incrementally from a stream.

    The checkpoint is stored under ``path``, and the table records the last committed batch. After a restart, Spark
    replays at most the unfinished batch. Writes are idempotent: the table skips a batch it has already committed.

    Reports never drop late rows, so they cannot expire state with an event-time watermark. Those with an unbounded
    key space therefore keep no aggregation state in Spark; they aggregate each batch and merge it into the table.

    Attributes:
        source: name of the standard table being streamed.
    """

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.table = self._open_table(spark, path)

    def arrivals(self, input_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Stream Parquet files from ``input_dir`` using the source table's schema."""
        reader = self._spark.readStream.schema(SCHEMAS[self.source])
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
            str(input_dir)
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (e.g. "1 minute") or ``availableNow`` if unset."""
        if self.table.version() and not HadoopFolder(self._spark, self.table.path).has(
            "checkpoint"
        ):
            raise RuntimeError(
                f"{self.table.path} has no checkpoint, so it is unknown which rows it has taken in."
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._with_state(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .foreachBatch(self._take_in)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def read(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        return self.table.read()

    @abstractmethod
    def _open_table(self, spark: SparkSession, path: str) -> StoredTable:
        """Open the table that stores the report."""

    def _with_state(self, stream_df: DataFrame) -> DataFrame:
        """Apply any stateful transformations. By default, return the stream unchanged."""
        return stream_df

    @abstractmethod
    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Transform a micro-batch into rows to merge into the stored table."""

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.merge(
            self._changes(batch_df, batch_id), Batch("stream", batch_id)
        ):
            # Spark commits a batch's state only when its rows are consumed, so even a skipped batch must be evaluated.
            batch_df.write.format("noop").mode("append").save()


class LiveAggregate(LiveReport):
    """A streaming aggregate with one row per key (movie, customer or station) that upserts changed rows.

    Attributes:
        schema: DDL schema of the aggregate.
        key: name of the grouping column.
    """

    schema: ClassVar[str]
    key: ClassVar[str]

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")

    def _open_table(self, spark: SparkSession, path: str) -> StoredTable:
        return MergeOnReadTable(
            spark, path, f"{self.schema}, batch bigint", [self.key], keep_latest
        )

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.selectExpr("*", f"{batch_id} AS batch")
