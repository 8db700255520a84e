"""Helpers for small metadata files on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory of small files on any Spark-supported file system, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the resolved scheme."""
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file exists in the directory."""
        return self._files.exists(self._new_path(self._path, name))

    def read(self, name: str) -> str:
        """Read the named file as text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists.

        Concurrent writes to the same name are reliably detected only where a rename fails if its target exists, as
        on HDFS. On local disks and object stores the existence check and the rename are separate steps, so both
        writers may succeed: use a single writer there.
        """
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was written by someone else first."
            )


class UniqueSubfolder(HadoopFolder):
    """A subdirectory with a unique random name. It cannot hold unrelated data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/step-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
