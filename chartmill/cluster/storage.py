"""File operations that the DataFrame API lacks, for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for Arrow's file systems, which tasks use to open files."""
    return re.sub("^s3[an]:", "s3:", uri)


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path(uri)
        self._files = self._path.getFileSystem(self._conf)

    @property
    def uri(self) -> str:
        """The fully qualified, escaped URI, using Spark's default scheme and host if omitted."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def partitions(self) -> list[str]:
        """Return the names of the partition directories, such as ``day=3``, directly under this path."""
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if "=" in name)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # Unlike FileSystem.rename, FileContext.rename refuses to overwrite its target on every file system.
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._conf
        )
        no_options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 0
        )
        try:
            file_context.rename(temp_path, self._path, no_options)
        except Py4JJavaError as error:
            self._files.delete(temp_path, False)
            if self.exists():
                raise FileExistsError(self._path.toString()) from error
            raise

    def new_folder(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subdirectory that is deleted at application exit, unless removed earlier."""
        path = self._hadoop.Path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return TemporaryFolder(self._files, path)


class TemporaryFolder:
    """A directory created by :meth:`HadoopPath.new_folder`. These are the only directories this library deletes."""

    def __init__(self, files, path):
        self._files = files
        self._path = path
        self.path: str = files.makeQualified(path).toString()

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
