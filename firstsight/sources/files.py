"""Path utilities for the file system that the Spark session is configured to use."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._spark = spark
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require(self, description: str) -> Location:
        """Return this location if it exists, or raise ``FileNotFoundError`` with ``description``."""
        if not self.exists():
            raise FileNotFoundError(f"No {description} at {self}")
        return self

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, target: Location) -> bool:
        """Atomically rename to ``target``. Return False if it already exists."""
        hadoop = self._jvm.org.apache.hadoop.fs
        file_context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        no_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 0
        )
        try:
            file_context.rename(self._path, target._path, no_options)
        except Py4JJavaError:
            if target.exists():
                return False
            raise
        return True


class TemporaryFolder(Location):
    """A new folder with a random name. It is the only kind of location that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
