"""Path operations that the DataFrame API does not cover, for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any, Self

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, resolving the scheme and host from Spark's Hadoop configuration."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def require_free(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists and is not overwritten.")

    def is_mounted(self) -> bool:
        """Return True on a local or network-mounted file system, as opposed to HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes, computed recursively for a directory."""
        return self._system.getContentSummary(self._path).getLength()

    def attempt(self) -> Self:
        """Return a unique staging path in this directory. The leading underscore hides it from Spark's readers."""
        return self / f"_attempt-{uuid.uuid4().hex}"

    def move_to(self, target: Self) -> None:
        """Rename this path to ``target``, which must not already exist."""
        target.require_free()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def write_json(self, content: Any) -> None:
        """Write a small JSON file atomically. Fails if the file already exists."""
        self.require_free()
        staging_path = type(self)(
            self.spark, self._path.getParent().toString() or "."
        ).attempt()
        stream = self._system.create(staging_path._path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        staging_path.move_to(self)

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
