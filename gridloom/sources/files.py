"""File utilities for any storage accessible to the Spark session."""

import json
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def location(self, path: str) -> str:
        """Return the fully qualified URI of a path, resolving mounts. The path need not exist."""
        qualified_path = ancestor = self._system.makeQualified(self._path(path))
        while not self._system.exists(ancestor):
            ancestor = ancestor.getParent()
        suffix = (
            qualified_path.toUri()
            .getRawPath()
            .removeprefix(ancestor.toUri().getRawPath().rstrip("/"))
        )
        return (
            self._system.resolvePath(ancestor).toUri().toASCIIString().rstrip("/")
            + suffix
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def delete(self, path: str) -> None:
        """Delete a directory recursively."""
        self._system.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not complete {path}")
