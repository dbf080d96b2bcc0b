"""Basic file operations for any Hadoop-compatible file system. None of them delete files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the last file, in name order, matching the glob ``pattern``, or None if none match."""
        sorted_matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        if not sorted_matches:
            return None
        stream = self._files.open(sorted_matches[-1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
