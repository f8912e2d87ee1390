"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class HadoopFileSystem:
    """A wrapper for the Hadoop file system containing ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or an empty list if it's missing."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sorted order, that matches a glob pattern, or None."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path(path))

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, filename: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._path(f"{directory}/_draft-{uuid.uuid4().hex}")
        target_path = self._path(f"{directory}/{filename}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            error_type = (
                FileExistsError if self._system.exists(target_path) else OSError
            )
            raise error_type(f"could not create {directory}/{filename}")

    def temporary_folder(self, parent: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir
