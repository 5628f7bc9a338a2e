"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system of ``root``. It can only delete directories that it created."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create an empty, uniquely named directory and return its path."""
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        self._made.add(directory)
        return directory

    def make_folder(self, directory: str) -> None:
        if not self._system.mkdirs(self._path(directory)):
            raise OSError(f"cannot create {directory}")

    def rename(self, source: str, target: str) -> None:
        """Rename a directory, failing if ``target`` already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"cannot rename {source} to {target}; is a second writer running?"
            )
        if self.made(source) or self.made(source.rpartition("/")[0]):
            self._made.discard(source)
            self._made.add(target)

    def made(self, directory: str) -> bool:
        """Return whether this client created the directory through :meth:`new_folder`."""
        return directory in self._made

    def remove(self, directory: str, *, at_exit: bool = False) -> None:
        """Delete a directory created by this client, either immediately or on application exit."""
        if not self.made(directory):
            raise PermissionError(f"{directory} was not made by this run")
        self._made.remove(directory)
        if at_exit:
            self._system.deleteOnExit(self._path(directory))
        else:
            self._system.delete(self._path(directory), True)
