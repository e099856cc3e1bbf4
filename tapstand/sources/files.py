"""Basic file operations for any Hadoop-compatible file system."""

import hashlib
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    """A file's relative path, size in bytes and modification time."""

    name: str
    size: int
    changed_at: int


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system's scheme and host."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def files(self) -> list[File]:
        """Recursively list the files under this directory, sorted by relative path."""
        root, files = self.full_path(), []
        pending_dirs = [self._path]
        while pending_dirs:
            for entry in self._system.listStatus(pending_dirs.pop()):
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
                else:
                    relative_path = entry.getPath().toString()[len(root) + 1 :]
                    files.append(
                        File(relative_path, entry.getLen(), entry.getModificationTime())
                    )
        return sorted(files)

    def signature(self) -> str:
        """Return a fingerprint that changes when files here are added, removed or modified."""
        return f"{self.full_path()}: {hashlib.sha256(repr(self.files()).encode()).hexdigest()}"

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete this path recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this path for recursive deletion when the application exits."""
        self._system.deleteOnExit(self._path)
