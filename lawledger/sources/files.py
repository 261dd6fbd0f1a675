"""Read and write small control files on any file system in the cluster's Hadoop configuration."""

import os
import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


class StorageFolder:
    """A folder on shared storage. All `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def n_entries(self) -> int:
        """Count the folder's direct children (files and subfolders). The folder must exist."""
        return len(self._fs.listStatus(self._path("")))

    def modified(self, name: str) -> dict[str, float]:
        """Map each entry of a subfolder to its modification time in epoch seconds."""
        entries = self._fs.listStatus(self._path(name)) if self.exists(name) else []
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._path(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        target = self._path(name)
        self._fs.mkdirs(target.getParent())
        with self.temporary("_draft-") as temp_file:
            self.write_text(temp_file.name, text)
            if self.uri.startswith("file:"):
                # Prefer a hard link: on a mounted file system, a rename could overwrite a concurrent writer's file.
                with suppress(OSError):
                    os.link(
                        temp_file.uri.removeprefix("file:"),
                        f"{self.uri}/{name}".removeprefix("file:"),
                    )
                    return True
            return not self._fs.exists(target) and self._fs.rename(
                self._path(temp_file.name), target
            )

    def temporary(self, prefix: str) -> "TemporaryEntry":
        """Return a context manager for a unique temporary file or folder path that is deleted on exit."""
        name = f"{prefix}{uuid.uuid4().hex}"
        return TemporaryEntry(self._fs, self._path(name), name)

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")


class TemporaryEntry:
    """A temporary file or folder created by this run. The library never deletes anything else."""

    def __init__(self, fs, path, name: str):
        self.name = name
        self.uri: str = path.toString()
        self._fs = fs
        self._path = path
        self._is_kept = False

    def keep(self) -> None:
        """Prevent the entry from being deleted when its `with` block exits."""
        self._is_kept = True

    def __enter__(self) -> "TemporaryEntry":
        return self

    def __exit__(self, *_) -> None:
        if not self._is_kept:
            self._fs.delete(self._path, True)
