"""Folder operations on any file system that the Spark session is configured for."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def without_wildcards(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. Intended for listings and small marker files; table I/O goes through Spark."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def child(self, *names: str) -> Folder:
        return Folder(self.spark, "/".join([self.path.rstrip("/"), *names]))

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Join the listing in the JVM, since a Py4J round trip costs far more than transferring a name.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def read_file(self, name: str) -> str | None:
        """Read a small text file, or return None if it doesn't exist."""
        file_system, path = self.child(name)._resolve()
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def set_file(self, name: str, text: str) -> None:
        """Write a small file in place. Not atomic: an interrupted write leaves it empty."""
        file_system, path = self.child(name)._resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(text.encode())

    def add_file(self, name: str, text: str = "") -> None:
        """Create a small file atomically."""
        temp_file = self.pending_child()
        self.set_file(temp_file.name, text)
        self.reveal(temp_file, name)

    def pending_child(self) -> Folder:
        """Return a unique hidden path in this folder. Readers ignore it until `reveal` renames it."""
        return self.child(f".{uuid.uuid4().hex}.pending")

    def reveal(self, source: Folder, name: str) -> None:
        """Rename a fully written `pending_child` to its final name."""
        file_system, path = source._resolve()
        target = self.child(name)._resolve()[1]
        if "/" in name:
            file_system.mkdirs(target.getParent())
        if not file_system.rename(path, target):
            raise OSError(f"could not create {name} in {self.path}")

    def new_child(self, name: str) -> OwnedFolder:
        """Create a subfolder, failing if it already exists."""
        folder = self.child(name).qualified()
        file_system, path = folder._resolve()
        if file_system.exists(path) or not file_system.mkdirs(path):
            raise OSError(f"could not make a new folder at {folder.path}")
        return OwnedFolder(self.spark, folder.path)

    def new_temporary_child(self, name: str) -> OwnedFolder:
        """Create a subfolder with `new_child` and delete it when the application exits."""
        folder = self.new_child(name)
        file_system, path = folder._resolve()
        file_system.deleteOnExit(path)
        return folder

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A folder created by this run with `new_child`. Only these folders can be deleted."""

    def discard(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
