"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters in a path that Spark's readers would treat as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_empty(self) -> bool:
        return not self.exists() or len(self._files.listStatus(self._at(""))) == 0

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        entries = self._files.listStatus(self._at("")) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        entries = (
            self._files.globStatus(
                self._path_type(f"{escape_glob(self.path)}/{pattern}")
            )
            or ()
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        )

    def parent_and_name(self) -> tuple[Folder, str]:
        qualified_path = self._files.makeQualified(self._at(""))
        return (
            Folder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def make(self, subfolder: str) -> None:
        self._files.mkdirs(self._at(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Fails if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if the destination exists."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot move {name} to {self.path}/{new_name}")

    def move_in(self, path: str, name: str) -> None:
        """Move a path on the same file system into this directory. Fails if ``name`` exists."""
        self._files.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._files.rename(
            self._path_type(path), self._at(name)
        ):
            raise FileExistsError(f"cannot move {path} to {self.path}/{name}")

    def remove(self, name: str = "") -> None:
        """Delete an entry recursively. Only use this on paths created by the current run."""
        self._files.delete(self._at(name), True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the Spark application exits. Only use on paths it created."""
        self._files.deleteOnExit(self._at(""))

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")
