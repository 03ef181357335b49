"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Location:
    """A path on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths under this folder that match a glob pattern."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)
        matches = (
            self._files.globStatus(
                Location(self._spark, f"{escaped_path}/{pattern}")._path
            )
            or ()
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path).close()

    def sibling(self, suffix: str) -> "Location":
        """Return this path with ``suffix`` appended to its last component."""
        return Location(self._spark, self._text.rstrip("/") + suffix)

    def rename(self, target: "Location") -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    def remove(self) -> None:
        """Delete recursively. Use only on paths named and created by the current run."""
        self._files.delete(self._path, True)


class SupersededFolderCleaner:
    """Deletes or archives a table's superseded folders.

    Folders published by this writer are deleted, so a long-running job does not accumulate them.
    All others are moved to ``<table>.replaced`` for the table's owner to restore or discard.
    """

    def __init__(self, table: Location):
        self._table = table
        self._own: set[str] = set()

    def claim(self, names: Iterable[str]) -> None:
        self._own.update(names)

    def retire(self, name: str) -> None:
        folder = self._table / name
        if name in self._own:
            self._own.remove(name)
            folder.remove()
        elif folder.exists():
            folder.rename(self._table.sibling(".replaced") / name / uuid.uuid4().hex)
