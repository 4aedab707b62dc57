"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches exactly ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory that may not exist yet. ``path`` is its full URI; names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(hadoop_conf)
        self.path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        paths = (match.getPath().toString() for match in matches or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise ``OSError`` if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._child(name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Only use on scratch directories this process created."""
        self._files.delete(self._path_class(self.path), True)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write ``value`` to a new JSON file. Fail without overwriting if the file exists."""
        self._create(name, json.dumps(value).encode())

    def make_folder(self, name: str) -> str:
        self._files.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def touch(self, name: str) -> None:
        """Create a new empty marker file."""
        self._create(name, b"")

    def _create(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
