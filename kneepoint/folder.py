"""Folder operations on any Hadoop-compatible file system available to the session."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def as_pattern(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFolder:
    """Wrapper around the Hadoop FileSystem API. For metadata only, never for table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._new_path(self.path))

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._new_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._system.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        with closing(
            self._system.create(self._child(f"{name}.draft"), False)
        ) as stream:
            stream.write(text.encode())
        self.rename(f"{name}.draft", name)

    def rename(self, temp_name: str, name: str) -> None:
        """Rename a newly written file or folder to its final name, which must not exist yet."""
        if self.has(name) or not self._system.rename(
            self._child(temp_name), self._child(name)
        ):
            raise OSError(f"could not create {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Delete a subfolder recursively. Use only for data the caller wrote in the same run."""
        self._system.delete(self._child(name), True)
