"""I/O for small marker and manifest files on any file system configured for the session."""

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder of small text files, created on first write if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as Spark resolves it against the default file system."""
        return self._qualified().toUri().toASCIIString()

    @property
    def full_path(self) -> str:
        """The unescaped form of `uri`, matching the paths Spark returns for whole-file reads."""
        return self._qualified().toString()

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._files.isFile(self._hadoop_path(self.path))

    def size(self, name: str) -> int:
        """Return the size of an entry in bytes, including any nested files."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def names(self, pattern: str = "[!.]*") -> list[str]:
        """List entry names matching a glob pattern. Defaults to all non-hidden entries."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def read(self, name: str) -> str | None:
        """Return a file's text, or None if the file does not exist."""
        file_path = self._child(name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write text to a file, overwriting any existing content."""
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        self.write(temp_name, text)
        target = self._child(name)
        if self._files.exists(target) or not self._files.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"another run has already written {self.path}/{name}")

    def _qualified(self) -> JavaObject:
        return self._files.makeQualified(self._hadoop_path(self.path))

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._child(pattern)) or []

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path, name)
