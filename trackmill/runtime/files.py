"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the entry names matching a glob pattern, in alphabetical order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def has_file(self, name: str) -> bool:
        """Return whether `name` exists and is a file."""
        return self._fs.isFile(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it when the `with` block exits."""
        name = uuid4().hex
        self._fs.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._child(name), True)

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory, which is not created until the first write."""
        return OwnFolder(self._spark, f"{self.path}/{prefix}-{uuid4().hex[:12]}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnFolder(Folder):
    """A directory that this process created and is therefore allowed to delete."""

    def remove(self, name: str = "") -> None:
        """Delete the subdirectory `name`, or the entire directory if no name is given."""
        self._fs.delete(self._child(name), True)
