"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkContext


class Folder:
    """A folder on HDFS, an object store or local disk, accessed with Spark's credentials."""

    def __init__(self, sc: SparkContext, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names of entries that match a glob pattern, in sorted order."""
        return [
            entry.getPath().getName()
            for entry in self._file_system.globStatus(self._child(pattern)) or []
        ]

    def holds(self, name: str) -> bool:
        """Return whether an entry exists, without listing the folder."""
        return self._file_system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder. Only that subfolder is deleted when the application exits."""
        name = self._create_new_folder(prefix)
        self._file_system.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder. Only that subfolder is deleted when the context exits."""
        name = self._create_new_folder(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._file_system.delete(self._child(name), True)

    def _create_new_folder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(self._child(name))
        return name
