"""List folders and read or write small control files on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the folder doesn't exist."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith("."))

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._path_class(self._root, name))

    def byte_count(self) -> int:
        """Return the total size of all files in bytes, including subfolders."""
        return self._system.getContentSummary(self._root).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_class(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path_class(self._root, f".{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path_class(self._root, name)):
            raise OSError(f"could not create {self.path}/{name}")


class UniqueFolder(Folder):
    """A randomly named folder under ``parent``. Only folders of this type are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._root)
