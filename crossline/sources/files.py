"""File operations not provided by Spark's readers and writers, for any Hadoop file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder at a path or URI, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.location)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._root)

    def create_temporary(self, label: str) -> str:
        """Create a subfolder that is deleted on application exit and return its path."""
        name = f"{label}-{uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        self._system.deleteOnExit(self._entry(name))
        return self.path(name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name. Only these entries can be deleted with :meth:`remove_own`."""
        name = f"{prefix}-{uuid4().hex[:12]}"
        self._own.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Recursively delete an entry whose name was generated by this instance's :meth:`new_name`."""
        self._own.remove(name)
        self._system.delete(self._entry(name), True)

    def publish(self, source_name: str, target_name: str) -> None:
        """Atomically rename an entry, failing if the target already exists."""
        if self.has(target_name):
            raise FileExistsError(self.path(target_name))
        if not self._system.rename(self._entry(source_name), self._entry(target_name)):
            raise OSError(f"could not rename {self.path(source_name)} to {target_name}")

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
