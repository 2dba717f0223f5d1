"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def absolute_path(self) -> str:
        """The absolute path of the directory, without scheme or host."""
        return (
            self._fs.makeQualified(self._path_class(self.path))
            .toUri()
            .getPath()
            .rstrip("/")
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        dir_path = self._path_class(self.path)
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(dir_path)
        )

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._child(name)).getLen()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class TempFolder(Folder):
    """A new, randomly named directory. Unlike a plain `Folder`, its creator can delete it."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def publish(self, parent: Folder, name: str) -> None:
        """Atomically move the directory to `name` in `parent`, where `remove` won't delete it."""
        target = parent._child(name)
        self._fs.mkdirs(target.getParent())
        if parent.has(name) or not self._fs.rename(self._path_class(self.path), target):
            raise FileExistsError(f"{parent.path}/{name}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._path_class(self.path), True)
