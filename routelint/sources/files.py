"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def finished_writes(self) -> list[str]:
        """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
        markers = (
            self._system.globStatus(self._path_class(self._path, "*/_SUCCESS")) or []
        )
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def has(self, name: str) -> bool:
        return self._system.exists(self._path_class(self._path, name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a subfolder. The destination must not already exist."""
        paths = (self._path_class(self._path, child) for child in (name, new_name))
        if self.has(new_name) or not self._system.rename(*paths):
            raise OSError(f"cannot rename {name} to {new_name} in {self._path}")


class ScratchFolder(Folder):
    """A temporary folder created by this object. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, name: str | None = None):
        self.path = f"{parent}/{name or f'scratch-{uuid.uuid4().hex}'}"
        super().__init__(spark, self.path)
        if self._system.exists(self._path):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
