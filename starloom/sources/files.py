"""File system operations for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PARQUET_SUFFIX = ".parquet"


class HadoopFileSystem:
    """A thin wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def is_parquet(self, pattern: str) -> bool:
        """Check whether a file, folder or glob is Parquet, based on its extension or its first data file's."""
        if pattern.rstrip("/").endswith(PARQUET_SUFFIX):
            return True
        for status in self._system.globStatus(self._path(pattern)) or ():
            file_iter = self._system.listFiles(status.getPath(), True)
            while file_iter.hasNext():
                name = file_iter.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name.endswith(PARQUET_SUFFIX)
        raise FileNotFoundError(f"No data files at {pattern}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically write ``text`` to ``path``, which must not already exist."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run")

    def move(self, path: str, target: str) -> None:
        """Rename a file or folder to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(path), self._path(target)
        ):
            raise OSError(f"{path} could not be moved to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a folder created by this application."""
        self._system.cancelDeleteOnExit(self._path(path))
        self._system.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        """Mark a scratch folder created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(path))
