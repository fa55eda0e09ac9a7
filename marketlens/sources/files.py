"""Utilities for small files stored alongside the data, on any file system configured in Spark."""

import os
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, with paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._root, self._jvm = root, spark._jvm
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def list_names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch the paths as a single string to avoid one JVM round trip per path.
        paths = self._as_sequence(
            self._paths_of(self._system.listStatus(self._path(directory)))
        )
        return sorted(
            path.rpartition("/")[2] for path in paths.mkString("\n").splitlines()
        )

    def parquet_columns(self, path: str) -> list[str]:
        """Return the column names of a Parquet file, or of the first data file in a directory.

        Partition columns below `path` are included. The list is empty if there are no data files.
        """
        status = self._system.getFileStatus(self._path(path))
        if status.isFile():
            parquet = self._jvm.org.apache.parquet.hadoop
            footer = parquet.ParquetFileReader.readFooter(
                self._system.getConf(), status
            )
            return [
                field.getName()
                for field in footer.getFileMetaData().getSchema().getFields()
            ]
        for name in self.list_names(path):
            if name[0] not in "_." and (
                columns := self.parquet_columns(f"{path}/{name}")
            ):
                return columns + ([name.partition("=")[0]] if "=" in name else [])
        return []

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, path: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(path), self._path(target)):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"could not create {self._root}/{target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        try:
            if self._system.getUri().getScheme() == "file":
                # A local rename would overwrite another writer's file; a hard link fails instead.
                os.link(self._local_path(temp_path), self._local_path(path))
            else:
                self.move(temp_path, path)
        finally:
            self._system.delete(self._path(temp_path), False)

    def read_text(self, path: str) -> str:
        """Return the contents of a file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _local_path(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def _path(self, path: str):
        return self._hadoop_path(f"{self._root}/{path}")
