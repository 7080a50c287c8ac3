"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A local path or a URI such as `hdfs://...`, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith("."))

    def absolute(self) -> str:
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def read(self) -> bytes:
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read())

    def remove(self) -> None:
        """Recursively delete this path. The library only calls this on paths it created in the same run."""
        file_system, path = self.resolve()
        file_system.delete(path, True)

    def create_json(self, value: Any) -> None:
        self.create(json.dumps(value, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Atomically create a file, raising `FileExistsError` if it already exists."""
        file_system, path = self._without_checksums()
        temp_file = self._draft(content)
        if file_system.exists(path) or not file_system.rename(
            temp_file.resolve()[1], path
        ):
            temp_file.remove()
            raise FileExistsError(f"{self.path} was written by another job")

    def update(self, content: bytes) -> None:
        """Atomically overwrite this file with `content`."""
        self.update_from(self._draft(content))

    def update_from(self, temp_file: Location) -> None:
        """Atomically replace this file by renaming a fully written file on the same file system."""
        (file_system, path), (_, source) = (
            self._without_checksums(),
            temp_file.resolve(),
        )
        file_system.mkdirs(path.getParent())
        if not file_system.rename(source, path):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(
                file_system.getUri(), file_system.getConf()
            ).rename(source, path, options)

    def _draft(self, content: bytes) -> Location:
        temp_file = (
            Location(self.spark, self.path.rpartition("/")[0])
            / f".draft-{uuid.uuid4().hex}"
        )
        file_system, path = temp_file._without_checksums()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return temp_file

    def _without_checksums(self) -> tuple[Any, Any]:
        """Like `resolve`, but use the raw file system locally, since hidden checksum files can break other tools."""
        file_system, path = self.resolve()
        return (
            file_system.getRawFileSystem()
            if file_system.getUri().getScheme() == "file"
            else file_system
        ), path
