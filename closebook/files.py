"""Helpers for small control files and directory listings on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 16
_MADE_IN_THIS_RUN: set[str] = set()


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, using a Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI (with scheme and authority), as Spark's readers and writers resolve it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """List a directory's non-hidden entry names, sorted. Return an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def require_replaceable(self, directory: str, besides: Container[str] = ()) -> None:
        """Raise if the directory contains anything other than Spark output and the names in ``besides``."""
        names = (name for name in self.names(directory) if name not in besides)
        if unexpected := [
            name for name in names if not name.startswith("part-") and "=" not in name
        ]:
            raise FileExistsError(
                f"Not replacing {directory}: it holds {unexpected[0]!r}, which no job wrote"
            )

    def read_json(self, path: str) -> Any:
        """Read a JSON control file, or return None if it doesn't exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Write a JSON control file."""
        with self.create(path) as stream:
            stream.write(json.dumps(value, ensure_ascii=False).encode())

    @contextmanager
    def create(self, path: str) -> Iterator[JavaObject]:
        """Open an output stream to a temporary file that is renamed to ``path`` once the write succeeds."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path)
        try:
            yield stream
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory in a single operation, overwriting any file at the destination."""
        fs, hadoop_path = self._locate(path)
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("fs.FileContext").getFileContext(
            fs.getUri(), self._configuration
        )
        target = fs.makeQualified(self._path(new_path))
        fs.mkdirs(target.getParent())
        context.rename(fs.makeQualified(hadoop_path), target, options)

    def copy_into(self, stream: JavaObject, path: str, skip: int = 0) -> bool:
        """Copy a file into ``stream``, skipping the first ``skip`` bytes. Return False if the file is empty."""
        fs, hadoop_path = self._locate(path)
        if fs.getFileStatus(hadoop_path).getLen() == 0:
            return False
        source = fs.open(hadoop_path)
        try:
            source.seek(skip)
            self._hadoop("io.IOUtils").copyBytes(source, stream, _COPY_BUFFER_BYTES)
        finally:
            source.close()
        return True

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return directory

    def make_folder(self, directory: str) -> bool:
        """Create a directory. Return False if it already exists."""
        fs, hadoop_path = self._locate(directory)
        if fs.exists(hadoop_path):
            return False
        fs.mkdirs(hadoop_path)
        _MADE_IN_THIS_RUN.add(directory)
        return True

    def remove_if_own(self, directory: str) -> None:
        """Delete a directory only if ``make_folder`` created it in this run."""
        if directory in _MADE_IN_THIS_RUN:
            fs, hadoop_path = self._locate(directory)
            fs.delete(hadoop_path, True)
            _MADE_IN_THIS_RUN.remove(directory)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
