"""Metadata operations on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def join(base_path: str, *segments: str) -> str:
    """Join path segments with slashes, which works for both URIs and local paths."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a checksum of file paths, sizes and modification times, without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return str(
        reader.load([str(path) for path in paths]).agg(F.bit_xor(file_hash)).first()[0]
    )


def validate_overwritable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but previous Spark output, as overwriting would erase it."""
    target = Location(spark, path)
    if target.is_file() or target.count("*") != target.count("{part-*,_*,.*}"):
        raise FileExistsError(
            f"{path} is not the output of an earlier run; choose another path"
        )


def validate_no_path_overlap(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any two of a job's input and output paths resolve to the same URI."""
    uris = [Location(spark, path).uri() for path in paths if path]
    if len(set(uris)) < len(uris):
        raise ValueError(f"Inputs and outputs must all be different paths: {uris}")


def validate_input_complete(spark: SparkSession, path: str) -> None:
    """Raise if the input directory has an in-progress or interrupted write."""
    if Location(spark, path).count("_temporary"):
        raise FileNotFoundError(
            f"{path} is only half written; run the job that makes it again"
        )


class Location:
    """A file or directory on the session's Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the sizes of the data files at or below this location."""
        files = self._fs.listFiles(self._path, True) if self.exists() else None
        while files and files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status.getLen()

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file, so that readers never see a partial write."""
        temp_path = self._child(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when Spark exits."""
        temp_dir = self._child(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def remove(self) -> None:
        """Delete recursively. Use only on a uniquely named directory that the caller created."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(self._path, pattern)) or []

    def _child(self, parent, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(parent, name)
