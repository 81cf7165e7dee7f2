"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists, or a glob pattern has any matches."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) or bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def folder_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of a directory, or of a file's parent, with a trailing slash."""
    file_system, path = _resolve_hadoop_path(spark, location)
    path = file_system.makeQualified(path)
    while path.getParent() and not file_system.isDirectory(path):
        path = path.getParent()
    return join(path.toUri().getPath(), "")


def require_paths_exist(spark: SparkSession, inputs: Mapping[str, str]) -> None:
    """Raise ``FileNotFoundError`` listing the name and path of any missing inputs."""
    missing = [
        f"{name} ({path})" for name, path in inputs.items() if not exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def list_files(spark: SparkSession, location: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the absolute path and size of each file at a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, location)
    is_literal_path = file_system.exists(path)
    pending = list(
        file_system.listStatus(path)
        if is_literal_path
        else file_system.globStatus(path)
    )
    while pending:
        entry = pending.pop()
        if entry.isDirectory():
            pending += file_system.listStatus(entry.getPath())
        else:
            yield entry.getPath().toUri().getPath(), entry.getLen()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into driver memory."""
    require_paths_exist(spark, {"document": location})
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str):
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, location))


def write_json(
    spark: SparkSession, location: str, content, indent: int | None = 2
) -> None:
    """Write a JSON file, creating parent directories. Numbers and strings round-trip exactly."""
    encoded = json.dumps(content, indent=indent).encode()
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(encoded)
    finally:
        stream.close()


def compute_fingerprint(content) -> str:
    """Return a truncated SHA-256 hash of JSON-serializable content."""
    return hashlib.sha256(json.dumps(content).encode()).hexdigest()[:16]


def write_json_atomic(spark: SparkSession, location: str, content) -> None:
    """Write a JSON file atomically by renaming a temporary file. Fails if the target exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_location, content)
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_location)[1], path
    ):
        raise FileExistsError(f"Another writer has already published {location}")


class ManagedFolder:
    """A directory with a unique random name. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.name = uuid.uuid4().hex
        self.location = join(parent_dir, self.name)
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._file_system.delete(self._path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
