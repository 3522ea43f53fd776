"""Hadoop FileSystem helpers that resolve paths the same way as Spark's readers."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ManagedPath:
    """A file or directory created by this run. The library only ever deletes managed paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def remove(self) -> None:
        """Delete the path recursively."""
        file_system, hadoop_path = _get_fs_and_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


class ManagedFolder(ManagedPath):
    """A managed path for a new, uniquely named directory."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def validate_output_paths(spark: SparkSession, *paths: str) -> None:
    """Fail fast if an output path already exists or is listed more than once."""
    if len({path.rstrip("/") for path in paths}) < len(paths):
        raise ValueError(f"outputs must be different folders: {', '.join(paths)}")
    for path in paths:
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(f"output already exists: {path}")


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or None if there is no match."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def write_json(spark: SparkSession, path: str, content: Any) -> ManagedPath:
    """Atomically write a small JSON file. The path must not already exist."""
    validate_output_paths(spark, path)
    file_system, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")
    return ManagedPath(spark, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
