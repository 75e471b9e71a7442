"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if ``folder`` is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    return sorted(sizes(spark, folder, pattern))


def sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each glob match, keyed by its path relative to ``folder``."""
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    file_system, hadoop_path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
        for status in file_system.globStatus(hadoop_path) or ()
    }


def make_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.rename(_resolve_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
