"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return the modification time of ``location`` in milliseconds since the Unix epoch."""
    fs, path = _resolve(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, creating the target's parent directory if needed."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def as_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so non-Hadoop libraries resolve the same path."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def make_dir(spark: SparkSession, location: str) -> None:
    """Create the directory ``location`` if it does not exist."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file at ``location`` if it does not exist."""
    fs, path = _resolve(spark, location)
    fs.createNewFile(path)


def size(spark: SparkSession, locations: list[str]) -> int:
    """Return the total size of ``locations`` in bytes, including subdirectories."""
    resolved = (_resolve(spark, location) for location in locations)
    return sum(fs.getContentSummary(path).getLength() for fs, path in resolved)
