"""Versioned outputs with atomic overwrites.

Every write goes to a new version directory, ``<location>/v00000001`` and so on, and is committed once
Spark writes its ``_SUCCESS`` marker. Readers use the latest committed version, so they never see
partial output, and a failed rerun leaves the previous result in place. Nothing is deleted: expiring
old versions of a published table is left to the storage retention policy. ``MergeTable`` versions
are incremental rather than full snapshots, and must be retained.
"""

from __future__ import annotations

from bisect import bisect

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from luresift.sources import files

_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _DIGITS
_SUCCESS_MARKER = "/_SUCCESS"


def list_all_versions(spark: SparkSession, location: str) -> list[str]:
    """List the version directories at ``location``, committed or not, oldest first."""
    return files.matching(spark, f"{location}/{_VERSION_GLOB}")


def list_complete_versions(spark: SparkSession, location: str) -> list[str]:
    """List the committed version directories, oldest first."""
    markers = files.matching(spark, f"{location}/{_VERSION_GLOB}{_SUCCESS_MARKER}")
    return [marker.removesuffix(_SUCCESS_MARKER) for marker in markers]


def current(spark: SparkSession, location: str) -> str | None:
    """Return the latest committed version's path, ``location`` itself if unversioned, or None if neither exists."""
    if list_all_versions(spark, location):
        return max(list_complete_versions(spark, location), default=None)
    return location if files.exists(spark, location) else None


def get_last_publish_time(spark: SparkSession, location: str) -> int | None:
    """Return the latest commit time in epoch milliseconds, or None if no version is committed."""
    version_dirs = list_complete_versions(spark, location)
    return (
        files.get_modification_time(spark, version_dirs[-1] + _SUCCESS_MARKER)
        if version_dirs
        else None
    )


def get_version_dir(location: str, version: int) -> str:
    """Return the directory path for a version number."""
    return f"{location}/v{version:0{_DIGITS}d}"


def is_complete(spark: SparkSession, version_dir: str) -> bool:
    """Return whether the version directory has a ``_SUCCESS`` marker."""
    return files.exists(spark, version_dir + _SUCCESS_MARKER)


def get_last_claimed_version(spark: SparkSession, location: str) -> int:
    """Find the highest claimed version without a directory listing, even if earlier version directories are missing."""

    def is_unclaimed(version: int) -> bool:
        return not any(
            files.exists(spark, path) for path in _get_claim_paths(location, version)
        )

    upper_bound = 1
    while not is_unclaimed(upper_bound):
        upper_bound *= 2
    return bisect(range(1, upper_bound), False, lo=upper_bound // 2, key=is_unclaimed)


def claim(spark: SparkSession, location: str) -> int:
    """Reserve and return the next version number, creating its directory and claim marker so it is never reused."""
    version = get_last_claimed_version(spark, location) + 1
    for path in _get_claim_paths(location, version):
        files.make_dir(spark, path)
    return version


def _get_claim_paths(location: str, version: int) -> list[str]:
    return [get_version_dir(location, version), f"{location}/_claims/{version}"]


def fill(writer: DataFrameWriter, version_dir: str) -> None:
    """Write to a new version directory and commit it with a ``_SUCCESS`` marker."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        version_dir
    )


def get_next_version_dir(spark: SparkSession, location: str) -> str:
    """Return the path of the version after the highest existing one, committed or not."""
    return get_version_dir(
        location,
        1
        + max(
            (int(path[-_DIGITS:]) for path in list_all_versions(spark, location)),
            default=0,
        ),
    )


def mark_complete(spark: SparkSession, version_dir: str) -> None:
    """Commit a version that was not written through ``fill``."""
    files.create_empty_file(spark, version_dir + _SUCCESS_MARKER)


def publish(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as a new version of the Parquet table at ``location`` and read that version back."""
    spark = rows.sparkSession
    version_dir = get_next_version_dir(spark, location)
    fill(rows.write.format("parquet"), version_dir)
    return spark.read.schema(rows.schema).parquet(version_dir)
