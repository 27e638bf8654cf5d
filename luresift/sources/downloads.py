"""Read downloaded CSV files stored in directories rather than in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from luresift.runtime import create_local_df
from luresift.sources import files
from luresift.sources.tables import FEED_FILES


def read_feed_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``feed_files`` table at ``location``, or build it from ``<source_name>/*.csv`` files.

    CSV files are assigned ids in source and file name order, which determines their precedence.
    """
    if not files.matching(spark, f"{location}/*/*.csv"):
        return FEED_FILES.read(spark, location)
    downloads_df = spark.read.format("binaryFile").load(
        f"{location}/*", pathGlobFilter="*.csv"
    )
    # Safe to collect: the paths are no larger than the file listing already held on the driver.
    entries = sorted(
        (*path.split("/")[-2:], path)
        for (path,) in downloads_df.select("path").collect()
    )
    schema = "file_id BIGINT, source_name STRING, file_name STRING, path STRING"
    file_ids_df = create_local_df(
        spark, ((file_id, *entry) for file_id, entry in enumerate(entries)), schema
    )
    renamed_df = downloads_df.withColumnsRenamed(
        {"modificationTime": "fetched_at", "content": "file_bytes"}
    )
    return renamed_df.join(broadcast(file_ids_df), "path").select(
        *file_ids_df.columns[:-1], "fetched_at", "file_bytes"
    )
