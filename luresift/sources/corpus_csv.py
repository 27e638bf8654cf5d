"""Read and write the labelled corpus as CSV, for exchange with spreadsheets and other tools."""

from __future__ import annotations

import math
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id

from luresift.errors import MissingInputError
from luresift.functions.csv_text import BYTE_ORDER_MARK
from luresift.runtime import materialize, create_local_df
from luresift.sources import files
from luresift.sources.tables import LABELLED

EXCHANGE_SCHEMA = "text STRING, label INT, language STRING"

# Escape quotes by doubling them, use no other escape character, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep them small.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, location: str) -> str:
    """Replace the export at ``location`` and return ``<location>/current``, which contains only the new files.

    Files are staged and moved into place once complete; the previous export is archived under ``_earlier``.
    Every file starts with a byte order mark (BOM) so spreadsheets detect UTF-8. Spark has no
    BOM option, so it is prepended to the first column name.
    """
    spark = df.sparkSession
    first_col = df.columns[0]
    export_id = uuid.uuid4().hex
    current_dir = f"{location}/current"
    staging_dir = f"{location}/_incoming-{export_id}"
    writer = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col).write
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        staging_dir
    )
    if files.exists(spark, current_dir):
        files.move(spark, current_dir, f"{location}/_earlier/{export_id}")
    files.move(spark, staging_dir, current_dir)
    return current_dir


def read_csv(
    spark: SparkSession, location: str, schema: str = EXCHANGE_SCHEMA
) -> DataFrame:
    """Read an export, a CSV directory or a single file, validating headers; empty strings are read as null."""
    csv_path = _resolve_csv_path(spark, location)
    if csv_path is None:
        raise MissingInputError(
            f"There are no CSV files at {location}. {LABELLED.remedy}"
        )
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .csv(csv_path)
    )


def read_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Read a labelled table from Parquet, or from CSV files in the exchange schema.

    CSV records have no ids, so ``msg_id`` is assigned sequentially from 0, by file name and then row position.
    """
    if _resolve_csv_path(spark, location) is None:
        return LABELLED.read(spark, location)
    return _with_record_numbers(read_csv(spark, location))


def _resolve_csv_path(spark: SparkSession, location: str) -> str | None:
    if location.endswith(".csv") and files.is_file(spark, location):
        return location
    csv_dirs = (
        path
        for path in (f"{location}/current", location)
        if files.matching(spark, f"{path}/*.csv")
    )
    return next(csv_dirs, None)


def _with_record_numbers(df: DataFrame) -> DataFrame:
    """Add a sequential ``msg_id``, ordered by file name and then row position.

    Each file is read by a single task, so its generated ids are consecutive and only need a per-file offset.
    The result is repartitioned so that file count and size do not limit text processing parallelism.
    """
    monotonic_id = monotonically_increasing_id().alias("slot")
    indexed_df = materialize(
        df.select("*", col("_metadata.file_name").alias("file"), monotonic_id)
    )
    # One row per file is collected here and broadcast below.
    file_stats = sorted(
        indexed_df.groupBy("file").agg(F.min("slot"), count("*")).collect()
    )
    start_ids = accumulate((row_count for *_, row_count in file_stats), initial=0)
    offsets = [
        (file, start_id - min_id)
        for (file, min_id, _), start_id in zip(file_stats, start_ids, strict=False)
    ]
    joined_df = indexed_df.join(
        broadcast(
            create_local_df(df.sparkSession, offsets, "file STRING, shift BIGINT")
        ),
        "file",
    )
    numbered_df = joined_df.select(
        (col("slot") + col("shift")).alias("msg_id"), *df.columns
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(
        sum(row_count for *_, row_count in file_stats) / (num_cores * _ROWS_PER_FILE)
    )
    return numbered_df.repartition(max(partitions_per_core, 1) * num_cores, "msg_id")
