"""Input table definitions and schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from luresift.errors import MissingInputError
from luresift.runtime import SPLIT_BYTES
from luresift.sources import files, versions


@dataclass(frozen=True)
class Table:
    """A Parquet table definition; ``remedy`` is the error hint shown when the table is missing."""

    name: str
    schema: str
    remedy: str = "Check the location."

    def under(self, data_dir: str) -> str:
        """Return the table's path in a directory that holds one ``<name>.parquet`` per table."""
        return f"{data_dir}/{self.name}.parquet"

    def locate(self, spark: SparkSession, location: str) -> str:
        """Resolve ``location`` to the file or directory that holds the table's current data."""
        current_path = versions.current(spark, location)
        if current_path is None:
            raise MissingInputError(
                f"There is no {self.name} table at {location}. {self.remedy}"
            )
        return current_path

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table from ``location``, which may be a file, a directory or a versioned output."""
        return spark.read.schema(self.schema).parquet(self.locate(spark, location))

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table by name from ``data_dir``."""
        return self.read(spark, self.under(data_dir))

    def stream(
        self, spark: SparkSession, location: str, whole_backlog: bool = False
    ) -> DataFrame:
        """Stream files recursively from ``location``, in micro-batches of one split per core.

        Files that land together have no guaranteed order. Order-dependent jobs set ``whole_backlog``
        to read all pending files in each micro-batch, then order the rows by timestamp.
        """
        source_path = self.locate(spark, location)
        if files.is_file(spark, source_path):
            # The file source accepts a directory or a glob pattern, but not a single file path.
            source_path = f"{source_path[:-1]}[{source_path[-1]}]"
        # By default Spark skips a file that is a week older than the newest one, such as a restored archive.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "365000d")
        if not whole_backlog:
            reader.option(
                "maxBytesPerTrigger",
                spark.sparkContext.defaultParallelism * SPLIT_BYTES,
            )
        return reader.parquet(source_path, recursiveFileLookup=True)


INBOX = Table(
    "inbox_sms",
    "sms_id BIGINT, recipient_id BIGINT, sender STRING, text STRING, sent_at TIMESTAMP, arrived_at TIMESTAMP",
)
LABELLED = Table(
    "labelled_sms",
    "msg_id BIGINT, text STRING, label INT, language STRING",
    "Run the corpus job (luresift build-corpus) first.",
)
FEED_SOURCES = Table(
    "feed_sources",
    "source_name STRING, source_rank INT, text_col STRING, label_col STRING, "
    "legit_word STRING, scam_word STRING, script_filter BOOLEAN",
)
FEED_FILES = Table(
    "feed_files",
    "file_id BIGINT, source_name STRING, file_name STRING, fetched_at TIMESTAMP, file_bytes BINARY",
)
MODEL_TERMS = Table(
    "model_terms",
    "feature_id BIGINT, block STRING, term STRING, idf DOUBLE, coef DOUBLE",
    "Run the training job (luresift train) first.",
)
REGISTRY = Table("sender_registry", "code STRING, brand STRING, sector STRING")
REGISTRY_CHANGES = Table(
    "registry_changes",
    "change_id BIGINT, code STRING, change_kind STRING, brand STRING, sector STRING, changed_at TIMESTAMP",
)
HOST_CHECKS = Table(
    "host_reputation",
    "check_id BIGINT, host STRING, rating STRING, checked_at TIMESTAMP",
)
REVIEWS = Table(
    "sms_reviews",
    "review_id BIGINT, sms_id BIGINT, reviewer_id BIGINT, label INT, reviewed_at TIMESTAMP",
)
