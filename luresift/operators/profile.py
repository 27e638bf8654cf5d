"""Profile a labelled dataset with counts by class and language and a deterministic sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, row_number

from luresift.functions.common import lookup_by_key
from luresift.functions.verdict import CLASS_NAMES
from luresift.operators.splits import filter_valid_labels, lot


def build_language_class_crosstab(labelled: DataFrame) -> DataFrame:
    """Count scam and legitimate messages per language, ranking languages by total count."""
    counts = (
        labelled.dropna(subset="language")
        .groupBy("language")
        .agg(
            count("*").alias("n_total"),
            count_if(col("label") == 1).alias("n_scam"),
            count_if(col("label") == 0).alias("n_legitimate"),
        )
    )
    # The unpartitioned window is safe because there is only one row per language.
    return counts.withColumn(
        "size_rank", row_number().over(Window.orderBy(desc("n_total"), "language"))
    )


def build_class_language_cube(labelled: DataFrame) -> DataFrame:
    """Count rows overall, by class, by language and by both in one pass. Null marks a rolled-up dimension."""
    dimensions = filter_valid_labels(labelled).select(
        lookup_by_key(col("label"), CLASS_NAMES).alias("class_name"),
        coalesce("language", lit("unknown")).alias("language"),
    )
    counts = dimensions.groupBy("class_name", "language").count()
    return counts.cube("class_name", "language").agg(F.sum("count").alias("n_messages"))


def sample_rows(labelled: DataFrame, size: int = 12, seed: int = 7) -> DataFrame:
    """Return a uniform sample, numbered from 0, that depends only on the message ids and the seed."""
    sort_key = lot(col("msg_id"), seed)
    return (
        labelled.orderBy(sort_key)
        .limit(size)
        .withColumn("sample_no", row_number().over(Window.orderBy(sort_key)) - 1)
        .select(
            "msg_id", "sample_no", "language", col("label").alias("is_scam"), "text"
        )
    )
