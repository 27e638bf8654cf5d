"""Preprocess raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All but the last preserve their input columns and
update ``n_chars`` when the text changes. See each operator's docstring for how it handles nulls, duplicate
rows and very long texts. Extra columns pass through unchanged regardless of their names, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse
import hashlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, crc32, size, when, xxhash64

from luresift.functions.common import with_pushdown_barrier
from luresift.llm import bpe, line_dedup, packing, quality, secret_scan, simhash
from luresift.llm.frames import apply_with_passthrough
from luresift.llm.queries import read_table
from luresift.runtime import new_work_dir
from luresift.session import build_session
from luresift.sources import files, versions


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including all null and empty texts."""
    return apply_with_passthrough(
        docs, lambda df: quality.judge(df).filter("kept").select(df.columns)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, then drop documents that became too short."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        has_min_words = col("text").rlike(rf"\A\s*+(?:\S++\s*+){{{quality.MIN_WORDS}}}")
        deduped_df = line_dedup.drop_repeated_lines(df).withColumn(
            "changes", col("n_dropped")
        )
        barrier_df = deduped_df.withColumn("text", with_pushdown_barrier(col("text")))
        return barrier_df.filter((col("changes") == 0) | has_min_words)

    return _apply_text_transform(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every detected secret with a placeholder. No rows are dropped."""

    def mask(df: DataFrame) -> DataFrame:
        return secret_scan.mask_secrets(secret_scan.find_secrets(df)).withColumn(
            "changes", size("secrets")
        )

    return _apply_text_transform(docs, mask)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per chunk with token IDs and their checksum."""
    return packing.pack(docs, bpe.Codec(bpe.default_tokenizer_path())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``, and return the packed pieces.

    Each stage's result is stored as Parquet under ``output``, by default a new place in the shared work
    folder. A run that is given the ``output`` of an earlier one resumes after its last complete stage, as far
    as the input files, the tokenizer and the code with its settings are still the same.
    """
    output = output or new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents", "doc_id")
    fingerprint = _compute_input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        complete_versions = versions.list_complete_versions(spark, stage_path)
        if complete_versions and files.exists(
            spark, f"{complete_versions[-1]}/_from_{fingerprint}"
        ):
            docs = spark.read.parquet(complete_versions[-1])
        else:
            docs = versions.publish(stage(spark, docs, sf_dir), stage_path)
            files.create_empty_file(
                spark, f"{versions.current(spark, stage_path)}/_from_{fingerprint}"
            )
    return docs


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the code, tokenizer and input file metadata (path, size, mtime) without opening the input files."""
    files_df = spark.read.load(
        f"{sf_dir}/documents.parquet", "binaryFile", recursiveFileLookup=True
    )
    metadata_hash = files_df.select(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    code = [
        *(stage for _, stage in STAGES),
        bpe,
        line_dedup,
        packing,
        quality,
        secret_scan,
        simhash,
    ]
    payload = repr([metadata_hash, *map(inspect.getsource, code)]).encode()
    return hashlib.sha256(
        payload + Path(bpe.default_tokenizer_path()).read_bytes()
    ).hexdigest()


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that rewrites ``text`` and counts ``changes``; update ``n_chars`` on changed rows."""

    def transform_and_update_length(df: DataFrame) -> DataFrame:
        columns = [col(name) for name in df.columns]
        if "n_chars" in docs.columns:
            length = F.length("text").cast(docs.schema["n_chars"].dataType)
            columns.append(
                when(col("changes") > 0, length)
                .otherwise(col("others.n_chars"))
                .alias("n_chars")
            )
        return transform(df).select(columns)

    return apply_with_passthrough(docs, transform_and_update_length)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="where to store each stage's result")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
