"""Report queries that run each operator with production parameters on a directory of Parquet tables.

Reports contain digests instead of texts and token ids, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    size,
    transform,
    trim,
)

from luresift.llm import (
    bpe,
    embedding_dedup,
    filter_audit,
    line_dedup,
    lm_scoring,
    packing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    text_measures,
    toxicity,
    warc,
)
from luresift.llm.frames import sanitized_text
from luresift.runtime import MEGABYTE, new_work_dir, repartition_if_small


def read_table(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning by ``key`` if it is too small for the scan to use all cores."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        key,
        bytes_per_core=4 * MEGABYTE,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id").select("doc_id", "text")


def _is_held_out(one_in: int) -> Column:
    """Return a deterministic holdout flag based on the hash of ``doc_id``. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % one_in == 0, lit(True))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped per document and a digest of the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return metadata on each record and its resolved payload."""
    archive_dir = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages", "page_id"), archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_columns)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(records, list(payload_columns)).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate group and its number of near-duplicates with the same label."""
    return embedding_dedup.find_near_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    decoded = bpe.round_trip(
        _read_documents(spark, data_dir), bpe.Codec(bpe.default_tokenizer_path())
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5)
    model = toxicity.fit(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "margin"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    return lm_scoring.score_documents(
        _read_documents(spark, data_dir), _is_held_out(10)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    report = [
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    ]
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * n_words
    base_failed = ((n_words < quality.MIN_WORDS) | is_repetitive).alias("base_failed")
    evaluated = quality.judge(_read_documents(spark, data_dir), report=report)
    return evaluated.select(
        "doc_id", *(measure.__name__ for measure in report), base_failed, "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a digest of the base-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), simhash.BITS // 4, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences and a checksum of its token ids."""
    segments = packing.pack(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        bpe.Codec(bpe.default_tokenizer_path()),
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by passage deduplication and a digest of the remaining words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    normalized_text = trim(regexp_replace(sanitized_text(), r"\s{2,}|[\x09-\x0D]", " "))
    cleaned = substring_dedup.drop_repeated_passages(docs, window=35)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-source removal counts at every step of all 120 permutations of five common filters."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.audit_filters(
        read_table(spark, data_dir, "documents", "doc_id"), labels
    )
