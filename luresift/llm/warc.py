"""Read and write web pages as dictionary-compressed WARC archives.

Tasks stream archives through ``pyarrow.fs``, so a folder can be on any filesystem that both PyArrow
and Spark can access. Each task attempt writes its own files, and only files listed in the folder's
``manifest``, which Spark commits, are read. Executor loss can therefore leave orphaned files, but
never drops or duplicates a record.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from luresift.errors import JobError
from luresift.llm import warc_format
from luresift.llm.arrays import rebatch_by_bytes
from luresift.llm.frames import bounded_sample
from luresift.operators.joins import salted_join
from luresift.runtime import MEGABYTE, materialize, new_work_dir
from luresift.sources import files
from luresift.sources.versions import publish

RESPONSE = "response"
REVISIT = "revisit"

# Maps Hadoop URI schemes to their PyArrow equivalents.
_URI_SCHEME_MAP = {"s3a": "s3", "s3n": "s3"} | {
    scheme: scheme for scheme in ("s3", "gs", "abfs", "abfss", "hdfs", "viewfs", "file")
}

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "about:blank"
_MANIFEST_SCHEMA = "archive STRING, n_records BIGINT, n_bytes BIGINT"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "response_id": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive rollover and compression settings. They do not affect record contents.

    The dictionary is trained on at most ``sample_records`` records, with each payload truncated to
    ``sample_payload_bytes``. The writer rolls over to a new archive on reaching ``archive_bytes``.
    """

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_records: int = 2_000
    sample_payload_bytes: int = 16_384
    archive_bytes: int = 256 * MEGABYTE


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new ``folder`` and return its manifest.

    Pages with identical html of at least ``min_revisit_bytes`` are deduplicated: the largest id is stored
    as a response and the rest as revisits of it. Rows tied on that id are all responses, duplicate rows
    share a record id, and null ids rank lowest. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and characters not allowed in a URI are percent-encoded. Pages are never truncated,
    other columns are ignored, and empty input produces no archives. A dictionary is trained even for a
    single page. ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), unhex(F.sha1(payload)).alias("sha1")
    )
    folder_uri = to_storage_uri(files.as_uri(spark, folder))
    writer = _ArchiveWriter(
        folder_uri, date, _train_dictionary(captures, date, settings), settings
    )
    manifest = _with_originals(captures, min_revisit_bytes).mapInArrow(
        writer.write, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def to_storage_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Tasks read credentials from their environment, not from Hadoop."""
    scheme, colon, rest = hadoop_uri.partition(":")
    if scheme not in _URI_SCHEME_MAP:
        raise JobError(
            f"Archives cannot lie on {scheme}. Use one of: {', '.join(_URI_SCHEME_MAP)}."
        )
    return _URI_SCHEME_MAP[scheme] + colon + rest


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(archive, n_records, n_bytes)`` for each archive in ``folder``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(record_id, record_type, page_id, url, response_id, payload)`` for each record in ``folder``.

    A revisit has a null payload and its response's record id as ``response_id``. A corrupt or
    truncated archive fails the job.
    """
    folder_uri = to_storage_uri(files.as_uri(spark, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_archive(
                f"{folder_uri}/{entry['archive']}", entry["n_records"]
            )

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "archive"
    )
    return partitioned_manifest.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's ``columns``, e.g. the payload, from its response and add that page's id as ``refers_to``."""
    # Write the records out for accurate size statistics. With manifest-based estimates, Spark would broadcast all responses.
    records = publish(records, new_work_dir(records.sparkSession, "records"))
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    targets = responses.select(
        col("record_id").alias("response_id"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    resolved = salted_join(
        revisits.drop(*columns),
        targets.dropDuplicates(["response_id"]),
        ["response_id"],
        "left",
        ["record_id"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column that identifies the response each revisit refers to, and is null for responses."""
    # The WARC digest is SHA-1, which is vulnerable to crafted collisions, so deduplicate on SHA-256.
    hashed = captures.withColumn("content", unhex(sha2("payload", 256)))
    content_index = materialize(
        hashed.select("content", "page_id", "url", length("payload").alias("n_bytes"))
    )
    originals = (
        content_index.where(col("n_bytes") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_copies"),
        )
        .where(col("n_copies") > 1)
    )
    joined = salted_join(
        hashed, originals, ["content"], "left", ["page_id", "url"], keys=content_index
    )
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    return joined.select(*captures.columns, original.alias("original"))


def _train_dictionary(
    captures: DataFrame, date: str, settings: ArchiveSettings
) -> bytes:
    truncated = captures.withColumn(
        "payload", substring("payload", 1, settings.sample_payload_bytes)
    )
    sample = bounded_sample(
        truncated, settings.sample_records, "page_id", "url"
    ).collect()
    records = [_format_capture(date, **capture.asDict()) for capture in sample]
    return warc_format.train_dictionary(
        records, settings.dictionary_bytes, settings.level
    )


def _target_uri(url: str | None) -> str:
    return quote(url or _NO_URL, safe=string.punctuation)


def _record_id(sha1: bytes, date: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {sha1.hex()}').urn}>"


def _format_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    original: dict | None = None,
) -> bytes:
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(sha1, date, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.format_header("HTTP/1.1 200 OK", http_fields)
    if not original:
        return warc_format.format_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(sha1, date, **original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(fields, http_header)


@dataclass(frozen=True)
class _ArchiveWriter:
    folder_uri: str
    date: str
    dictionary: bytes
    settings: ArchiveSettings

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's captures and yield one manifest row per archive."""
        compressor = warc_format.create_record_compressor(
            self.dictionary, self.settings.level
        )
        captures = chain.from_iterable(
            batch.to_pylist()
            for batch in rebatch_by_bytes(batches, "payload", MEGABYTE)
        )
        frames = (
            compressor.compress(_format_capture(self.date, **capture))
            for capture in captures
        )
        for first_frame in frames:
            yield self._fill_archive(chain([first_frame], frames))

    def _fill_archive(self, frames: Iterator[bytes]) -> pa.RecordBatch:
        fs, folder = FileSystem.from_uri(self.folder_uri)
        fs.create_dir(folder)
        filename = f"{uuid.uuid4().hex}.warc.zst"
        n_records = 0
        with fs.open_output_stream(
            f"{folder}/{filename}", compression=None, buffer_size=MEGABYTE
        ) as archive:
            n_bytes = archive.write(warc_format.build_dictionary_frame(self.dictionary))
            for frame in frames:
                n_bytes += archive.write(frame)
                n_records += 1
                if n_bytes >= self.settings.archive_bytes:
                    break
        return pa.record_batch(
            {"archive": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _read_archive(uri: str, n_expected: int) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(uri)
    rows, n_bytes, n_records = [], 0, 0
    with fs.open_input_file(path) as archive:
        for fields, block in warc_format.read_records(archive):
            rows.append(_record_to_row(fields, block))
            n_bytes += len(block)
            n_records += 1
            if n_bytes >= 4 * MEGABYTE:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
    if n_records != n_expected:
        raise ValueError(
            f"{uri} holds {n_records} records, but {n_expected} were written."
        )
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "response_id": fields.get("warc-refers-to"),
        "payload": (
            block.partition(b"\r\n\r\n")[2] if fields["warc-type"] == RESPONSE else None
        ),
    }
