"""Tests for WARC round trips and file layout compatibility with other readers. Corrupt files are synthetic."""

from __future__ import annotations

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from luresift.errors import JobError
from luresift.llm import warc
from luresift.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")


def site(n_pages: int) -> list[tuple]:
    rng = random.Random(0)
    template = f"<html><nav>{generate_text(rng, 150)}</nav><p>%s</p></html>"
    return [
        (i, f"https://example.com/{i}", template % generate_text(rng, 30))
        for i in range(n_pages)
    ]


def read_archived_rows(spark, archive_dir, *columns: str) -> list[tuple]:
    records = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir)), ["payload"]
    )
    return sort_rows(
        records.withColumn("html", records.payload.cast("string"))
        .select(*columns)
        .collect()
    )


def test_edge_case_and_very_long_pages_round_trip(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "<p>long é</p>" * 500_000,
    ]
    rows = [(i, "http://example.com/", html) for i, html in enumerate(htmls)]
    archive_dir = tmp_path / "with space%20é"
    warc.write_archives(
        with_conflicting_columns(pages(spark, rows), "sha1", "original"),
        str(archive_dir),
    )
    assert read_archived_rows(spark, archive_dir, "page_id", "html") == sort_rows(
        (i, html or "") for i, _, html in rows
    )


def test_urls_are_escaped_to_prevent_header_injection(spark, tmp_path):
    rows = [(1, None, "a"), (2, "http://example.com/a b\r\nWARC-Type: x?é=%41", "b")]
    warc.write_archives(pages(spark, rows), str(tmp_path))
    expected = [
        ("about:blank",),
        ("http://example.com/a%20b%0D%0AWARC-Type:%20x?%C3%A9=%41",),
    ]
    assert read_archived_rows(spark, tmp_path, "url") == expected


def test_duplicates_become_revisit_records_referring_to_max_page_id(
    cluster_like, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    duplicates = [
        (page_id, f"http://example.com/{page_id}", large_html)
        for page_id in [None, *range(200), 199]
    ]
    ineligible_rows = [
        (500, None, small_html),
        (501, None, small_html),
        (None, None, "y" * 1000),
        (None, None, "y" * 1000),
    ]
    warc.write_archives(
        pages(cluster_like, duplicates + ineligible_rows), str(tmp_path)
    )
    expected = [
        *(
            (
                page_id,
                html,
                *(("response", None) if page_id == 199 else ("revisit", 199)),
            )
            for page_id, _, html in duplicates
        ),
        *((page_id, html, "response", None) for page_id, _, html in ineligible_rows),
    ]
    assert read_archived_rows(
        cluster_like, tmp_path, "page_id", "html", "record_type", "refers_to"
    ) == sort_rows(expected)


def test_archive_has_dictionary_frame_and_one_frame_per_record(spark, tmp_path):
    rows = site(400)
    warc.write_archives(
        pages(spark, rows).coalesce(1),
        str(tmp_path),
        captured_at=datetime(2026, 3, 6, tzinfo=UTC),
    )
    records, dict_compressed_bytes = [], 0
    for archive in tmp_path.glob("*.warc.zst"):
        content = archive.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        remaining = content[8 + size :]
        dict_compressed_bytes += len(remaining)
        while remaining:
            frame = zstandard.get_frame_parameters(remaining)
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            assert (frame.dict_id, frame.has_checksum) == (dictionary.dict_id(), True)
            assert frame.content_size == len(records[-1])
            remaining = decompressor.unused_data

    assert len(records) == len(rows)
    assert dict_compressed_bytes < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )
    for record in records:
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        digest = base64.b32encode(
            hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest()
        )
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        fields = {
            b"WARC-Date: 2026-03-06T00:00:00Z",
            b"WARC-Payload-Digest: sha1:" + digest,
        }
        assert {*fields, b"Content-Length: %d" % len(block)} <= set(
            header.split(b"\r\n")
        )


def test_archives_roll_over_and_reader_skips_unlisted_and_rejects_truncated_files(
    spark, tmp_path
):
    rows = site(300)
    settings = warc.ArchiveSettings(dictionary_bytes=4096, archive_bytes=10_000)
    manifest = warc.write_archives(
        pages(spark, rows), str(tmp_path), settings=settings
    ).collect()
    assert len(manifest) > 4
    assert all(
        row.n_bytes == (tmp_path / row.archive).stat().st_size < 11_000
        for row in manifest
    )

    first_archive = tmp_path / manifest[0].archive
    (tmp_path / "of-a-lost-executor.warc.zst").write_bytes(first_archive.read_bytes())
    assert read_archived_rows(spark, tmp_path, "page_id", "url", "html") == sort_rows(
        rows
    )

    first_archive.write_bytes(first_archive.read_bytes()[:-40])
    with pytest.raises(Exception, match="were written|cut off"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_committed_output_is_never_overwritten(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(pages(spark, site(1)), str(tmp_path))


@pytest.mark.parametrize("rows", [[(1, None, None)], site(3)])
def test_dictionary_is_written_for_small_inputs(spark, tmp_path, rows):
    warc.write_archives(pages(spark, rows), str(tmp_path))
    assert {archive.read_bytes()[:4] for archive in tmp_path.glob("*.warc.zst")} == {
        struct.pack("<I", 0x184D2A5D)
    }
    assert read_archived_rows(spark, tmp_path, "page_id") == [row[:1] for row in rows]


def test_storage_uri_translates_hadoop_schemes_and_rejects_unsupported_schemes():
    assert (
        warc.to_storage_uri("s3a://some-bucket/a%20b:c") == "s3://some-bucket/a%20b:c"
    )
    assert (
        warc.to_storage_uri("hdfs://names:8020/archives")
        == "hdfs://names:8020/archives"
    )
    with pytest.raises(JobError, match="cannot lie on ftp"):
        warc.to_storage_uri("ftp://example.com/archives")
