"""Tests for reading downloaded CSV files and exporting the corpus. Corrupt files are synthetic."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest

from luresift.errors import MissingInputError
from luresift.runtime import create_local_df
from luresift.sources.corpus_csv import read_corpus, read_csv, write_csv
from luresift.sources.literals import create_labelled_examples
from luresift.sources.tables import FEED_FILES, FEED_SOURCES, LABELLED


def parse_by_character(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if it ends inside a quoted field."""
    records = []
    fields = [""]
    state = "line_start"
    pos = 0
    while pos < len(text):
        token = (
            text[pos : pos + 2]
            if text.startswith('""' if state == "quoted" else "\r\n", pos)
            else text[pos]
        )
        pos += len(token)
        if state == "quoted":
            state = "plain" if token == '"' else "quoted"
            fields[-1] += token[0] if state == "quoted" else ""
        elif token in ("\n", "\r", "\r\n"):
            records += [] if state == "line_start" else [fields]
            fields, state = [""], "line_start"
        elif token == ",":
            fields, state = [*fields, ""], "field_start"
        elif token == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + token, "plain"
    return (
        None
        if state == "quoted"
        else records + ([] if state == "line_start" else [fields])
    )


def create_feed_sources(spark):
    return create_local_df(
        spark, [("feed", 1, "text", "label", "ham", "spam", False)], FEED_SOURCES.schema
    )


def test_random_texts_round_trip(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        *'a,"\\\r\n \t#\x00क😀',
        "\r\n",
        "text",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{ZERO WIDTH SPACE}",
    ]

    def generate_value() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randrange(8))) or None

    rows = [
        (msg_id, generate_value(), rng.choice([0, 1, None]), generate_value())
        for msg_id in range(20_000)
    ]
    rows.append((2**62, "long\n" * 500_000, 1, None))
    write_csv(create_local_df(spark, rows, LABELLED.schema), str(tmp_path))
    assert sorted(read_csv(spark, str(tmp_path), LABELLED.schema).collect()) == rows


def test_export_overwrites_previous_export_and_is_readable_by_other_tools(
    spark, tmp_path
):
    location = str(tmp_path / "new" / "export")
    write_csv(
        create_labelled_examples(spark, {(0, "English"): ["outdated"]}).drop("msg_id"),
        location,
    )
    examples_df = create_labelled_examples(
        spark, {(1, "Hindi"): ['इनाम, "अभी"\r\nलें'], (0, "English"): [" hi ", ""]}
    )
    assert write_csv(examples_df.drop("msg_id"), location) == f"{location}/current"
    files = list(Path(location, "current").glob("*.csv"))
    assert (
        spark.read.csv(
            location, header=True, multiLine=True, escape='"', recursiveFileLookup=True
        ).count()
        == 3
    )

    assert all(
        file.read_bytes().startswith(b"\xef\xbb\xbftext,label,language\n")
        for file in files
    )
    texts = [
        row["text"]
        for file in files
        for row in csv.DictReader(file.open(encoding="utf-8-sig", newline=""))
    ]
    assert sorted(texts) == ["", " hi ", 'इनाम, "अभी"\r\nलें']
    imported_df = read_corpus(spark, location)
    assert imported_df.columns == examples_df.columns
    assert {row.text for row in imported_df.collect()} == {
        None,
        " hi ",
        'इनाम, "अभी"\r\nलें',
    }


def test_single_csv_file_is_partitioned_across_all_cores(spark, tmp_path):
    (tmp_path / "all.csv").write_text(
        "text,label,language\n" + "".join(f"text {i},1,\n" for i in range(1000))
    )
    partitions = read_corpus(spark, str(tmp_path)).rdd.glom().collect()
    assert (
        max(map(len, partitions)) < 1.5 * 1000 / spark.sparkContext.defaultParallelism
    )
    assert sorted(row[:2] for partition in partitions for row in partition) == [
        (i, f"text {i}") for i in range(1000)
    ]


def test_missing_export_error_mentions_corpus_job(spark, tmp_path):
    with pytest.raises(MissingInputError, match="build-corpus"):
        read_csv(spark, str(tmp_path / "absent"))
