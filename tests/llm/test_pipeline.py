"""Per-stage and end-to-end tests for the corpus pipeline. The credential in the test data is fake."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from luresift.runtime import create_local_df
from luresift.sources import versions
from tests.llm.corpora import (
    BOILERPLATE,
    EDGE_CASE_TEXTS,
    SECRET,
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT"
RESULT_NAMES = [
    "kept",
    "rejected_by",
    "n_dropped",
    "n_lines",
    "changes",
    "secrets",
    "fingerprint",
    "ids_crc32",
]


def test_pipeline_applies_all_stages_and_resumes_on_rerun(spark, library, tmp_path):
    rng = random.Random(0)
    text_a, text_b, text_c, text_d = (generate_text(rng, 600) for _ in range(4))
    texts = {
        1: f"{text_a}\n{BOILERPLATE}",
        2: f"{BOILERPLATE}\n{text_b}",
        3: f"{text_c} {SECRET}\n{BOILERPLATE}",
        4: text_a.replace("\n", " "),
        5: text_d,
        6: None,
        7: f"{text_d.upper()}\n{BOILERPLATE}",
    }
    rows = [(doc_id, text, "xx", text and len(text)) for doc_id, text in texts.items()]
    create_local_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = tmp_path / "output"
    pieces = sorted(
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir)).collect()
    )

    expected = {
        1: text_a,
        2: text_b,
        3: f'{text_c} [SECRET]"\n{BOILERPLATE}',
        5: text_d,
    }
    masked = spark.read.parquet(versions.current(spark, f"{output_dir}/secret_scans"))
    assert sorted(masked.collect()) == [
        (doc_id, text, "xx", len(text)) for doc_id, text in expected.items()
    ]
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert token_ids == [
        token_id
        for text in expected.values()
        for token_id in [*library.encode(text).ids, 1]
    ]

    (output_dir / "packing" / "v00000001" / "_SUCCESS").unlink()
    assert (
        sorted(corpus_pipeline.run(spark, str(tmp_path), str(output_dir)).collect())
        == pieces
    )
    assert [
        version_dir.parent.name for version_dir in output_dir.glob("*/v00000002")
    ] == ["packing"]


def test_completed_stage_reruns_when_input_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    rng = random.Random(0)
    for n_documents in (1, 2):
        new_docs = create_local_df(
            spark, [(n_documents, generate_text(rng, 99), "xx", None)], SCHEMA
        )
        new_docs.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
        assert (
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output")).count()
            == n_documents
        )


def test_line_dedup_drops_documents_that_become_too_short(spark):
    rng = random.Random(0)
    rows = [
        (n_words, f"{generate_text(rng, n_words)}\n{BOILERPLATE}", "xx", None)
        for n_words in (0, 1, 19, 20, 40)
    ]
    deduplicated = corpus_pipeline.drop_repeated_lines(
        spark, create_local_df(spark, rows, SCHEMA), ""
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [20, 40]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, name, stage
):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 50_000)]
    rows = [
        *((i, text, None, None) for i, text in enumerate(texts)),
        *[(None, generate_text(rng, 50), "xx", 7)] * 2,
    ]
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMA), *RESULT_NAMES)
    result = stage(spark, docs, "")
    empty_result = stage(spark, docs.limit(0), "")
    assert (empty_result.collect(), empty_result.dtypes) == ([], result.dtypes)
    if name == "packing":
        assert result.filter("start = 0").count() == len(rows)
        return
    assert result.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(result, *RESULT_NAMES)
    output_rows = [row[:4] for row in result.collect()]
    assert set(output_rows) <= set(rows)
    assert len(output_rows) == {
        "quality_rules": 3,
        "simhash_near_dedup": len(rows) - 4,
    }.get(name, len(rows))
