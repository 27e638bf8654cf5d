"""Tests for report schemas and values on sample, edge-case and empty tables, using SQL or Python references."""

from __future__ import annotations

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from luresift.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support import assert_same_rows, run_sql, get_selected_cases

COLUMNS = {
    "deduplicated_lines": "doc_id int64, n_lines int64, n_dropped int64, kept_sha256 string",
    "archived_pages": "page_id int64, payload_bytes int64, payload_digest string, record_type string, refers_to int64",
    "embedding_duplicates": "vec_id int64, n_links int64, component_id int64, kept bool",
    "token_round_trip": "doc_id int64, n_tokens int64, ids_sha256 string, decoded_sha256 string",
    "toxicity_scores": "doc_id int64, held_out bool, score double, predicted int32, margin double",
    "language_model_scores": (
        "doc_id int64, held_out bool, n_tokens int64, n_known int64, train_tokens int64, base_score double, "
        "score double"
    ),
    "quality_verdicts": (
        "doc_id int64, n_words int64, word_chars int64, n_symbols int64, n_dup_lines int64, n_repeat_words int64, "
        "base_failed bool, kept bool"
    ),
    "secret_spans": "doc_id int64, n_assign int64, n_access int64, n_hex int64, base_sha256 string, spans string",
    "simhash_groups": "doc_id int64, fingerprint string, component_id int64",
    "packed_pieces": (
        "doc_id int64, start int64, length int64, ids_crc32 int64, doc_tokens int64, sequence_id int64, "
        "offset int64, tier int64, step_id int64"
    ),
    "deduplicated_passages": "doc_id int64, n_words int64, n_removed int64, kept_sha256 string",
}
INPUTS = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}

pytestmark = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_corpus", "empty_corpus"]
)


@pytest.fixture(scope="module")
def reports(request, spark):
    def run_query(name: str, data_dir: str):
        return getattr(queries, name)(spark, data_dir).toArrow()

    cases = dict.fromkeys(
        (case["name"], case["tables"]) for case in get_selected_cases(request, "name")
    )
    with ThreadPoolExecutor(5) as pool:
        return {
            case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }


@pytest.fixture
def report(reports, name, tables):
    return reports[name, tables].result()


@pytest.fixture
def data_dir(request, tables) -> str:
    return request.getfixturevalue(tables)


@pytest.fixture
def rows_with_texts(report, data_dir) -> list[tuple[dict, str]]:
    text_by_id = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    return [(row, text_by_id[row["doc_id"]]) for row in report.to_pylist()]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("name", COLUMNS)
def test_report_has_expected_schema_and_covers_all_input_rows(report, name, data_dir):
    assert (
        ", ".join(f"{field.name} {field.type}" for field in report.schema)
        == COLUMNS[name]
    )
    id_col = report.column_names[0]
    reported_ids = [row[id_col] for row in report.to_pylist() if not row.get("start")]
    assert sorted(reported_ids) == sorted(
        pq.read_table(f"{data_dir}/{INPUTS[id_col]}.parquet")[id_col].to_pylist()
    )


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if hasattr(queries_sql, name.upper())]
)
def test_report_matches_reference_sql(report, name, data_dir):
    assert_same_rows(report, run_sql(getattr(queries_sql, name.upper()), data_dir))


@pytest.mark.parametrize("name", ["token_round_trip"])
def test_token_digests(rows_with_texts, library):
    for row, text in rows_with_texts:
        token_ids = np.array(library.encode(text).ids, "<u4")
        assert list(row.values())[1:] == [
            len(token_ids),
            sha256(token_ids.tobytes()),
            sha256(text.encode()),
        ]


@pytest.mark.parametrize("name", ["secret_spans"])
def test_secret_counts_and_digests(rows_with_texts):
    for row, text in rows_with_texts:
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, _, end, kind in brute_force.find_base_secrets(text)
        )
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert list(row.values())[1:] == [*counts, sha256(spans.encode()), spans]


@pytest.mark.parametrize("name", ["simhash_groups"])
def test_fingerprints_are_hex_encoded(rows_with_texts):
    assert all(
        row["fingerprint"] == f"{brute_force.fingerprint(text):016x}"
        for row, text in rows_with_texts
    )


@pytest.mark.parametrize("name", ["packed_pieces"])
def test_packed_piece_checksums(rows_with_texts, library):
    for row, text in rows_with_texts:
        token_ids = np.array([*library.encode(text).ids, 1], "<u4")
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["start"] :][: row["length"]]
        )
