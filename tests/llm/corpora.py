"""Small test corpora. All texts, pages and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from luresift.runtime import create_local_df

_SYLLABLES = ["ba", "ne", "ko", "ri", "su", "té", "mo", "la", "zi", "ö", "pe", "du"]
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

BOILERPLATE = "Subscribe to our weekly newsletter"
SECRET = 'api_key = "0123456789abcdef0123456789abcdef"'

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\x0b\x0c",
    "\n\n",
    "one",
    "Two  words\n",
    "ÉCOLE École école İstanbul \N{KELVIN SIGN}elvin STRASSE",
    "no\N{NO-BREAK SPACE}break\x85next\x1cfile\N{LINE SEPARATOR}line \x00nul",
    "😀 emoji 𝐀stral 你好，世界 e\N{COMBINING ACUTE ACCENT}",
    "\N{ZERO WIDTH NO-BREAK SPACE}it's  <|endoftext|> we'll\r\n\r\nsee",
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = [
    *(
        "others",
        "document",
        "lines",
        "lost",
        "rules",
        "position",
        "number",
        "fingerprint_",
        "node",
        "pool",
    ),
    *(
        "lot",
        "block",
        "source",
        "words",
        "payload",
        "content",
        "copy_of",
        "_salt",
        "_key",
        "a.b",
        "back`tick",
    ),
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies and 12 words per line."""
    words = rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() for i in range(0, n_words, 12)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def assert_conflicting_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    rows = df.collect()
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in [*CONFLICTING_COLUMNS, *extra_columns]
    )
    assert len({name.lower() for name in df.columns}) == len(df.columns)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def _generate_mixed_texts() -> list[str | None]:
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randrange(30, 300)) for _ in range(60)]
    return [
        *EDGE_CASE_TEXTS,
        *clean_texts,
        *[clean_texts[0]] * 4,
        *(
            f"{generate_text(rng, 40)}\n{pad}{BOILERPLATE.upper() if pad else BOILERPLATE}{pad}"
            for pad in ["", "", " \r"]
        ),
        f"{generate_text(rng, 50)} {SECRET} {generate_text(rng, 50)}",
        clean_texts[1].upper(),
        clean_texts[2].replace(" ", " ### "),
        "buy now " * 100,
        generate_text(rng, 20_000),
    ]


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write the four input tables with edge-case rows (none if ``empty``) and extra columns with conflicting names."""
    texts = _generate_mixed_texts()
    ids = [(i - 5) * 2**33 + i for i in range(len(texts))]
    conflicting_columns = {
        name: [name] * len(ids)
        for name in ("kept", "score", "n_lines", "ids", "others")
    }
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        *[[1.0, i / 50] for i in range(len(ids) - 5)],
    ]
    sources = [["web", "books", None, "", "web"][i % 5] for i in range(len(ids))]
    labels = [[0, 1, 0, None][i % 4] for i in range(len(ids))]
    lengths = [text and len(text) or None for text in texts]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": sources,
            "n_chars": lengths,
        },
        "labels": {"doc_id": ids, "toxic": labels, "quality": labels[::-1]},
        "pages": {
            "page_id": ids,
            "url": [None, *(f"http://example.com/{page_id}" for page_id in ids[1:])],
            "html": texts,
        },
        "embeddings": {
            "vec_id": ids,
            "embedding": vectors,
            "label": [[1, 2, None][i % 3] for i in range(len(ids))],
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | conflicting_columns)[: 0 if empty else None],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
