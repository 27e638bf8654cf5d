"""Byte-level BPE encoding and decoding of whole documents, without a shuffle.

Token ids are packed into a binary column as little-endian unsigned 32-bit integers, the format that
training data loaders memory-map. Read a value with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit
from tokenizers.pre_tokenizers import ByteLevel

from luresift.errors import JobError
from luresift.llm.arrays import (
    to_binary_array,
    as_bytes,
    concat_row_binaries,
    lengths_to_offsets,
)
from luresift.llm.bpe_merges import NO_TOKEN, BpeMerges
from luresift.llm.frames import sanitized_text, with_computed_columns
from luresift.runtime import MEGABYTE

ID_TYPE = np.dtype("<u4")

# Batch size in bytes. Duplicate words within a batch are encoded only once.
_BYTES_AT_ONCE = 8 * MEGABYTE

# Matches text that the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def default_tokenizer_path() -> str:
    """Return the path to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise JobError("Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json.")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(df: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize each text without truncation, adding ``ids`` and ``n_tokens`` columns.

    Null or empty text produces no ids. Rows are encoded independently, regardless of document id or
    duplicates. Empty input returns an empty DataFrame.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"ids": codec.encode(texts)}

    return _with_token_count(
        with_computed_columns(
            df, sanitized_text(), encode_batch, "ids BINARY", _BYTES_AT_ONCE
        )
    )


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and add the text as ``decoded``.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = coalesce("ids", lit(b""))
    return with_computed_columns(
        df,
        ids,
        lambda packed_ids: {"decoded": codec.decode(packed_ids)},
        "decoded STRING",
    )


def round_trip(df: DataFrame, codec: Codec) -> DataFrame:
    """Compute ``decode(encode(df))`` using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return _with_token_count(
        with_computed_columns(
            df,
            sanitized_text(),
            round_trip_batch,
            "ids BINARY, decoded STRING",
            _BYTES_AT_ONCE,
        )
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", (length("ids") / ID_TYPE.itemsize).cast("long"))


class Codec:
    """A byte-level BPE tokenizer that loads a ``tokenizers`` JSON file and matches that library's output.

    The file is read on the driver, and the lookup tables are serialized with the tasks. Special tokens are
    recognised in the input but never inserted; truncation and padding are not applied.
    """

    def __init__(self, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        alphabet = _byte_alphabet()

        def token_to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = {
            token_to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._added
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self.merges = BpeMerges(
            token_to_id,
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
        )

        id_to_token = {
            token_id: token
            for token, token_id in [*token_to_id.items(), *self._added.items()]
        }
        self._tokens = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.large_binary(),
        )
        added_tokens = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._is_break = _build_word_boundary_table(added_tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as packed token ids."""
        data, offsets = as_bytes(texts)
        chunk_offsets = self._cuts(data, offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        return concat_row_binaries(
            self._encode_chunks(chunks.dictionary).take(chunks.indices),
            np.searchsorted(chunk_offsets, offsets),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode non-null packed token ids to text."""
        data, offsets = as_bytes(packed_ids)
        tokens = self._tokens.take(
            np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        )
        byte_strings = concat_row_binaries(
            tokens, offsets // ID_TYPE.itemsize
        ).to_pylist()
        return pa.array(
            [byte_string.decode(errors="replace") for byte_string in byte_strings],
            pa.string(),
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of chunks (mostly single words), splitting where a byte pair guarantees a boundary."""
        candidates = np.flatnonzero(data[2:] < ord("0")) + 2
        # U+00C0 to U+07FF contains no whitespace, so these characters can be treated as digits.
        prev_bytes = np.where(
            data[candidates - 2] - np.uint8(0xC3) <= 0xDF - 0xC3,
            ord("0"),
            data[candidates - 1],
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = self._is_break[prev_bytes, data[candidates]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        data, offsets = as_bytes(chunks)
        chunk_texts = chunks.view(pa.large_string())
        indices_to_split = np.flatnonzero(
            ~pc.match_substring_regex(chunk_texts, _PLAIN_WORD).to_numpy(False)
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        added_spans = []
        is_word_start[offsets] = True
        for start, chunk in zip(
            offsets[indices_to_split].tolist(),
            chunk_texts.take(indices_to_split).to_pylist(),
            strict=True,
        ):
            for n_bytes, added_id in self._words(chunk):
                is_word_start[start] = True
                if added_id is not None:
                    added_spans.append((start, n_bytes, added_id))
                start += n_bytes
        token_at = self.merges.encode(data, np.flatnonzero(is_word_start))
        for start, n_bytes, added_id in added_spans:
            token_at[start : start + n_bytes] = [added_id, *[NO_TOKEN] * (n_bytes - 1)]
        is_token = token_at != NO_TOKEN
        return to_binary_array(
            token_at[is_token].astype(ID_TYPE), lengths_to_offsets(is_token)[offsets]
        )

    def _words(self, chunk: str) -> Iterator[tuple[int, int | None]]:
        """Pre-tokenize a chunk, yielding each word's byte length and its added-token id, if any."""
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                yield len(part.encode()), self._added[part]
            else:
                yield from (
                    (len(word), None)
                    for word, _ in self._splitter.pre_tokenize_str(part)
                )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ["single_word", "lstrip", "rstrip"]
        ),
        *(re.search(r"\s", token["content"]) for token in config["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 upward to the non-printable bytes they represent in vocabulary files."""
    return dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=256))


def _build_word_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the ASCII byte pairs that form a word boundary in any context."""
    visible_chars = string.ascii_letters + string.digits + string.punctuation
    is_boundary = np.zeros((256, 256), bool)
    for left_chars, right_chars in [
        (visible_chars, string.whitespace),
        (string.ascii_letters, string.punctuation),
    ]:
        is_boundary[np.ix_(list(left_chars.encode()), list(right_chars.encode()))] = (
            True
        )
    for token in added_tokens:
        for pair in pairwise(token.encode()):
            is_boundary[pair] = False
    return is_boundary
