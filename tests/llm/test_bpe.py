"""Test the speculative BPE encoder against the ``tokenizers`` library and a reference merge implementation."""

from __future__ import annotations

import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from luresift.errors import JobError
from luresift.llm import bpe
from luresift.llm.arrays import as_bytes
from luresift.llm.bpe_merges import NO_TOKEN, BpeMerges
from luresift.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_encoding_matches_reference(codec, library, texts: list[str]) -> None:
    encoded = (
        np.frombuffer(ids, "<u4").tolist()
        for ids in codec.encode(pa.array(texts)).to_pylist()
    )
    for text, ids in zip(texts, encoded, strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids, ascii(
            text[:100]
        )


def test_encodes_random_mixes_of_pretokenizer_classes(codec, library):
    rng = random.Random(0)
    fragments = [
        *"aesZ1.,!'|<-éà×你😀٣²    \n\n\t\r\x0b\x00\x1c\x7f\x85\xa0\u2003\u2028\u0301"
    ]
    fragments += ["'s", "'ll", "'RE", "the", "ing", "<|endoftext|>", "<|endoftext"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(30_000)
    ]
    assert_encoding_matches_reference(codec, library, texts)


def test_encodes_unicode_letters_digits_and_whitespace(codec, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 31),
        *range(0xE000, 0x33500, 17),
    ]
    assert_encoding_matches_reference(
        codec, library, [f"a{chr(cp)}  {chr(cp)}'s{chr(cp)}\n 1" for cp in code_points]
    )


def test_encodes_very_long_words(codec, library):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=50_000))
    runs = [
        unit * count
        for unit in ["a", "-", " ", "\n", "0", "你", "ab"]
        for count in [127, 128, 129, 20_001]
    ]
    assert_encoding_matches_reference(codec, library, [letters, *runs])


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_pair_compatibility_and_encoding_match_reference_for_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = {
        token: i
        for i, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *tokens[:1:-1]]
        )
    }
    merge_table = BpeMerges(vocab, merges)

    pairs = list(
        product(
            [
                token
                for token in tokens
                if reference_bpe_merge(token, merges) == [token]
            ],
            repeat=2,
        )
    )
    compatible = merge_table.compatible(
        *np.array([(vocab[left], vocab[right]) for left, right in pairs]).T
    )
    assert compatible.tolist() == [
        reference_bpe_merge(b"".join(pair), merges) == list(pair) for pair in pairs
    ]

    words = [bytes(rng.choices(b"ab", k=size)) for size in [*range(1, 30)] * 5 + [140]]
    token_ids = merge_table.encode(*as_bytes(pa.array(words)))
    expected = [
        vocab[token] for word in words for token in reference_bpe_merge(word, merges)
    ]
    assert token_ids[token_ids != NO_TOKEN].tolist() == expected


def test_only_mispredicted_words_fall_back_to_merging(codec, library, monkeypatch):
    words = [
        f" {word}"
        for word in [
            "the",
            "speculation",
            "unverifiable",
            *generate_text(random.Random(0), 300).split(),
        ]
    ]
    data, offsets = as_bytes(pa.array(words))
    proposals = np.split(codec.merges.propose(data, offsets), offsets[1:-1])
    mispredicted_starts = [
        start
        for word, proposal, start in zip(words, proposals, offsets, strict=False)
        if proposal[proposal != NO_TOKEN].tolist() != library.encode(word).ids
    ]
    merged_starts = []
    monkeypatch.setattr(
        BpeMerges, "merge", lambda self, data, starts, *_: merged_starts.extend(starts)
    )
    codec.merges.encode(data, offsets)
    assert merged_starts == mispredicted_starts
    assert 0 < len(mispredicted_starts) < len(words)


def test_documents_round_trip_with_nulls_duplicates_and_extra_columns(
    spark, codec, library
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 100_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    result = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents(spark, rows), "IDS", "decoded"), codec
        ),
        codec,
    )
    assert_conflicting_columns_preserved(result)
    result_rows = result.select("doc_id", "n_tokens", "ids", "decoded").collect()
    actual = (
        (doc_id, n_tokens, np.frombuffer(ids, "<u4").tolist(), text)
        for doc_id, n_tokens, ids, text in result_rows
    )
    expected = (
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(ids), ids, text) for doc_id, ids, text in expected
    )


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library):
    rng = random.Random(0)
    candidate_ids = [*range(256), *range(0, 50_257, 99), 50_256, 50_257, 2**32 - 1]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(3000)]
    ids_df = create_local_df(
        spark,
        [[None], *([np.array(ids, "<u4").tobytes()] for ids in sequences)],
        "ids BINARY",
    )
    expected = [
        "",
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
    ]
    assert [row.decoded for row in bpe.decode(ids_df, codec).collect()] == expected


def test_raises_on_unsupported_tokenizer_or_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(
            str(Path(bpe.default_tokenizer_path()).with_name("word_bpe_49k.json"))
        )
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(JobError, match="TOKENIZER_DIR"):
        bpe.default_tokenizer_path()
