"""Tests that BPE encoding matches the tokenizers library and that decoding is its exact inverse."""

import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipelens.llm.bpe import (
    DEFAULT_VOCABULARY,
    BytePairCodec,
    bpe_round_trip,
    decode_tokens,
    encode_texts,
)
from swipelens.llm.pair_index import TOMBSTONE, Merges, apply_merges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    create_df_with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows, read_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    *"ab1 \n\t\r'!<|é  　\x85\x1c",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_VOCABULARY))


def assert_matches_reference_tokenizer(codec, reference_tokenizer, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))[0]
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert token_ids.to_pylist() == [encoding.ids for encoding in expected]
    assert codec.decode(token_ids) == [texts]


def test_repeated_symbols_merge_left_to_right_within_word_boundaries():
    merges = Merges.of([(0, 0, 1), (1, 0, 2), (1, 1, 3)])
    merged = apply_merges(np.zeros(11, np.int32), np.array([0, 1, 4, 11]), merges)
    assert merged[merged != TOMBSTONE].tolist() == [0, 2, 3, 2]


def test_matches_reference_on_whitespace_contractions_and_special_tokens(
    codec, library
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer(
        codec, library, [*texts, "ends with <|endof", "text|> starts"]
    )


def test_matches_reference_across_unicode_scripts(codec, library):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 29)]
    assert_matches_reference_tokenizer(
        codec, library, [f"a{chr(cp)}'s 1{chr(cp)}! {chr(cp)}" for cp in code_points]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text()))
def test_matches_reference_on_arbitrary_text(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_decoding_invalid_token_sequences_matches_reference(codec, library):
    rng = random.Random(0)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
    ] * 2
    sequences += [[rng.randrange(256) for _ in range(6)] for _ in range(3000)]
    assert codec.decode(pa.array(sequences))[0] == library.decode_batch(
        sequences, False
    )
    assert codec.decode(pa.array([None, [None, -1, 64, 10**6]]))[0] == ["", "a"]


def test_edge_case_and_duplicate_rows_round_trip(spark, codec, library, tiny_batches):
    rows = documents(EDGE_CASE_TEXTS, doc_id=[None, 1]) * 2
    docs_df = create_df_with_conflicting_columns(
        create_documents_df(spark, rows), "token_ids", "decoded_text"
    )
    actual = collect_rows(decode_tokens(encode_texts(docs_df, codec), codec))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["token_ids"] == library.encode(row["text"] or "").ids
        assert row["decoded_text"] == (row["text"] or "")
    assert decode_tokens(
        encode_texts(create_documents_df(spark, []), codec), codec
    ).isEmpty()


def test_replaces_invalid_utf8_bytes(spark, codec):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        decode_tokens(encode_texts(docs_df, codec), codec).first().decoded_text == "a�b"
    )


def test_corpus_checksums_match_reference(spark, small_dir, library):
    expected = {}
    for row in read_rows(small_dir, "documents"):
        token_ids = library.encode(row["text"], add_special_tokens=False).ids
        expected[row["doc_id"]] = {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
    assert collect_by_key(bpe_round_trip(spark, small_dir), "doc_id") == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(TOKENIZER_DIR / "word_bpe_49k.json")
