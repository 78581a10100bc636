"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each task splits its texts into words, deduplicates them, and applies merges to all of them at once
using an index of pair occurrences. No shuffle is needed. The ids match those of the ``tokenizers``
library without special tokens added, truncation or padding.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import accumulate, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size
from tokenizers.pre_tokenizers import ByteLevel

from swipelens.llm.arrays import (
    to_list_array,
    to_binary_array,
    list_lengths,
    lengths_to_offsets,
    string_bytes,
    segment_sums,
)
from swipelens.llm.batches import MEGABYTE, Columns, with_computed_columns
from swipelens.llm.corpus import read_documents, sanitize_text
from swipelens.llm.pair_index import TOMBSTONE, Merges, apply_merges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes that map to themselves in vocabulary files; the rest map to code points from U+0100 up.
_VISIBLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_SINGLE_WORD_PATTERN = r"^(?: ?\pL+| ?[0-9]+| ?[[:punct:]]+|\s+)$"


@dataclass(frozen=True)
class BytePairCodec:
    """An array-backed BPE codec. Its size depends on the vocabulary file, not on the corpus."""

    byte_ids: np.ndarray
    merges: Merges
    added: dict[bytes, int]
    token_bytes: pa.Array

    @classmethod
    def load(cls, path: str | Path | None = None) -> "BytePairCodec":
        """Load a ``tokenizers`` file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        extra_code_points = count(0x100)
        alphabet = [
            chr(byte if byte in _VISIBLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        raw_merges = spec["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in added_tokens.items()}
        return cls(
            np.array([vocab[char] for char in alphabet], np.int32),
            Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            added_tokens,
            # The entry after the last id is an empty placeholder for all unknown ids.
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
                pa.large_binary(),
            ),
        )

    def encode(self, texts: pa.Array) -> Columns:
        content, text_offsets = string_bytes(texts)
        boundaries = self._certain_cuts(content, text_offsets)
        fragments = to_binary_array(content, boundaries).dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        offsets = ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)
        packed = ids.values.to_numpy().astype("<i4", copy=False)
        return to_list_array(ids.values, offsets), to_binary_array(
            packed, packed.itemsize * offsets
        )

    def decode(self, id_lists: pa.Array) -> Columns:
        unknown_id = len(self.token_bytes) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        content, offsets = string_bytes(tokens)
        spans = pairwise(offsets[lengths_to_offsets(list_lengths(id_lists))].tolist())
        return [
            [str(content.data[start:end], "utf-8", "replace") for start, end in spans]
        ]

    def encode_and_verify(self, texts: pa.Array) -> Columns:
        ids, _ = self.encode(texts)
        (decoded,) = self.decode(ids)
        return ids, pc.equal(pa.array(decoded, texts.type), texts)

    def _certain_cuts(
        self, content: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Find the word boundaries that adjacent bytes alone determine, which covers most cases."""
        is_letter = (content | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary[
            spaces[~np.isin(content[spaces + 1], list(_WHITESPACE_LEAD_BYTES))]
        ] = True

        forced_boundaries = text_offsets.tolist()
        if self.added:
            longest_first = sorted(self.added, key=len, reverse=True)
            added_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(text_offsets.tolist()):
                for token in added_pattern.finditer(content.data, start, end):
                    is_boundary[max(token.start() - 1, 0) : token.end()] = False
                    forced_boundaries += token.span()
        is_boundary[forced_boundaries] = True
        return np.flatnonzero(is_boundary)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        content, offsets = string_bytes(fragments)
        symbols = self.byte_ids[content]
        for token, token_id in self.added.items():
            if (index := pc.index(fragments, token).as_py()) >= 0:
                symbols[offsets[index] : offsets[index + 1]] = TOMBSTONE
                symbols[offsets[index]] = token_id
        symbols = apply_merges(symbols, _word_offsets(fragments, offsets), self.merges)
        return to_list_array(
            symbols[symbols != TOMBSTONE],
            lengths_to_offsets(segment_sums(symbols != TOMBSTONE, offsets)),
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each row's full ``text``, adding or replacing ``token_ids`` and ``packed_ids``.

    ``token_ids`` is the array of ids, and ``packed_ids`` holds them as little-endian 32-bit
    integers, the format training data loaders read. Null or empty text produces no ids. A special
    token that appears literally in the text is encoded as that token's id.
    """
    schema = "token_ids array<int>, packed_ids binary"
    return with_computed_columns(
        docs, sanitize_text(), codec.encode, schema, 3 * MEGABYTE
    )


def encode_verified(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` as ``encode_texts`` does, plus a ``round_trips`` flag.

    The flag is true if the ids decode back to the text. Both steps run in one Python worker,
    whereas encoding and decoding separately would need two per task.
    """
    schema = "token_ids array<int>, round_trips boolean"
    return with_computed_columns(
        docs, sanitize_text(), codec.encode_and_verify, schema, 3 * MEGABYTE
    )


def decode_tokens(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids``, adding or replacing ``decoded_text``.

    Null arrays, null ids and unknown ids produce no text. Invalid UTF-8 is replaced with U+FFFD.
    """
    return with_computed_columns(
        encoded, col("token_ids"), codec.decode, "decoded_text string", MEGABYTE
    )


def _word_offsets(fragments: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the fragment offsets together with any word boundaries inside the fragments.

    The few fragments that may contain multiple words go through the vocabulary's own
    pre-tokenizer, because what counts as a letter depends on its Unicode version.
    """
    texts = fragments.cast(pa.large_string())
    ambiguous = np.flatnonzero(
        pc.invert(pc.match_substring_regex(texts, _SINGLE_WORD_PATTERN))
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    boundaries = []
    for start, text in zip(
        offsets[ambiguous].tolist(), texts.take(ambiguous).to_pylist()
    ):
        lengths = (len(word) for word, _ in pre_tokenizer.pre_tokenize_str(text)[:-1])
        boundaries += (start + end for end in accumulate(lengths))
    return np.sort(np.concatenate((offsets, np.array(boundaries, np.int64))))


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE that leaves the text unchanged is supported"
        )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report checksums of the ids and the decoded text."""
    codec = BytePairCodec.load()
    encoded = encode_texts(
        read_documents(spark, data_dir).select("doc_id", "text"), codec
    )
    return decode_tokens(encoded, codec).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )
