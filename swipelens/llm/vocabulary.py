"""Corpus token counts and the mapping from tokens to the symbol IDs used by a neural network."""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, right

from swipelens.llm.arrays import EncodedWords, split_words
from swipelens.llm.batches import MEGABYTE, Columns, map_chunks
from swipelens.llm.storage import Lookup, store_with_metrics
from swipelens.operators.lookup import estimated_size_bytes

# Words are never empty, so the end-of-text token cannot collide with one.
END_TOKEN = ""
SMOOTHING = 0.5

_MAX_FREQUENT_TOKEN_BYTES = 64
_SUFFIX_LENGTH = 2


def tokenize(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, split each text into words and append ``END_TOKEN``."""
    words = split_words(pc.ascii_lower(texts))
    return EncodedWords(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


@dataclass(frozen=True)
class FrequentTokens:
    """A bounded list of tokens in descending frequency order, for in-memory lookup in each task."""

    tokens: pa.Array
    counts: pa.Array

    def count(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or 0 if it is not a frequent token."""
        indices = pc.index_in(tokens, self.tokens.cast(tokens.type))
        return self.counts.take(indices).fill_null(0).to_numpy()


@dataclass(frozen=True)
class Vocabulary:
    """Counts of all tokens, with frequent tokens in memory and the rest in a lookup table."""

    frequent: FrequentTokens
    rare: Lookup
    total: int
    distinct: int

    @classmethod
    def of(cls, texts: DataFrame, max_frequent: int) -> "Vocabulary":
        partial_counts = map_chunks(
            texts, _count_tokens, "token string, n bigint", 8 * MEGABYTE
        )
        counts = partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
        counts, metrics = store_with_metrics(
            counts, tokens=F.sum("n"), size=estimated_size_bytes(counts)
        )

        is_short = octet_length("token") <= _MAX_FREQUENT_TOKEN_BYTES
        # Safe to collect: counts sum to the total, so at most sqrt(2 * total) are distinct.
        histogram = counts.filter(is_short).groupBy("n").count().toArrow()
        histogram = histogram.sort_by([("n", "descending")])
        rare_counts = histogram["n"].to_numpy()[
            np.cumsum(histogram["count"].to_numpy()) > max_frequent
        ]
        is_frequent = is_short & (col("n") > int(rare_counts.max(initial=0)))
        is_frequent |= col("token") == END_TOKEN
        frequent = counts.filter(is_frequent).toArrow()
        frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
        return cls(
            FrequentTokens(
                frequent["token"].combine_chunks(), frequent["n"].combine_chunks()
            ),
            Lookup(counts.filter(~is_frequent), ["token"], metrics["size"] or 0),
            metrics["tokens"] or 0,
            metrics["rows"],
        )


@dataclass(frozen=True)
class SymbolTable:
    """Maps the most frequent tokens to dedicated symbols and hashes the rest by suffix.

    A symbol's mass is the sum of its tokens' smoothed counts. Each shared symbol includes one
    extra pseudocount for unseen words. Symbol IDs are assigned in descending order of mass.
    """

    own_tokens: pa.Array
    endings: int
    numbers: np.ndarray
    masses: np.ndarray

    @property
    def end(self) -> int:
        return int(self.numbers[self.endings])

    def of_tokens(self, tokens: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(tokens, self.own_tokens.cast(tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH).dictionary_encode()
        checksums = [
            zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
        ]
        suffix_buckets = (
            np.array(checksums, np.int64)[suffixes.indices.to_numpy()] % self.endings
        )
        return self.numbers[
            np.where(indices >= 0, self.endings + indices, suffix_buckets)
        ]


def build_symbol_table(
    vocabulary: Vocabulary, num_symbols: int, min_count: int = 3
) -> SymbolTable:
    num_buckets = num_symbols // 4
    frequent = vocabulary.frequent
    common = frequent.tokens.filter(pc.greater_equal(frequent.counts, min_count))
    dedicated = pa.array(
        list(dict.fromkeys([END_TOKEN, *common[:num_symbols].to_pylist()]))[
            : num_symbols - num_buckets
        ]
    )

    masses = np.zeros(num_symbols)
    unsorted = SymbolTable(dedicated, num_buckets, np.arange(num_symbols), masses)
    np.add.at(
        masses,
        unsorted.of_tokens(frequent.tokens),
        frequent.counts.to_numpy() + SMOOTHING,
    )
    suffix_bucket = crc32(right("token", lit(_SUFFIX_LENGTH))) % num_buckets
    bucket_masses = vocabulary.rare.table.groupBy(suffix_bucket).agg(
        F.sum(col("n") + SMOOTHING)
    )
    for bucket, mass in bucket_masses.collect():
        masses[bucket] += mass
    masses[:num_buckets] += SMOOTHING
    masses[unsorted.end] = max(masses[unsorted.end], SMOOTHING)

    order = np.argsort(-masses, kind="stable")
    return SymbolTable(
        dedicated, num_buckets, np.argsort(order).astype(np.uint16), masses[order]
    )


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    tokens = tokenize(chunk["text"])
    return tokens.distinct, np.bincount(tokens.codes)
