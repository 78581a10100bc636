"""Word shingle (n-gram) sets for text similarity comparison."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipelens.llm.arrays import (
    lengths_to_offsets,
    split_words,
    string_hashes,
    segment_sums,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, and
    a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    offsets = lengths_to_offsets(shingle_counts)

    # Zero-pad the end of each text so that short texts still fill one shingle.
    pad_positions = np.repeat(words.offsets[1:], width - 1)
    padded = np.insert(string_hashes(words.distinct)[words.codes], pad_positions, 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    hashes = window_hashes[
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], shingle_counts)
    ]

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )
