"""Training and inference for a linear-chain conditional random field (CRF) over word sequences.

The model follows Lafferty, McCallum and Pereira (2001). Features are hashed, so the model size
depends only on the number of labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipelens.llm.arrays import (
    TimeMajorLayout,
    combine_hashes,
    lengths_to_offsets,
    split_words,
    string_hashes,
    segment_sums,
)

FEATURE_BITS = 17
MAX_AFFIX_LENGTH = 4

_BOUNDARY = ord(" ")
_NON_LETTER_PATTERN = r"^\PL+|[^\pL\pM]+"
# Floor on emission scores: stops a single word from ruling out a label, and prevents underflow.
_MIN_SCORE = -30.0


@dataclass(frozen=True)
class Chains:
    """The word sequence of each text, lowercased and stripped of digits and punctuation.

    Words that contain no letters are dropped.
    """

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    word_numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chains":
        words = split_words(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), _NON_LETTER_PATTERN, ""
        )
        encoded = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()[words.codes]
        lengths = segment_sums(codes >= 0, words.offsets)
        valid_indices = np.flatnonzero(codes >= 0)
        positions = valid_indices - np.repeat(words.offsets[:-1], lengths)
        return cls(
            encoded.dictionary,
            codes[valid_indices],
            lengths_to_offsets(lengths),
            positions,
        )


@dataclass(frozen=True)
class Lexicon:
    """Maps each frequent word to a 1-based id for the set of labels under which it is frequent."""

    words: pa.Array
    label_sets: pa.Array

    def look_up(self, word_forms: pa.Array) -> np.ndarray:
        indices = pc.index_in(word_forms, self.words.cast(word_forms.type))
        return self.label_sets.take(indices).fill_null(0).to_numpy()


@dataclass(frozen=True)
class Features:
    """The active features of each word form, as a sparse matrix in coordinate (COO) format."""

    spelling: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, word_forms: pa.Array, lexicon: Lexicon) -> "Features":
        joined = " ".join(["", *word_forms.to_numpy(zero_copy_only=False), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        boundaries = np.flatnonzero(code_points == _BOUNDARY)
        letters = np.flatnonzero(code_points != _BOUNDARY)
        left_bounds = boundaries[:-1]
        right_bounds = boundaries[1:]

        unigrams = combine_hashes(1 << 32, code_points[letters])
        bigrams = combine_hashes(unigrams, code_points[letters - 1])
        char_features = [
            unigrams,
            bigrams,
            combine_hashes(bigrams, code_points[letters + 1]),
        ]

        word_features = [
            string_hashes(word_forms),
            combine_hashes(2 << 32, lexicon.look_up(word_forms)),
        ]
        prefixes, suffixes = 3 << 32, 4 << 32
        for length in range(1, MAX_AFFIX_LENGTH + 1):
            prefixes = combine_hashes(
                prefixes, code_points[np.minimum(left_bounds + length, right_bounds)]
            )
            suffixes = combine_hashes(
                suffixes, code_points[np.maximum(right_bounds - length, left_bounds)]
            )
            word_features += [prefixes, suffixes]

        word_ids = np.arange(len(word_forms))
        rows = [np.repeat(word_ids, right_bounds - left_bounds - 1)] * len(
            char_features
        ) + [word_ids] * len(word_features)
        hashes = np.concatenate(char_features + word_features)
        hashes >>= np.uint64(64 - FEATURE_BITS)
        return cls(np.concatenate(rows), hashes.view(np.int64))


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with per-label feature weights and label-to-label transition scores."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Chains, np.ndarray]],
        num_labels: int,
        lexicon: Lexicon,
        num_steps: int,
        learning_rate: float = 0.1,
    ) -> "ChainCrf":
        """Train on labelled sequences, maximizing the conditional log-likelihood with AdaGrad."""
        shapes = (num_labels, 1 << FEATURE_BITS), (num_labels, num_labels)
        model = cls(lexicon, *(np.zeros(shape, np.float32) for shape in shapes))
        accumulators = [np.ones(shape, np.float32) for shape in shapes]
        for step in range(num_steps):
            grads = model.gradient(*batches[step % len(batches)])
            for params, grad, accumulator in zip(
                (model.weights, model.transitions), grads, accumulators
            ):
                accumulator += grad * grad
                params += learning_rate * grad / np.sqrt(accumulator)
        return model

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of each label at each word, given the full text."""
        layout = TimeMajorLayout(chains.offsets)
        features = Features.of(chains.spellings, self.lexicon)
        return layout.unpack(self._forward_backward(chains, features, layout)[1])

    def gradient(
        self, chains: Chains, true_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients: observed minus expected counts."""
        layout = TimeMajorLayout(chains.offsets)
        features = Features.of(chains.spellings, self.lexicon)
        forward, marginals = map(
            layout.unpack, self._forward_backward(chains, features, layout)
        )
        observed = np.eye(len(self.weights), dtype=np.float32)[true_labels]

        weight_grad = np.empty_like(self.weights)
        for label, errors in enumerate((observed - marginals).T):
            word_errors = np.bincount(chains.codes, errors)[features.spelling]
            weight_grad[label] = np.bincount(
                features.feature, word_errors, 1 << FEATURE_BITS
            )

        exp_transitions = np.exp(self.transitions)
        non_initial = np.setdiff1d(np.arange(len(true_labels)), chains.offsets)
        prev_forward = forward[non_initial - 1]
        expected = exp_transitions * (
            prev_forward.T @ (marginals[non_initial] / (prev_forward @ exp_transitions))
        )
        return (
            weight_grad,
            observed[non_initial - 1].T @ observed[non_initial] - expected,
        )

    def emissions(self, features: Features) -> np.ndarray:
        """Return each word form's emission scores, relative to its highest-scoring label."""
        label_scores = [
            np.bincount(features.spelling, row[features.feature])
            for row in self.weights
        ]
        scores = np.array(label_scores, np.float32)
        return np.maximum(scores - scores.max(axis=0), _MIN_SCORE).T.copy()

    def _forward_backward(
        self, chains: Chains, features: Features, layout: TimeMajorLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward messages and marginals in time-major order; each row sums to one."""
        potentials = np.exp(self.emissions(features)).take(
            layout.pack(chains.codes), axis=0
        )
        exp_transitions = np.exp(self.transitions)
        ones = np.ones_like(exp_transitions)
        step_offsets = layout.edges.tolist()

        forward, previous = potentials.copy(), None
        for start, end in pairwise(step_offsets):
            current = forward[start:end]
            if previous is not None:
                current *= previous[: end - start].dot(exp_transitions)
            current /= current.dot(ones)
            previous = current

        backward = np.ones_like(potentials)
        for prev_start, start, end in zip(
            step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
        ):
            message = (backward[start:end] * potentials[start:end]).dot(
                exp_transitions.T
            )
            backward[prev_start : prev_start + end - start] = message / message.dot(
                ones
            )

        backward *= forward
        return forward, backward / backward.dot(ones)
