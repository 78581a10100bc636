"""Test the GRU against a reference implementation and the language model on held-out text."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from swipelens.llm.gru import Gru
from swipelens.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    language_model_scores,
    score_texts,
)
from swipelens.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    split_lowercase_words,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows, read_rows

END_TOKEN_ID = 4
SMALL_PLAN = TrainingConfig(
    classes=8, stages=2, shard_tokens=4000, max_frequent_tokens=60
)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = Gru.untrained(rng.random((3, 4)), END_TOKEN_ID, size=5, seed=0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in untrained.weights.items()
    }
    return replace(
        untrained, weights=weights, class_priors=untrained.class_priors.astype(float)
    )


@pytest.fixture(scope="module")
def counting_rows():
    """Return documents of cyclic number sequences with a rare word every 25 tokens."""
    rng = random.Random(0)
    texts = [
        " ".join(
            f"N{(start + n) % 20}" if n % 25 else generate_text(rng, 1)
            for n in range(100)
        )
        for start in range(200)
    ]
    return documents(texts)


@pytest.fixture(scope="module")
def model(spark, counting_rows):
    return fit_language_model(create_documents_df(spark, counting_rows), SMALL_PLAN)


def score_token_by_token(network, sequence):
    weights = network.weights
    state = np.zeros(5)
    previous_symbol = END_TOKEN_ID
    log_likelihood = 0.0
    for symbol in sequence:
        input_proj = (
            weights["input"] @ weights["embedding"][previous_symbol]
            + weights["bias"][:, 0]
        )
        hidden_proj = weights["recurrent"] @ state
        update, reset = np.split(
            1 / (1 + np.exp(-2 * (input_proj + hidden_proj)[:10])), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[10:] + reset * hidden_proj[10:]
        )
        class_id, member_id = divmod(symbol, 4)
        for logits, target in (
            (weights["classes"] @ state + network.class_priors[:, 0], class_id),
            (
                weights["members"][class_id] @ state
                + network.member_priors[class_id, :, 0],
                member_id,
            ),
        ):
            log_likelihood += logits[target] - np.logaddexp.reduce(logits)
        previous_symbol = symbol
    return log_likelihood


def check_counts(scored_rows, training_texts, texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, text in zip(scored_rows, texts, strict=True):
        frequencies = [counts[token] for token in [*split_lowercase_words(text), None]]
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies)
        )
        assert -math.inf < row["score"] < 0
    return counts.total()


def test_hidden_state_carries_across_full_sequences(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.choice([0, 1, 5, 11], length), END_TOKEN_ID]
        for length in (0, 5000, 3, 40, 40)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    scores = network.log_likelihoods(np.concatenate(sequences), offsets)
    assert scores == pytest.approx(
        [score_token_by_token(network, seq) for seq in sequences], rel=1e-7
    )


def test_gradients_match_finite_differences(network):
    sequences = [
        [1, 2, 7, END_TOKEN_ID],
        [9, END_TOKEN_ID],
        [0, 0, 11, 3, 1, END_TOKEN_ID],
    ]
    stream = np.concatenate(sequences)
    inputs, targets = (part.reshape(2, -1).T for part in (np.roll(stream, 1), stream))
    gradients, _ = network.gradients(inputs, targets, network.blank_state(2))
    for name, values in network.weights.items():
        step = np.random.default_rng(2).normal(0, 1e-6, values.shape)
        perturbed_weights = (
            network.weights | {name: values + sign * step} for sign in (1, -1)
        )
        perturbed_nets = (
            replace(network, weights=weights) for weights in perturbed_weights
        )
        loss_plus, loss_minus = (
            -sum(score_token_by_token(net, seq) for seq in sequences)
            for net in perturbed_nets
        )
        assert loss_plus - loss_minus == pytest.approx(
            2 * (gradients[name] * step).sum(), rel=1e-4
        )


def test_model_learns_word_order(spark, model):
    words = [f"n{n % 20}" for n in range(3, 300)]
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    actual = collect_by_key(
        score_texts(create_documents_df(spark, documents(texts)), model), "doc_id"
    )
    assert actual[0]["base_score"] == pytest.approx(actual[1]["base_score"])
    assert actual[1]["score"] < actual[0]["base_score"] < 4 * actual[0]["score"]


def test_counts_rare_unknown_and_edge_case_tokens(
    spark, model, counting_rows, cluster_sized
):
    assert model.vocabulary.rare.table.count() > 100
    rows = documents([row["text"] for row in counting_rows[:20]] + EDGE_CASE_TEXTS) * 2
    rows += documents(["n1 N2"], doc_id=[None])
    docs_df = create_df_with_conflicting_columns(
        create_documents_df(spark, rows), "score", "token", "n", "context"
    )
    actual = collect_rows(score_texts(docs_df, model))
    texts_by_id = {row["doc_id"]: row["text"] for row in rows}
    assert len(actual) == len(rows)
    training_texts = [row["text"] for row in counting_rows]
    check_counts(actual, training_texts, [texts_by_id[row["doc_id"]] for row in actual])


def test_smoothed_token_counts_sum_to_symbol_masses(spark, model):
    frequent = model.vocabulary.frequent
    rare = model.vocabulary.rare.table.toArrow()
    masses = np.zeros(len(model.symbols.masses))
    for tokens, counts in (
        (frequent.tokens, frequent.counts),
        (rare[0].combine_chunks(), rare[1]),
    ):
        np.add.at(masses, model.symbols.of_tokens(tokens), counts.to_numpy() + 0.5)
    masses[model.symbols.numbers[: model.symbols.endings]] += 0.5
    assert masses.tolist() == model.symbols.masses.tolist()


def test_model_is_independent_of_row_order_and_partitioning(
    spark, model, counting_rows
):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        retrained_model = fit_language_model(
            create_documents_df(spark, counting_rows[::-1], 7), SMALL_PLAN
        )
    for name, values in model.network.weights.items():
        assert np.array_equal(retrained_model.network.weights[name], values)


@pytest.mark.parametrize("training", [[], EDGE_CASE_TEXTS[:9] * 2])
def test_scores_texts_with_empty_or_tiny_training_set(spark, training):
    model = fit_language_model(
        create_documents_df(spark, documents(training, doc_id=[None])), SMALL_PLAN
    )
    texts = ["", "one two"]
    actual = collect_rows(
        score_texts(create_documents_df(spark, documents(texts)), model).orderBy(
            "doc_id"
        )
    )
    check_counts(actual, training, texts)
    assert score_texts(create_documents_df(spark, []), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    actual = collect_by_key(language_model_scores(spark, small_dir), "doc_id")
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts_by_id if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    training_texts = [
        text for doc_id, text in texts_by_id.items() if doc_id not in held_out_ids
    ]
    n_train_tokens = check_counts(
        map(actual.get, texts_by_id), training_texts, texts_by_id.values()
    )
    assert {row["train_tokens"] for row in actual.values()} == {n_train_tokens}
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out_ids
    assert (
        np.mean(
            [
                actual[doc_id]["score"] > actual[doc_id]["base_score"]
                for doc_id in held_out_ids
            ]
        )
        > 0.9
    )
