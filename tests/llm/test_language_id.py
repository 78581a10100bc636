"""Test the conditional random field against brute force and the language tagger on held-out text."""

import random
import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from swipelens.llm.chain_crf import FEATURE_BITS, ChainCrf, Chains, Features, Lexicon
from swipelens.llm.language_id import (
    fit_language_tagger,
    identify_languages,
    filter_by_language,
    language_id,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_multilingual_documents,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows, read_rows

CHAINS = Chains.of(pa.array(["ab Cd, 12 ef", "", "gh", "ab ij kl mn"]))


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_language_tagger(
        create_documents_df(spark, generate_multilingual_documents(90))
    )


@pytest.fixture
def crf():
    rng = np.random.default_rng(0)
    lexicon = Lexicon(pa.array(["ab"]), pa.array([1], pa.uint64()))
    weights = rng.normal(0, 0.2, (3, 1 << FEATURE_BITS)), rng.normal(0, 1, (3, 3))
    return ChainCrf(lexicon, *(values.astype(np.float32) for values in weights))


def compute_path_probabilities(crf):
    """Yield each chain's start offset and the probability of every possible label sequence."""
    emissions = crf.emissions(Features.of(CHAINS.spellings, crf.lexicon))[CHAINS.codes]
    for start, end in pairwise(CHAINS.offsets):
        scores = {
            path: np.exp(
                sum(float(emissions[start + n, label]) for n, label in enumerate(path))
                + sum(
                    float(crf.transitions[transition]) for transition in pairwise(path)
                )
            )
            for path in product(range(3), repeat=end - start)
        }
        yield start, {
            path: score / sum(scores.values()) for path, score in scores.items()
        }


def test_forward_backward_matches_brute_force_marginals(crf):
    expected = np.zeros((len(CHAINS.codes), 3))
    for start, path_probs in compute_path_probabilities(crf):
        for path, probability in path_probs.items():
            for n, label in enumerate(path):
                expected[start + n, label] += probability
    assert crf.marginals(CHAINS) == pytest.approx(expected, abs=1e-5)


def test_log_likelihood_gradient_matches_finite_differences(crf):
    true_labels = np.array([0, 1, 1, 2, 0, 0, 2, 1])

    def compute_log_likelihood(model):
        true_paths = (
            tuple(true_labels[start:end]) for start, end in pairwise(CHAINS.offsets)
        )
        probs_and_paths = zip(compute_path_probabilities(model), true_paths)
        return sum(
            np.log(path_probs[true_path])
            for (_, path_probs), true_path in probs_and_paths
        )

    for name, gradient in zip(
        ("weights", "transitions"), crf.gradient(CHAINS, true_labels)
    ):
        step = np.random.default_rng(1).normal(0, 1e-3, gradient.shape)
        crf_plus, crf_minus = (
            replace(crf, **{name: getattr(crf, name) + sign * step}) for sign in (1, -1)
        )
        assert compute_log_likelihood(crf_plus) - compute_log_likelihood(
            crf_minus
        ) == pytest.approx(2 * (gradient * step).sum(), 0.01)


def test_identifies_language_of_held_out_documents(spark, small_dir):
    predictions = collect_by_key(language_id(spark, small_dir), "doc_id")
    rows = read_rows(small_dir, "documents")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(rows)
    assert {key for key, row in predictions.items() if row["held_out"]} == {
        r["doc_id"] for r in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.97
    )


def test_detects_language_switch_at_exact_word(spark, tagger):
    rng = random.Random(5)
    text = f"{generate_text(rng, 30, 'aa')} 42 {generate_text(rng, 10, 'bb')} {generate_text(rng, 20, 'aa')}"
    row = identify_languages(
        create_documents_df(spark, documents([text])), tagger
    ).first()
    assert row.language_runs == [("aa", 0, 29), ("bb", 31, 40), ("aa", 41, 60)]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(50 / 60, abs=0.02))
    transitions = tagger.crf.transitions
    assert (transitions.argmax(axis=1) == np.arange(3)).all()


def test_predicts_language_for_edge_case_and_duplicate_rows(spark, tagger):
    rows = documents(EDGE_CASE_TEXTS) * 2 + documents(
        ["kakiku"], doc_id=[None], source=[None]
    )
    docs_df = create_df_with_conflicting_columns(
        create_documents_df(spark, rows), "score", "LANG_PRED"
    )
    predictions = collect_rows(identify_languages(docs_df, tagger))
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (tagger.languages if has_letter else ["und"])
        assert 0 < row["score"] <= 1 if has_letter else row["score"] == 0
        assert row["odd.name"] == "extra"


def test_fit_ignores_ids_order_duplicates_and_unlabelled_rows(spark, tagger):
    rows = [
        row | {"doc_id": None, "source": "other"}
        for row in generate_multilingual_documents(90)[::-1]
    ]
    refitted_tagger = fit_language_tagger(
        create_documents_df(spark, rows + rows[:30] + documents(EDGE_CASE_TEXTS), 5)
    )
    assert np.array_equal(refitted_tagger.crf.weights, tagger.crf.weights)


def test_learns_rare_language_from_bounded_sample(spark):
    rows = [
        row
        for row in generate_multilingual_documents(600)
        if row["lang"] != "cc" or row["doc_id"] < 12
    ]
    tagger = fit_language_tagger(create_documents_df(spark, rows), max_passages=60)
    predictions_df = identify_languages(
        create_documents_df(spark, generate_multilingual_documents(30, seed=1)), tagger
    )
    assert predictions_df.filter("lang_pred != lang").isEmpty()


def test_filter_keeps_only_allowed_languages_with_sufficient_score(spark, tagger):
    rng = random.Random(1)
    mixed_text = " ".join(generate_text(rng, 20, lang) for lang in tagger.languages)
    docs_df = create_documents_df(
        spark,
        documents(
            [
                generate_text(rng, 20, "aa"),
                generate_text(rng, 20, "bb"),
                mixed_text,
                "1",
                None,
            ]
        ),
    )
    assert collect_by_key(filter_by_language(docs_df, tagger), "doc_id").keys() == {
        0,
        1,
    }
    assert collect_by_key(
        filter_by_language(docs_df, tagger, ["bb"]), "doc_id"
    ).keys() == {1}


def test_predicts_undetermined_without_training_labels(spark, tagger):
    docs_df = create_documents_df(spark, documents(["kakiku", "1"]))
    untrained_tagger = fit_language_tagger(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_tagger).collect()
    } == {"und"}
    assert collect_by_key(
        filter_by_language(docs_df, untrained_tagger), "doc_id"
    ).keys() == {0}
    assert fit_language_tagger(create_documents_df(spark, [])).languages == ()
    assert identify_languages(create_documents_df(spark, []), tagger).isEmpty()
    assert tagger.tag(pa.array(["", "12"]))[0].to_pylist() == ["und", "und"]
