"""Word-level language identification for texts that may contain code-switching.

A conditional random field (CRF) is fitted on a bounded sample of labelled text, then tags every
word using the forward-backward algorithm. Each text is assigned the language with the highest
expected word count.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from swipelens.functions.json_text import literal
from swipelens.llm.arrays import (
    to_list_array,
    parent_indices,
    run_offsets,
    segment_sums,
)
from swipelens.llm.batches import Columns, with_computed_columns
from swipelens.llm.chain_crf import ChainCrf, Chains, Lexicon
from swipelens.llm.corpus import in_fold, read_documents, sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LEXICON_WORDS = 300

# Up to 120 characters, and up to 30 more to finish the last word.
_PASSAGE = r"(?s).{1,120}\S{0,30}"
_PASSAGES_PER_CHAIN = 3
_PASSAGES_PER_BATCH = 300
_MIN_UPDATES = 30
_RESULT_SCHEMA = """
    lang_pred string, score double,
    language_runs array<struct<lang: string, first_word: bigint, last_word: bigint>>"""


@dataclass(frozen=True)
class LanguageTagger:
    languages: tuple[str, ...]
    crf: ChainCrf | None

    def tag(self, texts: pa.Array) -> Columns:
        if self.crf is None:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]
        chains = Chains.of(texts)
        marginals = self.crf.marginals(chains)
        lengths = np.diff(chains.offsets)
        expected_counts = np.array(
            [segment_sums(column, chains.offsets) for column in marginals.T]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            lengths > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        scores = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1.0)

        labels = marginals.argmax(axis=1)
        boundaries = run_offsets(parent_indices(chains.offsets), labels)
        first, last = boundaries[:-1], boundaries[1:] - 1
        runs = pa.StructArray.from_arrays(
            [
                names.take(labels[first]),
                chains.word_numbers[first],
                chains.word_numbers[last],
            ],
            ["lang", "first_word", "last_word"],
        )
        return (
            names.take(predictions),
            scores,
            to_list_array(runs, np.searchsorted(boundaries, chains.offsets)),
        )


def fit_language_tagger(
    labelled_docs: DataFrame, max_passages: int = 12_000, seed: int = 0
) -> LanguageTagger:
    """Fit a tagger on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Training uses at most ``max_passages`` passages of up to 150 characters, with an equal quota per
    language. Passages are sampled by hash from anywhere in the texts, so row order and duplicate
    rows do not affect the result. Labels are document-level, so passages are randomly concatenated
    into synthetic code-switched chains to learn the transitions.
    """
    sample = _sample_passages(labelled_docs, max_passages, seed)
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    passages = sample["passage"].combine_chunks()
    labels = encoded_langs.indices.to_numpy()
    languages = tuple(encoded_langs.dictionary.to_pylist())
    if not languages:
        return LanguageTagger((), None)
    shuffled = np.random.default_rng(seed).permutation(len(passages))
    batch_indices = np.array_split(shuffled, -(-len(passages) // _PASSAGES_PER_BATCH))
    batches = [
        _concatenate_passages(passages.take(idx), labels[idx]) for idx in batch_indices
    ]
    n_updates = max(len(batches), _MIN_UPDATES)
    crf = ChainCrf.fit(
        batches, len(languages), _build_lexicon(passages, labels), n_updates
    )
    return LanguageTagger(languages, crf)


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add language predictions for each row's full ``text``, replacing columns of the same name.

    ``lang_pred`` is the language with the largest expected fraction of words, and ``score`` is that
    fraction. Ties go to the language that sorts first. ``language_runs`` lists single-language
    spans by zero-based word index. A text that is null or has no letters gets ``und``, a score of 0
    and no runs, as does every text if the tagger had no training data.
    """
    return with_computed_columns(docs, sanitize_text(), tagger.tag, _RESULT_SCHEMA)


def filter_by_language(
    docs: DataFrame,
    tagger: LanguageTagger,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Tag rows and keep those predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages the tagger was trained on. If it was trained on none,
    only texts with no letters are dropped.
    """
    tagged = identify_languages(docs, tagger)
    if not tagger.languages:
        return tagged.filter(_has_letter(sanitize_text()))
    is_allowed = col("lang_pred").isin(
        *(tagger.languages if languages is None else languages)
    )
    return tagged.filter(is_allowed & (col("score") >= min_score))


def _sample_passages(
    labelled_docs: DataFrame, max_passages: int, seed: int
) -> pa.Table:
    texts = labelled_docs.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    )
    texts = texts.filter(col("lang").isNotNull() & _has_letter(col("text")))
    counts_df = texts.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > min(MAX_LANGUAGES, max_passages):
        raise ValueError(
            f"At most {min(MAX_LANGUAGES, max_passages)} languages can be learned"
        )
    quota = max_passages // max(len(counts), 1)

    # Downsample to about one text per required passage to keep the window ranking below small.
    moduli = {lang: max(count // quota, 1) for lang, count in counts.items()}
    modulus = literal(moduli, "map<string, bigint>")[col("lang")]
    sampled = texts.filter(xxhash64(lit(seed), "text") % modulus == 0)
    passages = regexp_extract_all("text", lit(_PASSAGE), 0)
    lang_window = Window.partitionBy("lang").orderBy(
        xxhash64(lit(seed), "passage"), "passage"
    )
    return (
        sampled.select("lang", explode(passages).alias("passage"))
        .filter(_has_letter(col("passage")))
        .distinct()
        .withColumn("draw", row_number().over(lang_window))
        .filter(col("draw") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _concatenate_passages(
    passages: pa.Array, labels: np.ndarray
) -> tuple[Chains, np.ndarray]:
    chains = Chains.of(passages)
    offsets = np.append(chains.offsets[:-1:_PASSAGES_PER_CHAIN], chains.offsets[-1])
    return replace(chains, offsets=offsets), labels[parent_indices(chains.offsets)]


def _build_lexicon(passages: pa.Array, labels: np.ndarray) -> Lexicon:
    word_langs = defaultdict(tuple)
    for label in np.unique(labels).tolist():
        chains = Chains.of(passages.filter(labels == label))
        counts = np.bincount(chains.codes)
        top_codes = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        for word in chains.spellings.take(top_codes[counts[top_codes] > 1]).to_pylist():
            word_langs[word] += (label,)
    set_ids = {
        langs: set_id
        for set_id, langs in enumerate(sorted(set(word_langs.values())), 1)
    }
    label_sets = pa.array(
        [set_ids[langs] for langs in word_langs.values()], pa.uint64()
    )
    return Lexicon(pa.array(list(word_langs), pa.string()), label_sets)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    tagger = fit_language_tagger(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), tagger).drop(
        "text"
    )
