"""Document scoring with a recurrent language model trained on the corpus itself.

A token's probability is P(class | context) * P(symbol | class, context) * P(token | symbol), where
the context is all preceding text. The network learns the first two factors and the third comes from
counts of all tokens, so the vocabulary is unbounded and grows with the corpus.

Every training token is counted and used in backpropagation. Texts are hash-partitioned into shards
of a fixed size. In each of a few stages, tasks train network replicas on that stage's shards and
Spark averages their weights. The model depends only on the rows, not on the cluster configuration.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from swipelens.functions.numbers import null_to_zero
from swipelens.llm.arrays import (
    to_list_array,
    to_binary_array,
    lengths_to_offsets,
    string_bytes,
    segment_sums,
)
from swipelens.llm.batches import MEGABYTE, Columns, map_groups, with_computed_columns
from swipelens.llm.corpus import in_fold, read_documents, sanitize_text
from swipelens.llm.gru import Gru
from swipelens.llm.storage import stored, store_with_metrics
from swipelens.llm.vocabulary import (
    SMOOTHING,
    FrequentTokens,
    SymbolTable,
    Vocabulary,
    build_symbol_table,
    tokenize,
)
from swipelens.scratch import temporary_tables
from swipelens.session import shuffle_partitions

# Weights are averaged as integer multiples of this step so that their sum is order-independent.
_WEIGHT_QUANTIZATION_STEP = 2.0**-24
_SYMBOL_DTYPE = np.dtype("<u2")
_PARTIAL_SCORES_SCHEMA = """
    n_tokens bigint, frequent_logs double, context double, rare_tokens array<string>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. ``max_frequent_tokens`` affects only speed and memory."""

    hidden_size: int = 16
    classes: int = 32
    window: int = 16
    stages: int = 4
    shard_tokens: int = 1_000_000
    updates_per_stage: int = 150
    learning_rate: float = 0.03
    max_frequent_tokens: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    symbols: SymbolTable
    network: Gru


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a language model on the full ``text`` of every row.

    A null text is treated as empty and contributes only the end token. Rows with the same
    ``doc_id`` and text all add to the token counts, but are deduplicated before training the
    network. Empty input produces a uniform model.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    vocabulary = Vocabulary.of(texts.select("text"), config.max_frequent_tokens)
    symbols = build_symbol_table(vocabulary, config.classes**2)
    frequencies = symbols.masses.reshape(config.classes, -1)
    network = Gru.untrained(frequencies, symbols.end, config.hidden_size, config.seed)

    encoded = with_computed_columns(
        texts, col("text"), partial(_encode_batch, symbols), "symbols binary"
    )
    shuffle_key = xxhash64(lit(config.seed), "doc_id", "symbols").alias("lot")
    rates = np.linspace(
        config.learning_rate, 0, config.stages * config.updates_per_stage, False
    )
    with temporary_tables(docs.sparkSession):
        deduped = encoded.select(shuffle_key, "symbols").distinct()
        sequences, metrics = store_with_metrics(
            deduped, size=F.sum(octet_length("symbols"))
        )
        n_tokens = (metrics["size"] or 0) // _SYMBOL_DTYPE.itemsize
        n_shards = config.stages * (
            n_tokens // (config.stages * config.shard_tokens) + 1
        )
        sharded = sequences.withColumn("shard", pmod("lot", lit(n_shards)))
        for stage, stage_rates in enumerate(np.split(rates, config.stages)):
            stage_shards = sharded.filter(col("shard") % config.stages == stage)
            network = _train_stage(network, stage_shards, config.window, stage_rates)
    return LanguageModel(vocabulary, symbols, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full ``text``, returning one row per input row, including duplicates.

    The output columns are ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens
    seen in training), ``base_score`` (log10 probability under a smoothed unigram model) and
    ``score`` (log10 probability under the full model). A null or empty text has only the end token.
    """
    vocabulary = model.vocabulary
    scorer = partial(_score_batch, vocabulary.frequent, model.symbols, model.network)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    scored = with_computed_columns(
        texts, col("text"), scorer, _PARTIAL_SCORES_SCHEMA, 6 * MEGABYTE
    )
    scored = stored(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )

    # Frequent tokens were looked up in the tasks, so only the long tail is joined.
    rare_stats = (
        vocabulary.rare.onto(
            scored.select("row", explode("rare_tokens").alias("token"))
        )
        .groupBy("row")
        .agg(
            count_if(isnull("n")).alias("unknown"),
            F.sum(log10(null_to_zero(col("n")) + SMOOTHING)).alias("rare_logs"),
        )
    )
    log_counts = col("frequent_logs") + null_to_zero(col("rare_logs"))
    smoothed_total = vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - null_to_zero(col("unknown"))).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias("base_score"),
        (log_counts + col("context")).alias("score"),
    )


def _train_stage(
    network: Gru, shards: DataFrame, window: int, rates: np.ndarray
) -> Gru:
    # An explicit partition count stops AQE coalescing by size; shards are small but CPU-heavy.
    partitioned = shards.repartition(shuffle_partitions(shards.sparkSession), "shard")
    train_fn = partial(_train_shard, network, window, rates)
    replicas = map_groups(partitioned, "shard", train_fn, "position int, weight bigint")
    mean = (F.sum("weight") / count("*") * _WEIGHT_QUANTIZATION_STEP).alias("mean")
    means = (
        replicas.groupBy("position")
        .agg(mean)
        .toArrow()
        .sort_by("position")["mean"]
        .to_numpy()
    )
    if not len(means):
        return network
    offsets = lengths_to_offsets(
        np.array([values.size for values in network.weights.values()])
    )
    parts = zip(
        network.weights.items(), np.split(means.astype(np.float32), offsets[1:-1])
    )
    return replace(
        network, weights={name: new.reshape(old.shape) for (name, old), new in parts}
    )


def _train_shard(
    network: Gru, window: int, rates: np.ndarray, shard: pa.Table
) -> Columns:
    symbol_bytes, _ = string_bytes(shard.sort_by("lot")["symbols"].combine_chunks())
    trained = network.trained_on(symbol_bytes.view(_SYMBOL_DTYPE), window, rates)
    weights = np.concatenate([values.ravel() for values in trained.weights.values()])
    return np.arange(len(weights)), np.rint(weights / _WEIGHT_QUANTIZATION_STEP).astype(
        np.int64
    )


def _encode_batch(symbols: SymbolTable, texts: pa.Array) -> Columns:
    tokens = tokenize(texts)
    sequence = symbols.of_tokens(tokens.distinct).astype(_SYMBOL_DTYPE)[tokens.codes]
    return [to_binary_array(sequence, tokens.offsets * _SYMBOL_DTYPE.itemsize)]


def _score_batch(
    frequent: FrequentTokens, symbols: SymbolTable, network: Gru, texts: pa.Array
) -> Columns:
    distinct, codes, offsets = tokenize(texts)
    counts = frequent.count(distinct)
    sequence = symbols.of_tokens(distinct)[codes]
    context = network.log_likelihoods(sequence, offsets) / math.log(10)
    context -= segment_sums(
        np.log10(np.maximum(symbols.masses, SMOOTHING))[sequence], offsets
    )
    frequent_log_counts = segment_sums(
        np.where(counts > 0, np.log10(counts + SMOOTHING), 0)[codes], offsets
    )
    is_rare = (counts == 0)[codes]
    rare_tokens = to_list_array(
        distinct.take(codes[is_rare]),
        lengths_to_offsets(segment_sums(is_rare, offsets)),
    )
    return np.diff(offsets), frequent_log_counts, context, rare_tokens


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of every document, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
