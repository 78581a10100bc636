"""Quality filters that remove per-host boilerplate and flag documents that lose too much text.

Boilerplate such as menus, footers and cookie notices appears as lines shared by many documents from
the same host. Only line hashes are shuffled, and they are aggregated map-side first, so large hosts
and very frequent lines do not cause task skew.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    to_json,
    transform,
    when,
    xxhash64,
)

from swipelens.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    split_words,
    segment_sums,
)
from swipelens.llm.batches import MEGABYTE, Columns, with_computed_columns
from swipelens.llm.corpus import (
    WORD,
    digest,
    pack_row,
    read_documents,
    unpack_row,
    sanitize_text,
    word_count,
)
from swipelens.llm.storage import Lookup, stored
from swipelens.scratch import temporary_tables

SYMBOL = r"[#*$%&|<>]"
STATISTIC_COLS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
FILTER_RESULT_COLS = "base_failed", "kept", "n_removed_lines", "n_removed_words"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality filters.

    A line is removed if it appears in more than ``max_line_documents`` documents from its host, or
    in at least three that make up more than ``max_line_share`` of the host's documents. A document
    fails the base filter if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. It is also rejected if boilerplate
    removal drops more than ``max_removed_percent`` of its words.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.25
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 60

    def assess(self, docs: DataFrame, host_column: str = "source") -> DataFrame:
        """Add or overwrite ``STATISTIC_COLS``, ``FILTER_RESULT_COLS`` and ``cleaned_text``.

        Lines are compared by their lowercased letters, with all digit runs treated as equal; lines
        without letters or digits are always kept. Null hosts form their own group. Null text is
        treated as empty and fails. Documents are identified by ``doc_id`` and text, so duplicate
        rows count once. Copies with different ids count separately and can cause each other's
        lines to be removed as boilerplate, so deduplicate first.
        """
        host_key = to_json(array(col(host_column).cast("string")))
        doc_key = concat_ws(
            " ", col("doc_id").cast("string"), host_key, sanitize_text()
        )
        keyed_docs = docs.select(
            pack_row(),
            sanitize_text().alias("text"),
            xxhash64(host_key).alias("host"),
            digest(doc_key).alias("document"),
        )
        with temporary_tables(docs.sparkSession) as keep_table:
            removals = self._removals(keyed_docs)
            keep_table(removals.table)

        schema = ", ".join(f"{name} bigint" for name in STATISTIC_COLS)
        with_stats = with_computed_columns(
            removals.onto(keyed_docs),
            col("text"),
            _compute_text_statistics,
            schema,
            MEGABYTE,
        )
        with_lines = with_stats.withColumns(
            {"lines": split("text", "\n"), "removed": coalesce("removed", array())}
        )
        retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        exceeds_removal_limit = (
            100 * col("n_removed_words") > self.max_removed_percent * n_words
        )
        assessed = with_lines.withColumns(
            {
                "base_failed": (n_words < self.min_words) | is_repetitive,
                "n_removed_lines": size("removed").cast("bigint"),
                "n_removed_words": word_count(_join_lines(col("removed"))),
                "cleaned_text": _join_lines(retained_indices),
            }
        ).withColumn("kept", ~col("base_failed") & ~exceeds_removal_limit)
        return unpack_row(
            assessed, *STATISTIC_COLS, *FILTER_RESULT_COLS, "cleaned_text"
        )

    def _removals(self, docs: DataFrame) -> Lookup:
        """Build a lookup of the line indices to remove, keyed by document."""
        normalized_text = regexp_replace(lower("text"), r"[^\p{L}\p{M}\p{N}\n]+", "")
        exploded_lines = posexplode(
            split(regexp_replace(normalized_text, "[0-9]+", "0"), "\n")
        )
        line_hash = when(col("col") != "", xxhash64("host", "col")).alias("line")
        lines = stored(
            docs.select("*", exploded_lines).select(
                "document", "host", "pos", line_hash
            )
        )

        docs_by_host = lines.where(col("pos") == 0).groupBy("host")
        host_sizes = Lookup.store(
            docs_by_host.agg(count_distinct("document").alias("size")), "host"
        )
        lines = lines.where(isnotnull("line"))
        line_counts = lines.groupBy("host", "line").agg(
            count_distinct("document").alias("holders")
        )
        doc_frequency = col("holders")
        candidate_lines = stored(
            line_counts.where(doc_frequency > min(self.max_line_documents, 2))
        )
        threshold = least(
            lit(self.max_line_documents), self.max_line_share * col("size")
        )
        frequent_lines = (
            host_sizes.onto(candidate_lines)
            .where(doc_frequency > threshold)
            .select("line", "holders")
        )

        boilerplate = (
            Lookup.store(frequent_lines, "line")
            .onto(lines)
            .where(doc_frequency.isNotNull())
        )
        removals = boilerplate.groupBy("document").agg(
            collect_set("pos").alias("removed")
        )
        return Lookup.store(removals, "document")


def _join_lines(indices: Column) -> Column:
    return array_join(transform(indices, lambda i: col("lines")[i]), "\n")


def _compute_text_statistics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    word_stats = pc.utf8_length(words.distinct), pc.count_substring_regex(
        words.distinct, SYMBOL
    )
    return (
        np.diff(words.offsets),
        *(
            segment_sums(values.to_numpy()[words.codes], words.offsets)
            for values in word_stats
        ),
        _count_duplicate_lines(texts),
        segment_sums(
            _in_repeated_trigram(words.codes, parent_indices(words.offsets)),
            words.offsets,
        ),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    offsets = lengths_to_offsets(list_lengths(lines_per_text))
    lines = lines_per_text.flatten()
    codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(
        _factorize_pairs(parent_indices(offsets), codes)
    ).duplicated()
    return segment_sums(
        is_duplicate & np.asarray(pc.match_substring_regex(lines, WORD)), offsets
    )


def _in_repeated_trigram(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    text_word_codes = _factorize_pairs(texts, codes)
    trigrams = _factorize_pairs(
        _factorize_pairs(text_word_codes[:-2], text_word_codes[1:-1]),
        text_word_codes[2:],
    )
    # A trigram that crosses a text boundary has codes from both texts, so it is always unique.
    repeated_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(codes), bool)
    for shift in range(3):
        mask[repeated_starts + shift] = True
    return mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return pd.factorize(
        first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    )[0]


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filters, with per-source boilerplate removal."""
    assessed = QualityRules().assess(read_documents(spark, data_dir))
    return assessed.select("doc_id", *STATISTIC_COLS, *FILTER_RESULT_COLS)
