"""An exact self-join of texts by the Jaccard similarity of their word shingles.

Texts of similar size are compared in tiles. Within a tile, each shingle set is hashed into a
bitmap, and the Hamming distance between two bitmaps gives an upper bound on the sets' overlap
(Sandes, Teodoro and Melo, 2020). Candidate pairs that pass this filter are verified by intersecting
their sorted arrays. Three lossless optimizations reduce the number of tiles: exact duplicates are
collapsed, tiles are built only within the blocks from ``blocking``, and the dense core of a large
block is linked using the bound in ``cliques``.

The cost is linear in the corpus size plus, per block, the number of distinct texts times the number
outside its core, distributed over tiles of bounded size. Shingles are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from swipelens.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
)
from swipelens.llm.batches import Columns, with_computed_columns
from swipelens.llm.blocking import (
    SHINGLE_STATS_SCHEMA,
    build_candidate_blocks,
    min_overlap,
    take_census,
)
from swipelens.llm.cliques import clique_links, text_cliques, text_stars
from swipelens.llm.corpus import (
    digest,
    pack_row,
    read_documents,
    unpack_row,
    sanitize_text,
)
from swipelens.llm.linking import (
    Pairs,
    compare_pairs_in_tiles,
    group_exact_duplicates,
    label_duplicates,
    with_components,
)
from swipelens.llm.shingles import shingle_sets
from swipelens.llm.storage import Lookup, stored, store_with_metrics
from swipelens.scratch import temporary_tables


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ASCII letters are lowercased, and a text shorter than ``width`` words is a single shingle. Null
    texts and texts with no words never match, not even each other. Every row is a separate
    document, so duplicate rows are linked. The tile sizes bound memory and never affect results.
    """

    width: int = 5
    threshold: float = 0.8
    tile_texts: int = 512
    tile_shingles: int = 1 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and up to 1"
            )

    def link(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        ``component_id`` is the smallest id in the connected component, and is null only if all its
        ids are null. ``n_links`` is the number of other rows directly linked to the row.
        """
        stats, duplicates = self._find_duplicates(docs, count_links=True)
        labelled = with_components(stats.drop("repeated"), "doc_id", duplicates)
        return labelled.select("doc_id", "n_shingles", "component_id", "n_links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component, the one with the smallest id, with all columns."""
        _, duplicates = self._find_duplicates(docs, count_links=False)
        rows = duplicates.onto(
            docs.select(pack_row(), digest(sanitize_text()).alias("digest"))
        )
        order = struct(isnull("row.doc_id"), "row.doc_id", xxhash64(to_json("row")))
        deduped = (
            rows.filter("leads")
            .groupBy("digest")
            .agg(min_by("row", order).alias("row"))
        )
        return unpack_row(
            rows.filter(isnull("leads")).select("row").union(deduped.select("row"))
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _find_duplicates(
        self, docs: DataFrame, count_links: bool
    ) -> tuple[DataFrame, Lookup]:
        """Return per-document shingle statistics and a lookup of duplicates.

        If ``count_links`` is false, components are still exact but ``n_links`` may be too high.
        """
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        texts = texts.withColumn("digest", digest(col("text")))
        with_stats = with_computed_columns(
            texts,
            col("text"),
            partial(take_census, width=self.width),
            SHINGLE_STATS_SCHEMA,
        )
        with temporary_tables(docs.sparkSession) as keep:
            stats, metrics = store_with_metrics(
                with_stats.drop("text"), shingles=F.sum("n_shingles")
            )
            non_empty = stats.filter(col("n_shingles") > 0)
            exact_groups = stored(
                group_exact_duplicates(non_empty, "doc_id", "n_shingles")
            )
            blocks = build_candidate_blocks(
                texts,
                stats,
                exact_groups,
                metrics["shingles"] or 0,
                self.width,
                self._ratio,
            )
            by_digest = Lookup.store(blocks.drop("first_id"), "digest")
            duplicates = label_duplicates(
                exact_groups, self._compare(texts, by_digest, count_links)
            )
            keep(duplicates.table)
            return keep(stats), duplicates

    def _compare(
        self, texts: DataFrame, blocks: Lookup, count_links: bool
    ) -> DataFrame:
        candidates = (
            blocks.onto(texts.drop("doc_id")).filter(isnotnull("block")).drop("digest")
        )
        shingle_fn = partial(_build_shingle_sets, width=self.width)
        sets = with_computed_columns(
            candidates.distinct(), col("text"), shingle_fn, "shingles array<bigint>"
        )
        sets = stored(sets.drop("text"))
        cliques = (text_cliques if count_links else text_stars)(
            sets, self._ratio, self.tile_texts
        )
        # Replicate each text to the lower size bands that could contain a match.
        size = col("n_shingles")
        bands = sequence(_size_band(min_overlap(size, self._ratio)), _size_band(size))
        banded = cliques.onto(sets).withColumn("band", explode(bands))
        banded = banded.withColumn("at_home", col("band") == _size_band(size))
        load = greatest(lit(2 / self.tile_texts), 2 * size / self.tile_shingles)
        loads = banded.select("block", "band", "clique", load.alias("load"))
        matches = compare_pairs_in_tiles(
            banded, loads, ["block", "band"], partial(_filter_by_jaccard, self._ratio)
        )
        return matches.union(clique_links(sets, cliques))


def overlap_bounds(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of each pair of sets.

    A bit set in only one of the two bitmaps implies a shingle that is in only one of the sets.
    """
    sizes = np.diff(offsets)
    n_bits = 64 * (int(sizes.max()) // 32 + 1)
    bits = np.zeros((len(sizes), n_bits), bool)
    bits[
        parent_indices(offsets), (hashes >> np.uint64(32)).view(np.int64) * n_bits >> 32
    ] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)

    hamming_distances = np.empty(len(left), np.int64)
    for start, end in pairwise(run_offsets(left).tolist()):
        diff_bits = bitmaps[right[start:end]] ^ bitmaps[left[start]]
        hamming_distances[start:end] = np.bitwise_count(diff_bits).sum(axis=1)
    return (sizes[left] + sizes[right] - hamming_distances) // 2


def _intersection_sizes(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    sets = to_list_array(hashes, offsets)
    overlaps = np.zeros(len(left), np.int64)
    for start, end in pairwise(run_offsets(left).tolist()):
        left_set = hashes[offsets[left[start]] : offsets[left[start] + 1]]
        if len(left_set):
            right_sets = sets.take(right[start:end])
            probes = right_sets.values.to_numpy()
            is_shared = (
                left_set.take(left_set.searchsorted(probes), mode="clip") == probes
            )
            overlaps[start:end] = segment_sums(is_shared, right_sets.offsets.to_numpy())
    return overlaps


def _diff_from_majority(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference with the shingles found in a majority of the sets.

    Pairwise symmetric differences are preserved, but near-duplicates shrink to just their edits.
    """
    distinct, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    set_ids = parent_indices(offsets)
    majority = 2 * counts >= len(offsets)
    in_majority = majority[codes]
    is_missing = np.ones((len(offsets) - 1, majority.sum()), bool)
    is_missing[set_ids[in_majority], np.cumsum(majority)[codes[in_majority]] - 1] = (
        False
    )
    missing_set_ids, missing_idx = np.nonzero(is_missing)
    set_ids = np.concatenate((set_ids[~in_majority], missing_set_ids))
    packed = np.sort(
        set_ids << 32
        | np.concatenate((codes[~in_majority], np.flatnonzero(majority)[missing_idx]))
    )
    return distinct[packed & 0xFFFFFFFF], np.searchsorted(
        packed >> 32, np.arange(len(offsets))
    )


def _filter_by_jaccard(
    ratio: Fraction, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Pairs:
    sizes = list_lengths(tile["shingles"])
    in_own_band = tile["at_home"].to_numpy(zero_copy_only=False)

    def filter_pairs(overlap: np.ndarray) -> Pairs:
        union = sizes[left] + sizes[right] - overlap
        meets_threshold = overlap * ratio.denominator >= union * ratio.numerator
        return left[meets_threshold], right[meets_threshold]

    # Skip pairs of two replicated texts; they are compared in the smaller text's own band.
    left, right = filter_pairs(
        np.minimum(sizes[left], sizes[right]) * (in_own_band[left] | in_own_band[right])
    )
    if not len(left):
        return left, right
    all_hashes = tile["shingles"].flatten().to_numpy().view(np.uint64)
    hashes, offsets = _diff_from_majority(all_hashes, lengths_to_offsets(sizes))
    size_delta = sizes - np.diff(offsets)
    for overlap_fn in (overlap_bounds, _intersection_sizes):
        overlap = (size_delta[left] + size_delta[right]) // 2 + overlap_fn(
            hashes, offsets, left, right
        )
        left, right = filter_pairs(overlap)
    return left, right


def _build_shingle_sets(texts: pa.Array, width: int) -> Columns:
    hashes, offsets = shingle_sets(texts, width)
    return [to_list_array(hashes.view(np.int64), offsets)]


def _size_band(size: Column) -> Column:
    return length(F.bin(size))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return JaccardJoin().link(read_documents(spark, data_dir))
