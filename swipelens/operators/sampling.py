"""Exact-size random samples and splits that do not depend on row order or partitioning.

Each row's random value is a hash of its unique ID. Selecting the k rows with the lowest hashes
gives a uniform sample without replacement that is deterministic across task retries.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from swipelens.operators.lookup import join_lookup
from swipelens.operators.selection import first_per_key, top_k
from swipelens.scratch import materialize

SEED = 42
SAMPLE_NO = "sample_no"

# Number of low-order hash bits ignored in each radix selection pass.
_SEARCH_SHIFTS = (52, 40, 28, 16, 4, 0)


def draw(id_col: str, salt: str | Column, seed: int) -> Column:
    """Return a uniform 64-bit row hash. It is one-to-one on 64-bit IDs, so there are no ties."""
    return xxhash64(lit(seed), lit(salt), col(id_col).cast("long"))


def sample_rows(
    df: DataFrame, sample_size: int, id_col: str, seed: int = SEED
) -> DataFrame:
    """Return a small random sample, with row numbers in ``SAMPLE_NO``."""
    return top_k(df, sample_size, [draw(id_col, "sample", seed)], SAMPLE_NO)


def draw_repeated_samples(
    df: DataFrame,
    by: Sequence[str],
    num_samples: int,
    sample_size: int,
    id_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Draw independent samples of ``sample_size`` rows per group, identified by ``SAMPLE_NO``.

    Rows are filtered by a hash threshold before the shuffle. On average ``2 * sample_size + 200``
    rows pass, so the probability of an undersized sample is below 1e-80.
    """
    if by:
        group_sizes_df = materialize(df.groupBy(*by).agg(count("*").alias("_rows")))
        with_size_df = join_lookup(df, group_sizes_df, by, id_col)
    else:
        with_size_df = df.withColumn("_rows", lit(df.count()))
    replicated_df = with_size_df.withColumn(
        SAMPLE_NO, explode(sequence(lit(1), lit(num_samples)))
    )
    row_hash = draw(id_col, col(SAMPLE_NO), seed)
    candidates_df = replicated_df.filter(
        (row_hash / 2.0**64 + 0.5) * col("_rows") <= 2 * sample_size + 200
    )
    return first_per_key(
        candidates_df.drop("_rows"), [*by, SAMPLE_NO], [row_hash], sample_size
    )


def assign_stratified_splits(
    df: DataFrame,
    stratum_col: str,
    row_hash: Column,
    get_split_sizes: Callable[[Counter], Mapping[int, Sequence[int]]],
) -> Column:
    """Return an expression that assigns each stratum's rows to numbered splits of exact sizes.

    ``get_split_sizes`` receives the row count per stratum and returns the sizes of splits
    0, 1, ... for each; the remaining rows form a final split. The number of strata must be small.
    Input rows are not shuffled: each row's hash is compared with thresholds found by counting.
    """
    hashes_df = df.select(col(stratum_col).alias("stratum"), row_hash.alias("draw"))
    buckets = _count_cells(hashes_df, _SEARCH_SHIFTS[0])
    stratum_sizes = Counter()
    for bucket in buckets:
        stratum_sizes[bucket.stratum] += bucket.rows
    end_ranks = {
        stratum: list(accumulate(sizes))
        for stratum, sizes in get_split_sizes(stratum_sizes).items()
    }
    targets = {
        (stratum, rank)
        for stratum in end_ranks
        for rank in end_ranks[stratum]
        if 0 < rank < stratum_sizes[stratum]
    }
    thresholds = _draws_at_ranks(hashes_df, buckets, targets)

    def exceeds_rank(stratum: int, rank: int) -> Column:
        if (stratum, rank) in thresholds:
            return (row_hash > thresholds[stratum, rank]).cast("int")
        return lit(int(rank == 0))

    split_index = lit(None).cast("int")
    for stratum in end_ranks:
        num_exceeded = sum(
            (exceeds_rank(stratum, rank) for rank in end_ranks[stratum]), lit(0)
        )
        split_index = when(col(stratum_col) == stratum, num_exceeded).otherwise(
            split_index
        )
    return split_index


def _count_cells(hashes_df: DataFrame, shift: int) -> list[Row]:
    buckets_df = hashes_df.groupBy(
        "stratum", shiftright("draw", shift).alias("prefix")
    ).agg(
        count("*").alias("rows"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    return sorted(buckets_df.collect())


def _draws_at_ranks(
    hashes_df: DataFrame, buckets: list[Row], targets: set[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Find the hash at each ``(stratum, rank)`` target using radix selection.

    Each pass narrows every rank to one of at most 4096 buckets.
    """
    resolved = {}
    pending = {target: (target[1], -(2**63), 2**63 - 1) for target in targets}
    shifts = iter(_SEARCH_SHIFTS[1:])
    while pending:
        for target, (rank, low, high) in list(pending.items()):
            for bucket in buckets:
                if bucket.stratum == target[0] and low <= bucket.low <= high:
                    if rank <= bucket.rows:
                        break
                    rank -= bucket.rows
            pending[target] = (rank, bucket.low, bucket.high)
            if rank in (1, bucket.rows):
                resolved[target] = bucket.low if rank == 1 else bucket.high
                del pending[target]
        if pending:
            in_pending_range = lit(False)
            for _, low, high in pending.values():
                in_pending_range |= col("draw").between(low, high)
            buckets = _count_cells(hashes_df.filter(in_pending_range), next(shifts))
    return resolved
