"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

Each source is assigned a target size, and each document an expected copy count proportional to its
importance. The integer part is always included. For the fractional part, documents are ranked by
the ratio of random odds to inclusion odds, and the lowest ratios are sampled. The sample size is
fixed in advance, in the same unit as the target, so every source ends up within half a document of
its target.

Only DataFrame operations are used. Texts are never shuffled, and large sources are ranked in
slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from swipelens.functions.numbers import finite_or_null, flag, null_to_zero
from swipelens.llm.corpus import (
    pack_row,
    read_documents,
    unpack_row,
    sanitize_text,
    word_count,
)
from swipelens.llm.storage import Lookup, stored, store_with_metrics
from swipelens.operators.running import Sum, with_running_aggregates
from swipelens.operators.slices import Slices
from swipelens.scratch import temporary_tables

DEFAULT_WEIGHTS = (3, 1, 2)

_SAMPLE_ORDER = ["odds_ratio", "row_number"]


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in ``text``; 0 for a null text."""
    return docs.withColumn("size", word_count(sanitize_text()))


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Assign weights round-robin to the sources in code-point order, nulls last."""
    source_names = docs.select(col("source").cast("string")).distinct()
    sources, metrics = store_with_metrics(
        source_names.withColumn("unnamed", flag(isnull("source")))
    )
    slices = Slices.fit(sources, [], ["unnamed", "source"], metrics["rows"])
    weights = lit([float(weight) for weight in weight_cycle])
    return with_running_aggregates(sources, slices, {"place": Sum(lit(1))}).select(
        "source", weights[col("place") % len(weight_cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count in the mix from its ``doc_id``, ``source`` and ``size``.

    ``budget`` times the total size is allocated in proportion to the ``weight`` of each ``source``
    in ``weights``. Targets are capped at ``max_copies`` times the source's size, and the excess is
    redistributed to the other sources. Null counts as a source, and sources without a positive
    weight get no allocation. ``importance`` defaults to the bit length of the size, which slightly
    favors full articles over short fragments, and falls back to 1 if it is not a positive number.

    Returns each row once, adding or overwriting ``source_size``, ``target``, ``copies`` and
    ``taken`` (copies times size). Rows with a null or non-positive size are never sampled. Rows
    with the same id and size are adjacent in the ranking, and as many as fit are sampled.
    """
    size = greatest(col("size").cast("bigint"), lit(0))
    raw_importance = finite_or_null(
        (length(F.bin(size)) if importance is None else importance).cast("double")
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5
    ) / 2.0**52
    prepared_docs, metrics = store_with_metrics(
        docs.select(
            pack_row(),
            _source_join_key(),
            size.alias("size"),
            when(raw_importance > 0, raw_importance).otherwise(1.0).alias("importance"),
            (uniform_draw / (1 - uniform_draw)).alias("random_odds"),
            monotonically_increasing_id().alias("row_number"),
        ),
        size=F.sum("size"),
    )
    expected_copies = least(col("level") * col("importance"), lit(float(max_copies)))
    base_copies = when(col("size") > 0, floor(expected_copies)).otherwise(0)
    inclusion_prob = when(col("size") > 0, expected_copies - base_copies)
    odds_ratio = try_divide(col("random_odds") * (1 - inclusion_prob), inclusion_prob)

    with temporary_tables(docs.sparkSession) as keep_table:
        strata = stored(
            prepared_docs.groupBy("source", "importance").agg(
                F.sum("size").alias("size")
            )
        )
        targets = _compute_target_sizes(
            strata, weights, budget * (metrics["size"] or 0), max_copies
        )
        plan = Lookup.store(
            _build_sampling_plan(strata, targets, max_copies, base_copies), "source"
        )
        scored_docs = plan.onto(prepared_docs).withColumn("odds_ratio", odds_ratio)
        cutoffs = Lookup.store(
            _find_sample_cutoffs(scored_docs.drop("row"), metrics["rows"]), "source"
        )
        keep_table(plan.table)
        keep_table(cutoffs.table)

    copies = base_copies + flag(
        isnotnull("odds_ratio") & (struct(*_SAMPLE_ORDER) <= col("last_drawn"))
    )
    with_copies = cutoffs.onto(scored_docs, source=prepared_docs).withColumns(
        {"copies": copies.cast("int"), "taken": copies * col("size")}
    )
    return unpack_row(with_copies, "source_size", "target", "copies", "taken")


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a one-based ``copy`` number."""
    copy_number = explode(sequence(lit(1), "copies"))
    return mixed_docs.filter(col("copies") > 0).withColumn("copy", copy_number)


def _source_join_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return concat_ws(":", lit("source"), col("source").cast("string")).alias("source")


def _compute_target_sizes(
    strata: DataFrame, weights: DataFrame, total_target: float, max_copies: int
) -> Lookup:
    weight = finite_or_null(F.sum("weight").cast("double")).alias("weight")
    positive_weights = (
        weights.groupBy(_source_join_key()).agg(weight).filter(col("weight") > 0)
    )
    sources = (
        strata.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "source", "left")
        .withColumns(
            {"cap": col("source_size") * float(max_copies), "target": lit(total_target)}
        )
    )
    scale = _solve_capped_scale(sources, []).first()["level"] or 0.0
    target = least("cap", null_to_zero(col("weight") * scale)).alias("target")
    return Lookup.store(sources.select("source", "source_size", target), "source")


def _build_sampling_plan(
    strata: DataFrame, targets: Lookup, max_copies: int, base_copies: Column
) -> DataFrame:
    """Compute each source's copies per unit of importance and size to sample after base copies."""
    allocation_columns = {
        "cap": col("size") * float(max_copies),
        "weight": expr("size * importance"),
    }
    weighted_strata = targets.onto(strata).withColumns(allocation_columns)
    scales = Lookup.store(_solve_capped_scale(weighted_strata, ["source"]), "source")
    return (
        scales.onto(weighted_strata, source=strata)
        .withColumn("level", null_to_zero(col("level")))
        .groupBy("source", "source_size", "target", "level")
        .agg((col("target") - F.sum(base_copies * col("size"))).alias("sample_size"))
    )


def _solve_capped_scale(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find the smallest ``level`` where the sum of ``min(cap, level * weight)`` reaches ``target``.

    Uses water-filling: rows reach their caps in order of ``cap / weight``. Treating a prefix of the
    rows as capped and the rest as unbounded gives a lower bound on the level. The bound is exact
    for one such prefix, so the largest candidate is the solution.
    """
    breakpoints, metrics = store_with_metrics(
        df.filter(col("weight") > 0)
        .groupBy(*group_keys, "target", expr("cap / weight").alias("full_at"))
        .agg(F.sum("cap").alias("cap"), F.sum("weight").alias("weight"))
    )
    breakpoints = breakpoints.withColumn("latest_first", -col("full_at"))
    candidates = with_running_aggregates(
        breakpoints,
        Slices.fit(breakpoints, group_keys, ["latest_first"], metrics["rows"]),
        before={"later_caps": Sum("cap"), "later_weights": Sum("weight")},
        overall={"all_caps": Sum("cap")},
    )
    scale = expr("(target - (all_caps - later_caps - cap)) / (later_weights + weight)")
    return candidates.groupBy(*group_keys).agg(
        greatest(F.max(scale), lit(0.0)).alias("level")
    )


def _find_sample_cutoffs(scored_docs: DataFrame, n_rows: int) -> DataFrame:
    """Find each source's ranking cutoff, where the cumulative size is closest to ``sample_size``."""
    candidates = scored_docs.filter(isnotnull("odds_ratio"))
    slices = Slices.fit(candidates, ["source"], _SAMPLE_ORDER, n_rows)
    return (
        with_running_aggregates(candidates, slices, {"ahead": Sum("size")})
        .filter(expr("ahead + size / 2 < sample_size"))
        .groupBy("source")
        .agg(F.max(struct(*_SAMPLE_ORDER)).alias("last_drawn"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    doc_sizes = with_word_counts(docs).select("doc_id", "source", "size")
    mixed_docs = mix_sources(doc_sizes, assign_round_robin_weights(docs))
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
