"""Class rebalancing and stratified splits, with exact sizes and deterministic sampling."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, least, lit, sequence, when

from swipelens.operators.sampling import SEED, draw, assign_stratified_splits
from swipelens.scratch import new_scratch_path
from swipelens.sources.files import export
from swipelens.sources.tables import LABEL, ROW_ID, is_fraud, is_labelled, read_labelled

SPLIT_COL = "split_name"
LEGITIMATE, FRAUD = 0, 1
LEGITIMATE_PER_FRAUD = 5
# When fraud is very rare, copies are generated in blocks of this size, spread across tasks.
COPY_BLOCK_SIZE = 1024


def count_by_class(labelled_df: DataFrame) -> Counter:
    return Counter(dict(labelled_df.groupBy(LABEL).count().collect()))


def balanced_weights(counts: Counter) -> dict[int, float]:
    """Compute class weights that give both classes the same total weight."""
    return {
        label: counts.total() / (2 * counts[label]) for label in (LEGITIMATE, FRAUD)
    }


def row_weight(class_weights: Mapping[int, float]) -> Column:
    """Return each row's class weight, defaulting to 1 for a class without one."""
    fraud, legitimate = (
        float(class_weights.get(label, 1)) for label in (FRAUD, LEGITIMATE)
    )
    return when(is_fraud(), fraud).otherwise(legitimate)


def undersampling_filter(
    labelled_df: DataFrame, ratio: int = LEGITIMATE_PER_FRAUD, seed: int = SEED
) -> Column:
    """Build a filter that keeps all fraud rows and ``ratio`` random legitimate rows for each."""

    def get_split_sizes(counts: Counter) -> dict[int, list[int]]:
        return {FRAUD: [], LEGITIMATE: [ratio * counts[FRAUD]]}

    return (
        assign_stratified_splits(
            labelled_df, LABEL, draw(ROW_ID, "undersample", seed), get_split_sizes
        )
        == 0
    )


def undersample(
    labelled_df: DataFrame, ratio: int = LEGITIMATE_PER_FRAUD, seed: int = SEED
) -> DataFrame:
    return labelled_df.filter(undersampling_filter(labelled_df, ratio, seed))


def oversample(labelled_df: DataFrame, seed: int = SEED) -> tuple[DataFrame, Column]:
    """Oversample fraud to match the legitimate class; return the rows and a copy-count column.

    Every fraud row gets the same base number of copies, and a random subset gets one extra.
    """
    counts = count_by_class(labelled_df)
    base_copies, remainder = (
        divmod(max(counts.values()), counts[FRAUD]) if counts[FRAUD] else (1, 0)
    )
    split_index = assign_stratified_splits(
        labelled_df,
        LABEL,
        draw(ROW_ID, "oversample", seed),
        lambda _: {FRAUD: [remainder]},
    )
    copies = when(is_fraud(), base_copies + 1 - split_index).otherwise(1).cast("long")

    blocks_df = labelled_df.withColumn(
        "_from", explode(sequence(lit(1), copies, lit(COPY_BLOCK_SIZE)))
    )
    if base_copies >= COPY_BLOCK_SIZE:
        blocks_df = blocks_df.repartition(ROW_ID, "_from")
    copy_indices = sequence("_from", least(col("_from") + COPY_BLOCK_SIZE - 1, copies))
    return (
        blocks_df.withColumn("_copy", explode(copy_indices)).drop("_from", "_copy"),
        copies,
    )


def stratified_split(
    df: DataFrame, fractions: Mapping[str, float], seed: int = SEED
) -> DataFrame:
    """Add ``SPLIT_COL``, splitting each class by ``fractions``. Unlabelled rows get null.

    The last split absorbs any rounding remainder.
    """
    leading_fractions = list(fractions.values())[:-1]
    split_index = assign_stratified_splits(
        df.filter(is_labelled()),
        LABEL,
        draw(ROW_ID, "split", seed),
        lambda counts: {
            label: [round(n * frac) for frac in leading_fractions]
            for label, n in counts.items()
        },
    )
    return df.withColumn(SPLIT_COL, get(lit(list(fractions)), split_index))


def stratified_folds(labelled_df: DataFrame, n_folds: int, seed: int = SEED) -> Column:
    """Return each row's zero-based fold index. Fold sizes within a class differ by at most one."""
    return assign_stratified_splits(
        labelled_df,
        LABEL,
        draw(ROW_ID, "fold", seed),
        lambda counts: {
            label: [(n + i) // n_folds for i in range(n_folds - 1)]
            for label, n in counts.items()
        },
    )


def undersample_legitimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all fraud rows and five random legitimate rows for each; flag the rows kept."""
    labelled_df = read_labelled(spark, data_dir)
    is_sampled = undersampling_filter(labelled_df)
    export(labelled_df.filter(is_sampled), new_scratch_path(spark, "undersampled"))
    return labelled_df.select(ROW_ID, LABEL, is_sampled.alias("kept"))


def oversample_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dataset balanced by oversampling fraud and return each row's copy count."""
    labelled_df = read_labelled(spark, data_dir)
    balanced_df, copies = oversample(labelled_df)
    export(balanced_df, new_scratch_path(spark, "oversampled"))
    return labelled_df.select(ROW_ID, LABEL, copies.alias("copies"))
