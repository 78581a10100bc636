"""Min-max and standard scaling, fitted on training rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from swipelens.learning.periods import TRAINING_END, is_before
from swipelens.operators.selection import alias_columns
from swipelens.scratch import new_scratch_path
from swipelens.sources.files import write_json
from swipelens.sources.tables import LABEL, ROW_ID, TIME, read_transactions

MIN_MAX, STANDARD = "minmax", "standard"


@dataclass(frozen=True)
class Scaler:
    """Feature scaler holding each column's ``min``, ``max``, ``mean`` and population ``std``."""

    statistics: Mapping[str, Mapping[str, float | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Scaler":
        aggregates = {"min": F.min, "max": F.max, "mean": avg, "std": stddev_pop}
        summaries = {
            column: struct(
                *(agg_fn(column).alias(name) for name, agg_fn in aggregates.items())
            )
            for column in columns
        }
        return cls(
            train_df.agg(*alias_columns(summaries)).first().asDict(recursive=True)
        )

    def scaled(self, column: str, method: str, value: Column | None = None) -> Column:
        """Scale a value without clipping. Columns that were constant in training are only shifted."""
        offset = self.statistics[column]["min" if method == MIN_MAX else "mean"]
        value = col(column).cast("double") if value is None else value
        return (value - lit(offset)) / self.unit(column, method)

    def unit(self, column: str, method: str | None) -> float:
        """Return the scaling divisor: the range or ``std``, or 1 if unscaled or constant."""
        stats = self.statistics[column]
        if method is None or stats["min"] == stats["max"]:
            return 1.0
        return float(stats["max"] - stats["min"]) if method == MIN_MAX else stats["std"]


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit min-max and standard scaling on the training set and apply both to all complete rows."""
    columns = ["amt", "lat", "long", "city_pop"]
    complete_df = read_transactions(spark, data_dir).dropna(subset=[TIME, *columns])
    scaler = Scaler.fit(complete_df.filter(is_before(TRAINING_END)), columns)
    write_json(spark, scaler.statistics, new_scratch_path(spark, "scaler"))
    return complete_df.select(
        ROW_ID,
        LABEL,
        is_before(TRAINING_END).alias("is_training"),
        *(
            scaler.scaled(column, method).alias(f"{column}_{method}")
            for method in (MIN_MAX, STANDARD)
            for column in columns
        ),
    )
