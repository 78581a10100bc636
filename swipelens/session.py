"""SparkSession creation and library tuning settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.swipelens.minSliceRows"
BROADCAST_BYTES = "spark.swipelens.broadcastBytes"

_DEFAULT_SETTINGS = {
    # The JVM does not JIT-compile larger methods, halving the speed of wide feature projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Required to parse JSON with duplicate keys as a variant.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "swipelens", **config: str) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts come from spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return apply_default_settings(
        SparkSession.builder.appName(app_name)
        .config(map=defaults | config)
        .getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the library defaults to any unset config keys and return the session."""
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a group is worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "20000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
