"""Apply vectorised functions to texts in Arrow chunks of bounded size.

Texts are never split, so a task needs memory for one chunk or its longest text, whichever is larger.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Add or replace columns with the result of applying ``func`` to chunks of ``input_col``."""
    spark_schema = _configure_and_parse_schema(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_chunks(
            (pa.record_batch({"source": arr}) for arr in arrays), chunk_bytes
        ):
            yield to_record_batch(func(chunk["source"]), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its output.
    results = arrow_udf(run, spark_schema).asNondeterministic()(input_col)
    struct_col = f"results_{uuid.uuid4().hex}"
    output_cols = {name: col(struct_col)[name] for name in spark_schema.names}
    return df.withColumn(struct_col, results).withColumns(output_cols).drop(struct_col)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each chunk of the DataFrame. It may return any number of rows."""
    spark_schema = _configure_and_parse_schema(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(func(chunk), arrow_schema)
            for chunk in _iter_chunks(batches, chunk_bytes)
        )

    return df.mapInArrow(run, spark_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for limiting group size."""
    spark_schema = _configure_and_parse_schema(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_record_batch(func(group), arrow_schema)), spark_schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(2 * MEGABYTE))


def _configure_and_parse_schema(spark: SparkSession, schema: str) -> StructType:
    limit_arrow_batch_size(spark)
    return StructType.fromDDL(schema)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = 1 + len(batch) * chunk_bytes // (4 * batch.nbytes + 1)
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= chunk_bytes:
                chunk = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield chunk
    if buffer:
        yield pa.concat_batches(buffer)
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
