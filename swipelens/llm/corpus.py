"""Readers for the corpus tables, and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
)

from swipelens.functions.numbers import null_to_false
from swipelens.sources.tables import table_path

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_document_schema(spark.read.parquet(table_path(data_dir, "documents")))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def to_document_schema(df: DataFrame) -> DataFrame:
    """Select, order and cast columns to match the documents table schema."""
    return df.select(*(col(name).cast(dtype) for name, dtype in DOCUMENT_TYPES.items()))


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name clashes with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any of the same name."""
    names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def sanitize_text(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("bigint")


def digest(content: Column) -> Column:
    """Return a 16-byte content hash for use as a join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes (CRC-32) to the given fold. A null id is in no fold."""
    return null_to_false(crc32(col("doc_id").cast("string")) % num_folds == fold)
