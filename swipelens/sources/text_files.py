"""CSV and JSON readers that detect each file's layout and fail fast on malformed input."""

import re
import string
from functools import reduce
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    trim,
    when,
)

from swipelens.sources.messages import with_json_array

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

Layouts = list[tuple[tuple, list[str]]]

_FILE = "_metadata.file_path"
_BLOCK_START = "_metadata.file_block_start"
# This separator never appears unescaped in JSON, so each file is parsed in memory as one line.
# With ``multiLine``, Spark would re-read the file for every number it parses as a string.
_WHOLE_FILE_OPTIONS = {"multiLine": False, "lineSep": "\x1e"}


def read_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files as string columns, resolving column names from each file's own header.

    A record with too few or too many fields is an error. Files are split across tasks unless they
    contain quoted line breaks, which make them non-splittable.
    """
    line = col("value")
    quote_count = length(line) - length(replace(line, lit(options.get("quote", '"'))))
    layouts = _group_files_by_layout(
        spark.read.text(path).filter(trim(line) != ""),
        _first_by_position(line),
        bool_or(quote_count % 2 == 1),
    )
    # With column pruning enabled, Spark would not validate each record's field count.
    read_options = CSV_OPTIONS | {"mode": "FAILFAST", "columnPruning": False} | options
    dfs = []
    for (_, is_multiline), files in layouts:
        schema = spark.read.options(**read_options).csv(files[0]).schema
        dfs.append(
            spark.read.options(**{"multiLine": is_multiline} | read_options).csv(
                files, schema
            )
        )
    return _union_by_name(spark, dfs)


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None, **options: str
) -> DataFrame:
    """Read records from JSON array or JSON Lines files, inferring primitives as strings.

    Each array is parsed by a single task, so very large inputs should use JSON Lines.
    """
    dfs = []
    for (is_array,), files in _detect_json_layouts(spark, path):
        read_options = {"mode": "FAILFAST", "primitivesAsString": True} | options
        if is_array:
            read_options |= _WHOLE_FILE_OPTIONS
        dfs.append(spark.read.options(**read_options).json(files, schema))
    return (
        _union_by_name(spark, dfs)
        if dfs or not schema
        else spark.createDataFrame([], schema)
    )


def _detect_json_layouts(spark: SparkSession, path: str) -> Layouts:
    """Group files by layout: a single JSON array or JSON Lines.

    Validating an array requires a whole-file read. If the largest file is an array, that read can
    cover all files and detect their layouts too. Otherwise, a chunked scan first identifies the
    JSON Lines files, which may not fit in memory.
    """
    if _largest_file_is_array(spark, path):
        return _require_one_array(spark, [path])
    layouts = _group_files_by_layout(
        spark.read.text(path, lineSep="{"), _first_by_position(_starts_with_array())
    )
    for (is_array,), files in layouts:
        if is_array:
            _require_one_array(spark, files)
    return layouts


def _largest_file_is_array(spark: SparkSession, path: str) -> bool:
    """Check whether the largest file is a JSON array, using only the listing and its first chunk.

    Returns False for mixed file extensions: compression may differ, so sizes are not comparable.
    """
    listing = spark.read.format("binaryFile").load(path)
    sizes = dict(listing.select(_FILE, "_metadata.file_size").collect())
    if len({PurePosixPath(file).suffix for file in sizes}) != 1:
        return False
    chunks = spark.read.text(_escape_glob(max(sizes, key=sizes.get)), lineSep="{")
    # A single task stops at the first chunk; tasks for later splits would each scan to their end.
    first_chunk = chunks.filter(col(_BLOCK_START) == 0).coalesce(1).limit(1)
    return any(
        is_array
        for (is_array,), _ in _group_files_by_layout(
            first_chunk, _first_by_position(_starts_with_array())
        )
    )


def _strip_bom() -> Column:
    return ltrim("value", lit("\ufeff"))


def _starts_with_array() -> Column:
    return ltrim(_strip_bom(), lit(string.whitespace)).startswith("[")


def _first_by_position(value: Column) -> Column:
    return min_by(value, "position")


def _group_files_by_layout(chunks: DataFrame, *layout_aggs: Column) -> Layouts:
    """Group files by their ``layout_aggs`` values, collecting only one row per file."""
    position = struct(_BLOCK_START, monotonically_increasing_id())
    indexed_df = chunks.select(
        "value", col(_FILE).alias("file"), position.alias("position")
    )
    return _group_by_traits(indexed_df.groupBy("file").agg(*layout_aggs).collect())


def _require_one_array(spark: SparkSession, files: list[str]) -> Layouts:
    """Group files by JSON layout, requiring each array file to hold exactly one complete array.

    Spark's reader would silently ignore any content after the first array.
    """
    contents_df = spark.read.text(files, wholetext=True).select(
        "value", col(_FILE).alias("file"), _starts_with_array().alias("is_array")
    )
    array_json = when(col("is_array"), _strip_bom())
    parsed_df = with_json_array(contents_df, "records", array_json, "any_member string")
    file_checks = parsed_df.select(
        "file", "is_array", isnotnull("records").alias("sound")
    ).collect()
    if malformed_files := [
        row.file for row in file_checks if row.is_array and not row.sound
    ]:
        raise ValueError(
            f"Cannot load {malformed_files[0]}: it is not one complete array of records"
        )
    return _group_by_traits([(row.file, row.is_array) for row in file_checks])


def _group_by_traits(file_layouts: list[tuple]) -> Layouts:
    layouts: dict[tuple, list[str]] = {}
    for file, *layout in sorted(file_layouts):
        layouts.setdefault(tuple(layout), []).append(_escape_glob(file))
    return list(layouts.items())


def _escape_glob(file_uri: str) -> str:
    """Convert a file URI to a glob pattern that matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file_uri))


def _union_by_name(spark: SparkSession, dfs: list[DataFrame]) -> DataFrame:
    empty_df = spark.range(0).select()
    return reduce(lambda acc, df: acc.unionByName(df, True), dfs or [empty_df])
