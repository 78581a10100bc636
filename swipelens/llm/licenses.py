"""License detection by matching digests of canonicalized text.

Canonicalization follows the SPDX matching guidelines: it lowercases the text, strips whitespace,
punctuation, comment markers, list numbers and copyright lines, and normalizes equivalent spellings.
The resulting digest is joined to the digests of known license texts. Whole documents, paragraphs
and lines are all looked up, so notices embedded in other text are detected too. Matching is exact:
a single changed word prevents a match.

Only DataFrame operations are used, and no text is shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count_if,
    get,
    inline_outer,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from swipelens.llm.corpus import digest, read_documents, sanitize_text
from swipelens.llm.known_licenses import LONG_TEXT_DIGESTS, iter_license_texts
from swipelens.llm.storage import Lookup

# Equivalent spellings in license texts, applied after spaces and hyphens have been stripped.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "https": "http",
    "copyrightowner": "copyrightholder",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "programme": "program",
    "merchantibility": "merchantability",
    "whilst": "while",
}

# Applied before stripping spaces and punctuation; otherwise "a GPL" would match "AGPL".
_INITIAL_REPLACEMENTS = {"&": "and", " a gpl": " the gpl"}
_COPYRIGHT_LINE = r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) *+\d{4})[^\n]*+"
_LIST_NUMBER = r"\(?\d[.)](?= ++\p{L})"
_LINE_PREFIX = rf"(?md)^[^\p{{L}}\p{{N}}©(\n]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_DECORATION = r"[^\p{L}\p{N}\n]++(?:(?<=\d\.)0(?!\d))?"
_VERSION_WORD = r"v(?:ersion)?(?=\n?\d)"


def canonicalize(text: Column) -> Column:
    """Convert text to its canonical form, preserving line breaks."""
    without_prefixes = regexp_replace(lower(text), _LINE_PREFIX, "")
    stripped = regexp_replace(
        _normalize_spellings(without_prefixes, _INITIAL_REPLACEMENTS), _DECORATION, ""
    )
    return _normalize_spellings(
        regexp_replace(stripped, _VERSION_WORD, ""), EQUIVALENT_SPELLINGS
    )


def build_catalogue(license_texts: DataFrame) -> DataFrame:
    """Compute a ``digest`` per ``license`` and ``text``, dropping empty canonical texts."""
    lines = split(canonicalize(sanitize_text()), "\n")
    digests = license_texts.select("license", _hash_lines(lines).alias("digest"))
    return digests.filter(col("digest") != digest(lit("")))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Build a catalogue from a directory of text files named by license, as published by SPDX."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt\z", "").alias("license")
    files = spark.read.text(directory, wholetext=True)
    return build_catalogue(files.select(license_id, col("value").alias("text")))


def default_catalogue(spark: SparkSession) -> DataFrame:
    license_ids, texts = zip(*iter_license_texts())
    license_texts = spark.createDataFrame(
        pa.table({"license": license_ids, "text": texts})
    )
    digests = [bytes.fromhex(value) for value in LONG_TEXT_DIGESTS.values()]
    long_text_table = pa.table({"license": list(LONG_TEXT_DIGESTS), "digest": digests})
    return build_catalogue(license_texts).union(spark.createDataFrame(long_text_table))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each ``text`` against a license catalogue, defaulting to the built-in one.

    Returns one row per document with ``doc_id``; ``whole_text_license``, set if the entire text
    matches; ``licenses``, a sorted array of all detected licenses; ``matches``, their zero-based
    line ranges; ``canonical_digest``, for grouping unknown texts; and ``n_rows``, the number of
    input rows with the same id and text. Text that is null or empty after canonicalization never
    matches. If two licenses have the same canonical text, the first by name is reported.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    deduplicated_catalogue = catalogue.groupBy("digest").agg(
        F.min("license").alias("license")
    )
    license_lookup = Lookup.store(deduplicated_catalogue, "digest")

    segments = license_lookup.onto(_hash_text_segments(docs)).filter(
        col("entire") | isnotnull("license")
    )
    match = struct("first_line", "last_line", "license")
    return (
        segments.groupBy("doc_id", "content")
        .agg(
            F.min(when(col("entire"), col("license"))).alias("whole_text_license"),
            sort_array(collect_set("license")).alias("licenses"),
            sort_array(collect_set(when(isnotnull("license"), match))).alias("matches"),
            lower(F.hex(max_by("digest", "entire"))).alias("canonical_digest"),
            count_if("entire").alias("n_rows"),
        )
        .drop("content")
    )


def _hash_text_segments(docs: DataFrame) -> DataFrame:
    """Compute a digest for each full text, blank-line-delimited paragraph and non-blank line."""
    texts = docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        xxhash64("text").alias("content"),
        split(canonicalize(col("text")), "\n").alias("lines"),
        transform(split("text", "\n"), lambda line: line.rlike(r"\S")).alias("filled"),
    )
    last_index = size("lines") - 1
    nonblank_indices = F.filter(
        sequence(lit(0), last_index), lambda i: get("filled", i)
    )

    def find_paragraph_bounds(step: int) -> Column:
        return F.filter(
            nonblank_indices, lambda i: ~get("filled", i + step).eqNullSafe(True)
        )

    def build_segment(
        first: Column, last: Column, is_full_text: bool = False
    ) -> Column:
        return struct(
            first.alias("first_line"),
            last.alias("last_line"),
            lit(is_full_text).alias("entire"),
            _hash_lines(F.slice("lines", first + 1, last - first + 1)).alias("digest"),
        )

    segments = concat(
        array(build_segment(lit(0), last_index, is_full_text=True)),
        zip_with(
            find_paragraph_bounds(-1),
            find_paragraph_bounds(1),
            lambda first, last: build_segment(first, last),
        ),
        transform(nonblank_indices, lambda i: build_segment(i, i)),
    )
    return texts.select("doc_id", "content", inline_outer(segments))


def _normalize_spellings(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _hash_lines(lines: Column) -> Column:
    return digest(array_join(lines, ""))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in every document."""
    return scan_licenses(read_documents(spark, data_dir))
