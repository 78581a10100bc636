"""Credential detection and redaction.

Three regex patterns detect secrets by format. In addition, each literal is scored using the most
sensitive variable name it is assigned to, directly or through other constants. Each text is scanned
independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from swipelens.llm.assignments import find_assignments
from swipelens.llm.batches import MEGABYTE, Columns, with_computed_columns
from swipelens.llm.corpus import read_documents, sanitize_text

MASK = "[SECRET]"
LITERAL = "literal"

# Maps each secret kind to (regex, minimum secret length). The last group captures the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Variable name suffixes, keyed by the confidence that the variable holds a credential.
SENSITIVE_SUFFIXES = {
    1.0: """password passwd passphrase secret credential credentials apikey accesskey secretkey
        privatekey signingkey encryptionkey masterkey accountkey authkey clientkey""",
    0.9: "token pwd pass auth authorization bearer",
    0.6: "key salt cookie sessionid",
}
# Trailing words that qualify a variable name without affecting its sensitivity.
QUALIFIERS = frozenset(
    "prod production dev staging live old new value str hex base b".split()
)

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\[.*\]|[$#]?\{.*\}|\$[A-Z_]+|%\w+%|%\(\w+\)s|none|null|true|false|undefined"
    r"|change_?me|redacted|placeholder|password|(?:your|enter|insert|example|dummy)[\W_].*"
)
_IDENTIFIER = re.compile(r"[A-Za-z_.]+")
_MIN_LITERAL_LENGTH = 6
_FULL_SCORE_ENTROPY_BITS = 100
_RESULTS_SCHEMA = """
    secrets array<struct<
        kind: string, start: bigint, end: bigint, name: string, score: double, lead: bigint>>,
    redacted_text string"""


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0
    lead: int = 0


def scan_secrets(docs: DataFrame, min_score: float = 0.55) -> DataFrame:
    """Scan each row's full ``text``, adding or overwriting ``secrets`` and ``redacted_text``.

    ``secrets`` lists end-exclusive code-point spans, sorted by start and then by kind. Spans of
    different kinds may overlap. A literal is reported, with the variable name it flows into, if it
    scores at least ``min_score`` and is not fully covered by regex matches. ``redacted_text``
    replaces each contiguous run of secrets with a mask, and is null if no secrets are found,
    including for null and empty texts. A regex match starts ``lead`` code points before its secret;
    that prefix is not masked.
    """
    scan = partial(_scan_texts, min_score=min_score)
    return with_computed_columns(docs, sanitize_text(), scan, _RESULTS_SCHEMA, MEGABYTE)


def redact_secrets(docs: DataFrame, min_score: float = 0.55) -> DataFrame:
    """Scan for secrets, mask them in ``text`` and update ``n_chars`` to match."""
    redacted = col("redacted_text")
    updated_columns = {
        "text": coalesce(redacted, "text"),
        "n_chars": coalesce(length(redacted), "n_chars"),
    }
    return (
        scan_secrets(docs, min_score).withColumns(updated_columns).drop("redacted_text")
    )


def find_secrets(text: str, min_score: float = 0.55) -> list[Secret]:
    secrets = [
        Secret(
            kind,
            *match.span(match.lastindex),
            lead=match.start(match.lastindex) - match.start(),
        )
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    covered = bytearray(len(text))
    for secret in secrets:
        covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
    for secret in _score_literals(text):
        if secret.score >= min_score and covered.find(0, secret.start, secret.end) >= 0:
            covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
            secrets.append(secret)
    return sorted(secrets, key=lambda secret: secret.start)


def score_name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by suffix: ``dbPassword`` is sensitive, ``password_file`` is not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in QUALIFIERS:
        words.pop()
    name_suffixes = {"".join(words[-1:]), "".join(words[-2:])}
    if "".join(words[-2:]).endswith(tuple(SENSITIVE_SUFFIXES[1.0].split())):
        return 1.0
    scores = (
        score
        for score, suffixes in SENSITIVE_SUFFIXES.items()
        if name_suffixes & {*suffixes.split()}
    )
    return max(scores, default=0.0)


def score_literal_plausibility(literal: str) -> float:
    """Return 0 if the literal cannot be a credential, otherwise 0.5 to 1, rising with entropy."""
    char_counts = Counter(literal)
    if (
        len(literal) < _MIN_LITERAL_LENGTH
        or len(char_counts) < 3
        or _PLACEHOLDER.fullmatch(literal)
    ):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(literal) / count) for count in char_counts.values()
    )
    return (
        1 + min(entropy_bits / _FULL_SCORE_ENTROPY_BITS / (1 + char_counts[" "]), 1)
    ) / 2


def _score_literals(text: str) -> Iterator[Secret]:
    assignments = find_assignments(text)
    scored_names = [
        (score_name_sensitivity(assignment.name), assignment.name)
        for assignment in assignments
    ]
    # Constants are defined before use, so one backward pass propagates names to all sources.
    for i, assignment in reversed(list(enumerate(assignments))):
        sensitivity, name = scored_names[i]
        for source in assignment.sources:
            scored_names[source] = max(scored_names[source], scored_names[i])
        for start, end in assignment.literals if sensitivity else ():
            if not (assignment.unquoted and _IDENTIFIER.fullmatch(text, start, end)):
                yield Secret(
                    LITERAL,
                    start,
                    end,
                    name,
                    sensitivity * score_literal_plausibility(text[start:end]),
                )


def _mask_secrets(text: str, secrets: list[Secret]) -> str:
    parts, position = [], 0
    for secret in secrets:
        if secret.start > position or not parts:
            parts += text[position : secret.start], MASK
        position = max(position, secret.end)
    return "".join([*parts, text[position:]])


def _scan_texts(chunk: pa.Array, min_score: float) -> Columns:
    texts = chunk.to_pylist()
    secrets_per_text = [find_secrets(text, min_score) for text in texts]
    return secrets_per_text, [
        _mask_secrets(text, spans) if spans else None
        for text, spans in zip(texts, secrets_per_text)
    ]


def _sorted_full_matches(secrets: Column) -> Column:
    """Serialize full match spans, including key names and separators, sorted by start, then kind."""

    def to_full_match(secret: Column) -> Column:
        start = secret["start"] - secret["lead"]
        kind_order = array_position(lit([*PATTERNS, LITERAL]), secret["kind"])
        formatted_span = concat_ws(":", secret["kind"], start, secret["end"])
        return struct(
            start.alias("start"),
            kind_order.alias("place"),
            formatted_span.alias("text"),
        )

    return array_join(sort_array(transform(secrets, to_full_match))["text"], ",")


def _filter_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret counts and locations for each document without exposing the secret values."""
    return scan_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(_filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(_sorted_full_matches(_filter_by_kind(*PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _sorted_full_matches(col("secrets")).alias("spans"),
    )
