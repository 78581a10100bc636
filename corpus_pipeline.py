"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. All stages except the last return the
documents table schema. Extra columns are dropped, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from swipelens.llm.bpe import BytePairCodec, encode_verified
from swipelens.llm.corpus import to_document_schema, read_documents
from swipelens.llm.jaccard import JaccardJoin
from swipelens.llm.language_id import fit_language_tagger, filter_by_language
from swipelens.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
    with_word_counts,
)
from swipelens.llm.secret_scan import redact_secrets
from swipelens.llm.storage import stored
from swipelens.scratch import temporary_tables
from swipelens.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language tagger on the labelled rows and drop documents in unknown languages.

    A document is dropped if its text is null, has no letters, or no language covers 40% of it.
    """
    docs = to_document_schema(docs)
    return to_document_schema(filter_by_language(docs, fit_language_tagger(docs)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Documents whose text is null or has no words are never treated as duplicates.
    """
    return JaccardJoin().deduplicate(to_document_schema(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and rows without credentials are unchanged."""
    return to_document_schema(redact_secrets(to_document_schema(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to round-robin weights of 3, 1 and 2, using each row at most twice.

    The mix has 1.5 times the input word count. A null source is treated as its own source, and
    documents with no words are excluded.
    """
    docs = to_document_schema(docs)
    return to_document_schema(
        explode_copies(
            mix_sources(with_word_counts(docs), assign_round_robin_weights(docs))
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with token ids and flag whether they decode to the original text.

    Null text is treated as empty and produces no tokens.
    """
    encoded = encode_verified(to_document_schema(docs), BytePairCodec.load())
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "round_trips"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    with temporary_tables(spark) as keep_for_caller:
        for _, stage in STAGES:
            with temporary_tables(spark) as keep_for_next_stage:
                docs = keep_for_next_stage(stored(stage(spark, docs, sf_dir)))
        return keep_for_caller(docs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder of documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_tables(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
