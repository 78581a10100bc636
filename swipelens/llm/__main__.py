"""CLI for the corpus queries: ``python -m swipelens.llm QUERY DATA_DIR OUTPUT``."""

import argparse

from swipelens.llm.bpe import bpe_round_trip
from swipelens.llm.embedding_dedup import embedding_near_dedup
from swipelens.llm.jaccard import ngram_jaccard_join
from swipelens.llm.language_id import language_id
from swipelens.llm.language_model import language_model_scores
from swipelens.llm.licenses import license_scan
from swipelens.llm.line_quality import line_quality
from swipelens.llm.mixing import source_mix
from swipelens.llm.secret_scan import secret_scan
from swipelens.llm.sharding import document_shards
from swipelens.scratch import temporary_tables
from swipelens.session import build_session

QUERIES = (
    language_id,
    line_quality,
    license_scan,
    secret_scan,
    ngram_jaccard_join,
    embedding_near_dedup,
    language_model_scores,
    source_mix,
    bpe_round_trip,
    document_shards,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        "swipelens.llm", description="Corpus preparation on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="the folder of documents.parquet and its like"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    spark = build_session(f"swipelens {args.query.__name__}")
    with temporary_tables(spark):
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
