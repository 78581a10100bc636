"""Command-line interface. Each command is a function whose parameters become CLI arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from swipelens.analysis.summary import explore
from swipelens.evaluation.ledger import evaluate_and_record, open_ledger
from swipelens.evaluation.scores import filter_valid_scores
from swipelens.functions.risk import DECISION_THRESHOLD
from swipelens.learning import training
from swipelens.learning.periods import TRAINING_END
from swipelens.monitoring.alerts import monitor, open_alerts
from swipelens.monitoring.daily_summary import open_summary, upsert_daily_summary
from swipelens.monitoring.retention import RETENTION_DAYS, purge
from swipelens.paths import require_disjoint_paths
from swipelens.plans.deliveries import prepare_delivery
from swipelens.plans.preparation import preparation_job, prepare
from swipelens.plans.splits import export_with_splits
from swipelens.plans.stages import report_table
from swipelens.quality.assessment import assess_quality
from swipelens.queries import find_queries
from swipelens.scoring.files import score_files
from swipelens.scoring.releases import (
    open_registry,
    open_results,
    production_scorer,
    release,
)
from swipelens.scratch import temporary_tables
from swipelens.session import build_session
from swipelens.sources.database import load_query
from swipelens.sources.deliveries import ingest, read_lines
from swipelens.sources.files import (
    export,
    ingest_json,
    load_transactions,
    with_missing_columns,
)
from swipelens.streaming import live_figures
from swipelens.streaming.card_history import score_with_histories
from swipelens.streaming.feedback import track_accuracy
from swipelens.streaming.masked_feed import feed_dashboard
from swipelens.streaming.predictions import LIVE_THRESHOLD, store_predictions
from swipelens.streaming.results import publish_results, score_with_promoted_models
from swipelens.streaming.runner import read_stream, run_stream
from swipelens.streaming.velocity import track_velocity

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(name: str) -> Callable:
    return lambda function: COMMANDS.setdefault(name, function)


@command("query")
def _query(spark, name: str, data_dir: str, output: str | None = None):
    """Run a predefined query on a data directory, and show or export its result."""
    queries = find_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    if output is None:
        return queries[name](spark, data_dir)
    require_disjoint_paths(spark, data_dir, output)
    export(queries[name](spark, data_dir), output)


@command("prepare")
def _prepare(spark, source: str, output: str, aggregations: bool = False):
    """Validate and clean a transaction file, add features and export the result."""
    return report_table(spark, prepare(spark, source, output, aggregations).reports)


@command("prepare-database")
def _prepare_database(spark, url: str, query: str, split_by: str, output: str):
    """Run the preparation pipeline on the result of a SQL query against a JDBC database."""
    job = preparation_job(lambda: load_query(spark, url, query, split_by), output)
    return report_table(spark, job.run().reports)


@command("prepare-delivery")
def _prepare_delivery(spark, source: str, output: str):
    """Run the preparation pipeline on each CSV file in a delivery, skipping files that fail."""
    return prepare_delivery(read_lines(spark, source), output).orderBy(
        "success", "file_name"
    )


@command("ingest")
def _ingest(spark, source: str, output: str):
    """Ingest delivered CSV files into one typed table and quarantine malformed lines."""
    ingest(read_lines(spark, source), output)


@command("ingest-json")
def _ingest_json(spark, source: str, output: str):
    """Ingest JSON array or JSON Lines files into one typed table."""
    export(ingest_json(spark, source), output)


@command("assess")
def _assess(spark, source: str, output: str):
    """Score the data quality of a transaction file and write a detailed report."""
    return assess_quality(load_transactions(spark, source), output)


@command("explore")
def _explore(spark, sources: list[str]):
    """Summarise the first transaction file that exists among the given paths."""
    return explore(spark, sources)


@command("split")
def _split(spark, source: str, output: str):
    """Export transactions with their train, validation and test splits."""
    export_with_splits(_transactions(spark, source), output)


@command("train")
def _train(
    spark,
    recipe: Literal["history", "profile", "engineered"],
    source: str,
    model: str,
    training_end: date = TRAINING_END,
    validation_end: date | None = None,
    undersample: bool | None = None,
    partitions: int | None = None,
):
    """Train candidate classifiers on a feature set and save the best model."""
    options = {"validation_end": validation_end, "undersample": undersample}
    overrides = {name: value for name, value in options.items() if value is not None}
    overrides |= {"training_end": training_end, "partitions": partitions}
    config = replace(training.CONTESTS[recipe], **overrides)
    if training.train(_transactions(spark, source), config, model).model is None:
        raise SystemExit("The training rows lack a class, so no model was saved")


@command("train-serving")
def _train_serving(spark, source: str, model: str, partitions: int | None = None):
    """Train a small model on all labelled transactions for real-time scoring."""
    training.train_for_serving(
        _transactions(spark, source), model, partitions=partitions
    )


@command("release")
def _release(spark, registry: str, model: str):
    """Register a saved model and promote it to production."""
    release(open_registry(spark, registry), model)


@command("evaluate")
def _evaluate(spark, scores: str, ledger: str):
    """Evaluate labelled scores and append the results to the metrics ledger."""
    return evaluate_and_record(
        filter_valid_scores(spark.read.parquet(scores)), open_ledger(spark, ledger)
    )


@command("score")
def _score(
    spark,
    source: str,
    model: str,
    output: str,
    past: str | None = None,
    tuned_threshold: bool = False,
):
    """Score delivered CSV files with a saved model, using transaction history if required."""
    history = _transactions(spark, past) if past else None
    threshold = None if tuned_threshold else DECISION_THRESHOLD
    score_files(spark, source, model, output, history, threshold)


@command("stream-history")
def _stream_history(
    spark,
    source: str,
    model: str,
    past: str,
    output: str,
    tuned_threshold: bool = False,
    files_per_batch: int | None = None,
    interval: str | None = None,
):
    """Score a message stream with the main model and update each card's history."""
    messages = read_stream(spark, source, "stream_messages", files_per_batch)
    threshold = None if tuned_threshold else LIVE_THRESHOLD
    score_with_histories(
        messages, model, _transactions(spark, past), output, interval, threshold
    )


@command("stream-production")
def _stream_production(
    spark, source: str, registry: str, output: str, interval: str | None = None
):
    """Score a transaction stream with the current production model."""
    scorer = production_scorer(
        open_registry(spark, registry), open_results(spark, output)
    )
    run_stream(
        read_stream(spark, source, "card_transactions"), scorer, output, interval
    )


@command("stream-scores")
def _stream_scores(
    spark,
    sink: Literal["results", "predictions", "masked"],
    source: str,
    model: str,
    output: str,
    table: str = "realtime_predictions",
    files_per_batch: int | None = None,
    interval: str | None = None,
):
    """Score a message stream and write to the result channels, predictions table or masked feed."""
    messages = read_stream(spark, source, "stream_messages", files_per_batch)
    if sink == "predictions":
        return store_predictions(messages, model, table, output, interval)
    {"results": publish_results, "masked": feed_dashboard}[sink](
        messages, model, output, interval
    )


@command("stream-registry")
def _stream_registry(
    spark, source: str, registry: str, output: str, interval: str | None = None
):
    """Score a message stream with the active model in the registry."""
    messages = read_stream(spark, source, "stream_messages")
    score_with_promoted_models(
        messages, lambda: spark.read.parquet(registry), output, interval
    )


@command("stream-figures")
def _stream_figures(
    spark,
    figures: Literal["counters", "minutes", "rolling", "velocity"],
    source: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
):
    """Maintain streaming prediction metrics or transaction velocity features."""
    job, table = {
        "counters": (live_figures.keep_counters, "realtime_predictions"),
        "minutes": (live_figures.keep_minute_series, "realtime_predictions"),
        "rolling": (live_figures.keep_rolling_figures, "realtime_predictions"),
        "velocity": (track_velocity, "card_transactions"),
    }[figures]
    job(read_stream(spark, source, table, files_per_batch), output, interval)


@command("stream-accuracy")
def _stream_accuracy(
    spark, source: str, feedback: str, output: str, interval: str | None = None
):
    """Track each model's accuracy from the prediction and feedback streams."""
    predictions = read_stream(spark, source, "realtime_predictions")
    feedback_stream = read_stream(spark, feedback, "prediction_feedback")
    return track_accuracy(predictions, feedback_stream, output, interval)


@command("monitor")
def _monitor(spark, table: str, feedback: str, alerts: str):
    """Run monitoring checks for each day in the predictions table and store any alerts."""
    checks = monitor(
        spark.table(table), spark.read.parquet(feedback), open_alerts(spark, alerts)
    )
    return checks.filter("raised")


@command("summarize-days")
def _summarize_days(spark, table: str, summary: str):
    """Upsert daily totals from the predictions table into the summary table."""
    upsert_daily_summary(spark.table(table), open_summary(spark, summary))


@command("purge")
def _purge(
    spark, table: str, keep_days: int = RETENTION_DAYS, now: datetime | None = None
):
    """Delete rows older than the retention period from the predictions table."""
    return purge(spark, table, keep_days, now).filter("deleted_count > 0")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "swipelens", description="Card-fraud analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            options = _argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, show any result and clean up its temporary tables."""
    kwargs = dict(vars(args))
    if "source" in kwargs and "output" in kwargs:
        require_disjoint_paths(spark, args.source, args.output)
    with temporary_tables(spark):
        result = COMMANDS[kwargs.pop("command")](spark, **kwargs)
        if result is not None:
            result.show(100, truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipelens").setLevel(logging.INFO)
    run(build_session(f"swipelens {args.command}"), args)


def _transactions(spark: SparkSession, source: str) -> DataFrame:
    return with_missing_columns(load_transactions(spark, source))


def _argument_options(annotation: type) -> dict:
    if get_origin(annotation) is UnionType:
        annotation = get_args(annotation)[0]
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is list:
        return {"nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }
