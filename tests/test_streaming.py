"""Tests that streaming results across micro-batches and a crash match a single-batch run."""

import json
import os
import re
import statistics
import time
from contextlib import contextmanager
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swipelens.definitions import load_sql_definition
from swipelens.sources.tables import TIME, read_table
from swipelens.streaming import live_figures, masked_feed, runner
from swipelens.streaming.card_history import score_stream_with_card_history
from swipelens.streaming.feedback import track_accuracy
from swipelens.streaming.first_arrivals import run_deduplicated_stream
from swipelens.streaming.predictions import store_stream_predictions
from swipelens.streaming.results import (
    score_message_stream,
    score_with_promoted_models,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    read_requests,
    run_sql,
    read_rows,
    write_rows,
)


@pytest.fixture
def stream_of(spark, awkward_dir, tmp_path):
    """Return a factory that streams a table in three micro-batches, optionally sorted by a column."""

    def make_stream(table, order_by=None, num_duplicates=0):
        rows = read_rows(awkward_dir, table)
        if order_by:
            rows.sort(key=lambda row: row[order_by])
        rows += rows[:num_duplicates]
        size = len(rows) // 3 + 1
        for i in range(3):
            path = write_rows(
                tmp_path / table / f"{i}.parquet", table, rows[i * size :][:size]
            )
            os.utime(path, (time.time() - 10 + i,) * 2)
        return runner.read_stream(
            spark, str(tmp_path / table), table, files_per_batch=1
        )

    return make_stream


@pytest.fixture
def across_a_crash(monkeypatch, tmp_path):
    """Return a runner that fails a job between its second write and commit, then restarts it."""

    def run_with_restart(job):
        output_dir = str(tmp_path / "output")
        temporary_tables = runner.temporary_tables
        batches = []

        @contextmanager
        def fail_after_second_batch(spark):
            with temporary_tables(spark):
                yield
            batches.append("written")
            if len(batches) == 2:
                raise OSError("staged crash")

        monkeypatch.setattr(runner, "temporary_tables", fail_after_second_batch)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            job(output_dir)
        result = job(output_dir)
        assert len(batches) == 4
        return result

    return run_with_restart


@pytest.fixture(scope="module")
def decoded(awkward_dir):
    """Return messages in order, with their transaction ID, payload and SQL-parsed numeric fields."""
    rows = run_sql(load_sql_definition("decoded_requests"), awkward_dir).to_pylist()
    rows_by_id = {row["message_id"]: row for row in rows}
    return [
        rows_by_id[message["message_id"]]
        | message
        | {"id": transaction_id, "sent": payload or {}}
        for message, transaction_id, payload in read_requests(awkward_dir)
    ]


def deduplicate_requests(requests):
    return {
        request["id"]: request
        for request in reversed(requests)
        if request["id"] is not None
    }


def round_to_cents(amount):
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (live_figures.keep_counters, "stream_risk_counters"),
        (live_figures.keep_minute_series, "stream_minute_buckets"),
        (live_figures.keep_rolling_figures, "stream_rolling_metrics"),
    ],
)
def test_live_metrics_match_sql(
    awkward_dir, stream_of, across_a_crash, job, definition
):
    predictions = stream_of("realtime_predictions")
    result = across_a_crash(lambda output_dir: job(predictions, output_dir))
    assert_matches_sql(result, load_sql_definition(definition), awkward_dir)


def test_feedback_counts_once_regardless_of_arrival_order(
    awkward_dir, stream_of, across_a_crash
):
    predictions = stream_of("realtime_predictions")
    feedback = stream_of("prediction_feedback")
    result = across_a_crash(
        lambda output_dir: track_accuracy(predictions, feedback, output_dir)
    )
    assert_matches_sql(
        result, load_sql_definition("stream_feedback_accuracy"), awkward_dir
    )


def test_model_promotion_takes_effect_without_restart(
    spark, awkward_dir, stream_of, tmp_path
):
    registry = read_table(spark, awkward_dir, "model_registry")
    snapshots = iter([registry.filter("model_id = 'm1'"), registry, registry])
    messages = stream_of("stream_messages", "message_id", num_duplicates=50)
    score_with_promoted_models(
        messages, lambda: next(snapshots), str(tmp_path / "output")
    )
    results = collect_by_key(
        spark.read.parquet(str(tmp_path / "output" / "results")), "message_id"
    )
    for batch_id, expected_versions in enumerate(
        [{None, "v1"}, {None, "v1", "v3", "v4"}]
    ):
        batch_rows = [row for row in results.values() if row["batch_id"] == batch_id]
        assert {row["model_version"] for row in batch_rows} == expected_versions


def test_registered_models_score_each_message_once(
    spark, awkward_dir, stream_of, across_a_crash
):
    load_registry = partial(read_table, spark, awkward_dir, "model_registry")
    messages = stream_of("stream_messages", "message_id", num_duplicates=50)
    result = across_a_crash(
        partial(score_with_promoted_models, messages, load_registry)
    )
    assert_matches_sql(result, load_sql_definition("stream_model_swap"), awkward_dir)


def test_deduplicates_across_batches_without_reading_previous_output(spark, tmp_path):
    batches = [
        [(3, "a"), (2, "a"), (1, "b"), (4, "old")],
        [(0, "a"), (5, "c")],
        [(5, "c")],
    ]
    for i, rows in enumerate(batches):
        records = [{"id": id_, "transaction_id": key} for id_, key in rows]
        path = write_rows(
            tmp_path / "in" / f"{i}.parquet", "realtime_predictions", records
        )
        os.utime(path, (time.time() - 10 + i,) * 2)
    existing_rows = [{"transaction_id": "old"}]
    write_rows(tmp_path / "known" / "0.parquet", "realtime_predictions", existing_rows)
    stream, known_keys = (
        runner.read_stream(
            spark, str(tmp_path / name), "realtime_predictions", files_per_batch=1
        )
        for name in ("in", "known")
    )
    captured_batches = []

    def capture_batch(batch_df, batch_id):
        captured_batches.append(
            sorted(batch_df.select("id", "transaction_id").collect())
        )

    run_deduplicated_stream(
        stream,
        "transaction_id",
        "id",
        capture_batch,
        str(tmp_path / "out"),
        known=known_keys,
    )
    assert captured_batches == [[(1, "b"), (2, "a")], [(5, "c")], []]


def parse_event_time(request):
    """Parse the event time with any UTC offset, or use received_at if it is missing or invalid."""
    text = str(request["sent"].get(TIME))
    try:
        if re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d.*", text):
            return datetime.fromisoformat(text)
    except ValueError:
        pass
    return request["received_at"]


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (score_message_stream, "message_id"),
        (store_stream_predictions, "transaction_id"),
        (masked_feed.store_masked_transactions, "transaction_id"),
    ],
)
def test_scoring_queries_score_most_requests(spark, small_dir, query, key):
    rows = collect_by_key(query(spark, small_dir), key).values()
    scored = [row for row in rows if row["fraud_probability"] is not None]
    assert len(scored) > len(list(read_requests(small_dir))) / 2
    assert all(
        (row["risk_level"] == "LOW") == (row["fraud_probability"] < 0.3)
        for row in scored
    )


def test_scoring_returns_no_rows_without_model(spark, empty_dir):
    assert score_stream_with_card_history(spark, empty_dir).isEmpty()
