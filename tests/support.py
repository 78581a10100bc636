"""Test helpers for creating small tables and comparing results."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from swipelens.sources.tables import SCHEMAS, table_path

# Synthetic transaction; contains no real cardholder data.
DEFAULT_TRANSACTION = {
    "trans_date_trans_time": datetime(2024, 3, 4, 12, 30),
    "cc_num": "0099000011112222",
    "merchant": "Corner Shop",
    "category": "grocery_pos",
    "amt": 63.0,
    "first_name": "Ada",
    "last_name": "Example",
    "gender": "F",
    "street": "1 Test Way",
    "city": "Sampleton",
    "state": "CA",
    "zip": "01234",
    "lat": 47.2153,
    "long": -68.5871,
    "city_pop": 38_400,
    "job": "Tester",
    "dob": "1977-06-19",
    "unix_time": 1_709_555_400,
    "merch_lat": 47.2604,
    "merch_long": -68.5612,
    "is_fraud": 0,
    "merch_zipcode": "01299",
}


def make_transactions(*overrides):
    """Build one transaction per override dict, deriving row_id and trans_num from its index."""
    return [
        {"row_id": index, "trans_num": f"t{index}", **DEFAULT_TRANSACTION, **override}
        for index, override in enumerate(overrides)
    ]


def get_arrow_schema(table_name):
    columns_ddl = (
        SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace(
            "array<struct<feature: string, weight: double>>",
            "struct(feature text, weight double)[]",
        )
    )
    with duckdb.connect() as connection:
        return (
            connection.sql(f"CREATE TABLE t ({columns_ddl}); FROM t")
            .to_arrow_table()
            .schema
        )


def write_rows(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), get_arrow_schema(table_name)), path)
    return str(path)


def write_tables(folder, **rows_by_table):
    """Write every table to `folder` as Parquet, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        write_rows(
            table_path(folder, table_name),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def create_table_df(spark, table_name, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), get_arrow_schema(table_name)),
        SCHEMAS[table_name],
    )


def create_inferred_df(spark, rows):
    table = pa.Table.from_pylist(rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def read_requests(data_dir):
    """Yield (message, transaction ID, transaction), deduplicated and sorted by message_id.

    Payloads are parsed with Python's json module.
    """
    messages = {
        row["message_id"]: row for row in read_rows(data_dir, "stream_messages")
    }
    for _, message in sorted(messages.items()):
        try:
            body = json.loads(message["payload"] or "")
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else {}
        transaction = body.get("transaction")
        yield message, body.get("transaction_id"), (
            transaction if isinstance(transaction, dict) else None
        )


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df, key):
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match regardless of order, comparing floats within `tolerance`."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c], tolerance)
        }
        assert not mismatches, f"(got, expected) {mismatches} in {expected_row}"


def pairwise_auc(labels, scores):
    """Compute exact ROC AUC by comparing every positive-negative pair, counting ties as half."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def compute_auc_from_rows(rows, score_col="fraud_probability"):
    return pairwise_auc(
        [row["is_fraud"] for row in rows], [row[score_col] for row in rows]
    )


def _get_column_types(table):
    return {
        field.name: (
            f"list of {field.type.value_type}"
            if pa.types.is_list(field.type)
            else field.type
        )
        for field in table.schema
    }


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
