"""Tests for data loading, exports and stored table layouts."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from swipelens.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    shared_folder,
    temporary_tables,
)
from swipelens.session import settings
from swipelens.sources.deliveries import ingest, quarantined_lines, read_lines
from swipelens.sources.files import (
    conform_schema,
    export,
    ingest_json,
    load_first_available,
    load_transactions,
)
from swipelens.sources.tables import TRANSACTION_TYPES, read_table, read_transactions
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_rows,
    create_inferred_df,
)


@pytest.mark.parametrize("name", ["out.csv", "out.parquet"])
def test_export_round_trip(spark, awkward_dir, tmp_path, name):
    transactions = read_transactions(spark, awkward_dir).replace("", None)
    path = str(tmp_path / name)
    export(transactions.limit(3), path)
    export(transactions, path)
    assert_same_rows(
        collect_rows(load_transactions(spark, path)),
        collect_rows(transactions),
        tolerance=0,
    )


def test_csv_export_preserves_line_breaks(spark, tmp_path):
    rows = [{"row_id": i, "street": f"{i}\nTest Way"} for i in range(5)]
    export(create_inferred_df(spark, rows), str(tmp_path / "out.csv"))
    assert_same_rows(
        collect_rows(load_transactions(spark, str(tmp_path / "out.csv"))), rows
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    previous_df = export(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export(spark.range(3).select(1 / col("id")), str(tmp_path))
    assert previous_df.count() == 3


@pytest.mark.parametrize("rows", [0, 3])
@pytest.mark.parametrize(("name", "writes"), [("out", 1), ("out.csv", 2)])
def test_parquet_export_reuses_disposable_table(
    spark, tmp_path, written, name, writes, rows
):
    with temporary_tables(spark):
        exported_df = export(
            materialize(spark.range(rows)), str(tmp_path / name), disposable=True
        )
    assert (exported_df.count(), len(written)) == (rows, writes)


@pytest.mark.parametrize("work", ["file://{folder}/work", "viewfs://{mounts}/work"])
def test_disposable_table_is_copied_across_filesystems(
    spark, tmp_path, monkeypatch, written, work
):
    mount_table = tmp_path.name.replace("_", "-")
    for name in ("work", "exports"):
        (tmp_path / name).mkdir()
        link_key = f"fs.viewfs.mounttable.{mount_table}.link./{name}"
        spark._jsc.hadoopConfiguration().set(link_key, (tmp_path / name).as_uri())
    scratch_dir = work.format(folder=tmp_path, mounts=mount_table)
    monkeypatch.setattr("swipelens.scratch.shared_folder", lambda _: scratch_dir)
    with temporary_tables(spark):
        df = materialize(spark.range(3))
        exported_df = export(df, f"viewfs://{mount_table}/exports/out", disposable=True)
    assert (exported_df.count(), len(written)) == (3, 2)


def test_disposable_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with temporary_tables(spark), pytest.raises(FileExistsError):
            export(materialize(spark.range(1)), str(path), disposable=True)
    assert list(tmp_path.iterdir()) == [notes] and notes.read_text() == "keep me"


def test_json_fields_are_matched_by_exact_name(spark, tmp_path):
    record = {
        "row_id": 2**63 - 1,
        "AMT": 5,
        "first": "",
        "zip": "007",
        "lat": 0.1,
        "job": None,
    }
    (tmp_path / "a.json").write_text(json.dumps([record] * 2))
    actual = collect_rows(ingest_json(spark, str(tmp_path)))
    expected = {"row_id": 2**63 - 1, "first_name": "", "zip": "007", "lat": 0.1}
    assert actual == [dict.fromkeys(TRANSACTION_TYPES) | expected] * 2
    with pytest.raises(FileNotFoundError):
        ingest_json(spark, str(tmp_path / "absent.json"))


def get_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(entry.getBytesRead() for entry in statistics)


def test_json_array_is_not_reread_per_numeric_value(spark, tmp_path):
    records = ",\r\n".join(f'{{"row_id": {i},\n"zip": 1.10}}' for i in range(3000))
    path = str(tmp_path / "records.json")
    create_inferred_df(spark, [{"value": f"[{records}]"}]).write.text(path)
    bytes_before = get_bytes_read(spark)
    loaded_df = ingest_json(spark, path)
    assert get_bytes_read(spark) - bytes_before < 10 * len(records)
    assert dict(loaded_df.select("row_id", "zip").collect()) == dict.fromkeys(
        range(3000), "1.10"
    )


@pytest.mark.parametrize("files", [1, 3])
def test_json_arrays_are_validated_and_loaded_in_two_scans(spark, tmp_path, files):
    text = json.dumps([{"row_id": i, "job": "x" * 100} for i in range(5000)])
    for i in range(files):
        (tmp_path / f"{i}.json").write_text(text)
    bytes_before = get_bytes_read(spark)
    loaded_df = ingest_json(spark, str(tmp_path))
    assert get_bytes_read(spark) - bytes_before < 2.5 * files * len(text)
    assert loaded_df.count() == 5000 * files


def test_json_layout_detection_reads_only_start_of_largest_file(spark, tmp_path):
    text = "\n".join(json.dumps({"row_id": i, "job": "x" * 1000}) for i in range(5000))
    (tmp_path / "lines.json").write_text(text)
    bytes_before = get_bytes_read(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": len(text) // 4}):
        loaded_df = ingest_json(spark, str(tmp_path))
    assert get_bytes_read(spark) - bytes_before < 2.5 * len(text)
    assert loaded_df.count() == 5000


@pytest.mark.parametrize("largest", ["a [1]%.json", "lines.json"])
def test_mixed_json_layouts_load_identically_regardless_of_largest_file(
    spark, tmp_path, largest
):
    records = [
        {"row_id": 1, "job": "}\n{["},
        {"row_id": 1, "job": ""},
        {"row_id": None},
        {},
    ]
    file_contents = {
        "a [1]%.json": "\ufeff \r\n" + json.dumps(records, indent=0),
        "lines.json": "\r\n".join(map(json.dumps, records)),
        "no records.json": "[]",
        "blank.json": " \n",
        "empty.json": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(
            text + " " * 1000 * (name == largest), encoding="utf-8"
        )
    expected = [{"row_id": None, "job": None} | record for record in records * 2]
    assert_same_rows(
        collect_rows(ingest_json(spark, str(tmp_path)).select("row_id", "job")),
        expected,
    )


# Synthetic, deliberately malformed JSON arrays.
@pytest.mark.parametrize(
    "broken", ['[{"amt": 1}', '[{"amt": 1}] [{"amt": 2}]', "[] junk"]
)
@pytest.mark.parametrize("largest", ['[{"amt": 1}]', '{"amt": 1}'])
def test_malformed_json_array_error_includes_file_name(
    spark, tmp_path, largest, broken
):
    (tmp_path / "largest.json").write_text(largest + " " * 100)
    (tmp_path / "broken.json").write_text(broken)
    with pytest.raises(ValueError, match="broken.json: it is not one complete array"):
        ingest_json(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "pack"), [("b.json", bytes), ("b.json.gz", gzip.compress)]
)
def test_json_lines_larger_than_all_arrays_are_not_read_as_wholetext(
    spark, tmp_path, monkeypatch, name, pack
):
    def read_text_spy(reader, paths, wholetext=False, **options):
        text_df = original_read_text(reader, paths, wholetext, **options)
        if wholetext:
            wholetext_files.update(Path(file).name for file in text_df.inputFiles())
        return text_df

    original_read_text = type(spark.read).text
    wholetext_files = set()
    monkeypatch.setattr(type(spark.read), "text", read_text_spy)
    (tmp_path / "a.json").write_text(json.dumps([{"row_id": 1}] * 50))
    (tmp_path / name).write_bytes(pack(b'{"job": "{[{[{["}\n' * 500))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert ingest_json(spark, str(tmp_path)).count() == 550
    assert wholetext_files == {"a.json"}


def test_directory_without_json_files_loads_as_empty_table(spark, tmp_path):
    assert ingest_json(spark, str(tmp_path)).isEmpty()


def test_csv_export_serializes_arrays_as_json(spark, tmp_path):
    exported_df = export(
        create_inferred_df(spark, [{"names": ["a", "b"]}]), str(tmp_path / "out.csv")
    )
    assert exported_df.first().names == '["a","b"]'


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.csv"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            export(spark.range(1), str(path))
    assert notes.read_text() == "keep me"


def test_external_files_are_conformed_to_standard_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",first,amt,zip,is_fraud,note\n0,Ada,N/A,00123,1.0,hi\n"
    )
    record = {
        "first": "Ada",
        "amt": "x",
        "zip": "00123",
        "is_fraud": True,
        "note": "hi",
    }
    (tmp_path / "a.json").write_text(json.dumps(record))
    expected = {
        "first_name": "Ada",
        "amt": None,
        "zip": "00123",
        "is_fraud": 1,
        "note": "hi",
    }
    for name in ("a.csv", "a.json"):
        assert collect_rows(load_transactions(spark, str(tmp_path / name))) == [
            {"row_id": 0, **expected}
        ]


def test_conform_schema_converts_numeric_codes_to_strings_and_nan_to_null(spark):
    raw_df = create_inferred_df(
        spark, [{"cc_num": 99 * 10**16, "merch_zipcode": 123.0, "amt": float("nan")}]
    )
    expected = {"cc_num": "99" + "0" * 16, "merch_zipcode": "00123", "amt": None}
    assert collect_rows(conform_schema(raw_df)) == [expected]


def test_load_rejects_unknown_formats_and_missing_files(spark, tmp_path):
    with pytest.raises(ValueError, match="extension"):
        load_transactions(spark, str(tmp_path / "a.xlsx"))
    with pytest.raises(FileNotFoundError):
        load_transactions(spark, str(tmp_path / "a.csv"))


def test_loads_first_available_source(spark, tmp_path):
    paths = [tmp_path / name for name in ("absent.parquet", "b.csv", "c.csv")]
    for amount, path in enumerate(paths[1:]):
        path.write_text(f"amt\n{amount}\n")
    assert load_first_available(spark, list(map(str, paths))).first().amt == 0
    with pytest.raises(FileNotFoundError):
        load_first_available(spark, [str(paths[0])])


def test_ingest_classifies_every_line_as_header_record_or_quarantined(
    spark, awkward_dir, tmp_path
):
    lines = read_rows(awkward_dir, "transaction_files")
    records_df = ingest(
        read_table(spark, awkward_dir, "transaction_files"), str(tmp_path)
    )
    quarantined = collect_by_key(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_id"
    )
    header_ids = {
        line["file_name"]: line["line_id"]
        for line in sorted(lines, key=lambda x: -x["line_id"])
    }
    classified_ids = [
        *header_ids.values(),
        *collect_by_key(records_df, "line_id"),
        *quarantined,
    ]
    assert sorted(classified_ids) == sorted(line["line_id"] for line in lines)
    assert (
        collect_by_key(quarantined_lines(spark, awkward_dir), "line_id") == quarantined
    )
    reasons = {line["reason"] for line in quarantined.values()}
    assert reasons == {"unclosed_quote", "too_few_fields", "too_many_fields"}


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path, cluster_sized):
    files = {
        name: [f"{name} line {i}" for i in range(300)] for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        lines_by_id = collect_by_key(read_lines(spark, str(tmp_path)), "line_id")
    assert [
        lines_by_id[line_id]["line_text"] for line_id in sorted(lines_by_id)
    ] == files["a.csv"] + files["b.csv"]


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    def input_files_exist(df):
        return all(Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles())

    retained_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temporary_df = materialize(retained_df.filter(col("id") > 0))
        assert (
            shared_folder(spark).removeprefix("file:") in temporary_df.inputFiles()[0]
        )
    assert input_files_exist(retained_df) and not input_files_exist(temporary_df)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
