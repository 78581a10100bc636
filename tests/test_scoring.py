"""Tests for batch scoring with a saved model and for the CLI."""

import pytest

from swipelens import cli
from swipelens.definitions import load_sql_definition
from swipelens.scoring.files import score_csv_files
from swipelens.scoring.registry import score_in_production
from swipelens.sources.tables import read_table, read_transactions
from tests.support import collect_by_key, run_sql


def test_every_ingested_record_has_a_scoring_result(spark, small_dir):
    line_ids = run_sql(load_sql_definition("ingest_transaction_files"), small_dir)[
        "line_id"
    ].to_pylist()
    assert collect_by_key(score_csv_files(spark, small_dir), "line_id").keys() == set(
        line_ids
    )


def test_nothing_is_scored_without_a_production_model(spark, awkward_dir, caplog):
    registry_df = read_table(spark, awkward_dir, "model_registry").filter(
        "model_status != 'production'"
    )
    assert score_in_production(
        read_transactions(spark, awkward_dir), registry_df
    ).isEmpty()
    assert "no production model" in caplog.text


def run_command(spark, *argv):
    cli.run(spark, cli.build_parser().parse_args(list(map(str, argv))))


def test_cli_runs_query_by_name(spark, small_dir, capsys):
    run_command(spark, "query", "business_impact", small_dir)
    assert "fraud_volume_text" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="riskiest_cards"):
        run_command(spark, "query", "no_such_query", small_dir)


def test_cli_infers_option_types_from_command():
    argv = (
        "train history in.csv model --training-end 2023-05-01 --no-undersample".split()
    )
    args = cli.build_parser().parse_args(argv)
    assert args.training_end.month == 5
    assert (args.validation_end, args.undersample) == (None, False)
