"""End-to-end tests for each CLI command, from argument parsing to output."""

import pytest

from feetrace.catalog import QUERIES
from feetrace.cli import main
from feetrace.incremental.delivery_status import DeliveryStatuses
from feetrace.sources.csv_format import WRITE_OPTIONS
from feetrace.sources.exports import ExportLanding
from tests.compare import values
from tests.tables import (
    make_account,
    make_dataframe,
    make_message,
    messages,
    write_table,
)


@pytest.fixture
def run(spark, tables, tmp_path, capsys):
    """Provide a function that runs a command on two accounts (one billed) and returns stdout."""
    input_dir = tables(
        a_account=[make_account(1), make_account(2, mphone=1)],
        billing_transactions=messages(2),
    )

    def run_command(command, reads_tables=True):
        input_args = (
            ["--input", input_dir, "--run-date", "2024-01-15"] if reads_tables else []
        )
        main([*command.split(), *input_args, "--output", str(tmp_path)], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def result(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / "results" / name))


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)


def test_weekly(run, tmp_path):
    assert "matched_transactions" in run("weekly")
    assert (tmp_path / "csv/2024-01-08_2024-01-15/GR.csv").exists()


def test_backfill(run):
    stdout = run("backfill --first-week 2024-01-03 --last-week 2024-01-08")
    assert "2024-01-01" in stdout and "2024-01-08" in stdout


def test_query(run, result):
    run("query billing_coverage")
    assert values(result("billing_coverage"), "unbilled_share") == [0.5]
    assert "delivery_rate" in run("query delivery_by_connection")


def test_drill_down(run, result):
    run("drill-down --country GR gateway=GW frequency=-1")
    assert values(result("drill_down"), "accountid", "total_transactions") == [
        ("1", 2),
        ("2", 0),
    ]


def test_drill_down_rejects_unknown_selector(run):
    with pytest.raises(SystemExit):
        run("drill-down --country GR gatewya=GW")


def test_ingest(spark, run, tmp_path):
    inbox = str(tmp_path / "inbox")
    make_dataframe(spark, "billing_transactions", [make_message()]).write.options(
        **WRITE_OPTIONS
    ).csv(inbox)
    run(f"ingest --inbox {inbox}", reads_tables=False)
    assert ExportLanding(spark, tmp_path / "landing").accepted().count() == 1


def test_merge_and_stream(spark, run, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    assert "No message" in run(f"stream messages --inbox {inbox}")
    write_table(inbox / "first.parquet", "billing_transactions", [make_message()])

    run(f"merge delivery_statuses --inbox {inbox} --batch 1", reads_tables=False)
    assert values(
        DeliveryStatuses(spark, tmp_path / "delivery_statuses").read(), "loads"
    ) == [1]
    assert "credited_attempts" in run(f"stream coverage --inbox {inbox}")
