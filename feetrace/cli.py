"""Command-line interface, with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from feetrace.catalog import QUERIES, STREAMS
from feetrace.columns import SERVICE_FIELDS
from feetrace.config import Config, read_config
from feetrace.incremental.attempt_counts import AttemptCounts
from feetrace.incremental.delivery_status import DeliveryStatuses
from feetrace.periods import Period
from feetrace.plans.drilldown import drill_down_selector
from feetrace.plans.extracts import save_warehouse_extract
from feetrace.plans.history import run_backfill
from feetrace.plans.weekly import run_weekly_review
from feetrace.session import build_session
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.exports import ExportLanding
from feetrace.sources.parameterized import scan_parameterized
from feetrace.sources.rule_sheet import read_rules
from feetrace.sources.schemas import SCHEMAS
from feetrace.sources.tables import Tables, open_tables, read_parquet
from feetrace.storage.paths import SharedPath
from feetrace.storage.publishing import publish
from feetrace.streaming.job import read_messages

Result = TypeVar("Result")

_MERGED_TABLES = {
    "attempt_counts": AttemptCounts,
    "delivery_statuses": DeliveryStatuses,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in `argv`, creating a Spark session if none is given."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feetrace").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
    else:
        arguments.run(spark or build_session(), arguments)


def weekly(spark: SparkSession, arguments: Namespace) -> None:
    """Review the last complete week and publish its report."""
    settings = _build_settings(arguments)
    tables = _load_tables(spark, arguments)
    review = run_weekly_review(
        spark,
        settings.run_date,
        tables,
        arguments.output,
        settings.policy,
        arguments.refresh,
    )
    review.reconciliation.orderBy("country_code", "platform").show(
        arguments.rows, truncate=False
    )
    print(
        f"Reused the saved extracts of: {', '.join(review.reused_countries) or 'no country'}"
    )
    print(f"The report of each country is in {review.csv_folder}")


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill the report for a range of past weeks."""
    first = arguments.first_week
    last = arguments.last_week
    tables = _load_tables(spark, arguments)
    report = run_backfill(
        spark, first, last, tables, arguments.output, arguments.config.policy
    )
    report.groupBy("week_start").count().orderBy("week_start").show(arguments.rows)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run one of the queries shown by `list`."""
    settings = _build_settings(arguments, history_weeks=arguments.history_weeks)
    result = _call_with_accepted_kwargs(
        QUERIES[arguments.name],
        spark=spark,
        source=_load_tables(spark, arguments),
        settings=settings,
        output=arguments.output,
    )
    _output_result(result, arguments.name, arguments)


def drill_down(spark: SparkSession, arguments: Namespace) -> None:
    """Fetch the subscribers that make up a report row."""
    settings = _build_settings(arguments)
    tables = _load_tables(spark, arguments)
    result = drill_down_selector(
        spark,
        tables,
        settings,
        arguments.country,
        dict(arguments.selector),
        arguments.review,
    )
    _output_result(result, "drill_down", arguments)


def extract(spark: SparkSession, arguments: Namespace) -> None:
    """Run a stored extract or ad hoc SQL for a country and period."""
    period = Period(arguments.start, arguments.end)
    name_or_sql = arguments.extract
    country = arguments.country
    if arguments.in_warehouse:
        warehouse = arguments.config.database_tables["billing_transactions"]
        result = save_warehouse_extract(
            spark,
            warehouse,
            name_or_sql,
            [country],
            period,
            arguments.output,
            refresh=True,
        )
    else:
        result = scan_parameterized(
            spark, _load_tables(spark, arguments), name_or_sql, country, period
        )
    _output_result(result, "extract", arguments)


def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Load the warehouse's new CSV exports."""
    ExportLanding(spark, f"{arguments.output}/landing").load(arguments.inbox)


def merge(spark: SparkSession, arguments: Namespace) -> None:
    """Merge a numbered batch of warehouse rows into a stored table."""
    messages = read_parquet(spark, arguments.inbox, SCHEMAS["billing_transactions"])
    table = _MERGED_TABLES[arguments.table](
        spark, f"{arguments.output}/{arguments.table}"
    )
    table.merge(messages, arguments.batch)


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job on the incoming billing messages."""
    settings = _build_settings(arguments)
    job = _call_with_accepted_kwargs(
        STREAMS[arguments.name],
        spark=spark,
        folder=f"{arguments.output}/streams/{arguments.name}",
        source=_load_tables(spark, arguments),
        settings=settings,
    )
    messages = read_messages(spark, arguments.inbox, arguments.files_per_batch)
    job.start(messages, arguments.every).awaitTermination()
    try:
        job.result().show(arguments.rows, truncate=False)
    except FileNotFoundError:
        print(f"No message has arrived in {arguments.inbox} yet.")


def _load_tables(spark: SparkSession, arguments: Namespace) -> Tables:
    file_tables = open_tables(spark, arguments.input) if arguments.input else None
    overrides = (
        {"rule_sheet": read_rules(spark, arguments.rules)} if arguments.rules else {}
    )
    return arguments.config.tables(spark, file_tables, **overrides)


def _build_settings(arguments: Namespace, **overrides: int) -> Settings:
    return Settings(arguments.run_date, policy=arguments.config.policy, **overrides)


def _call_with_accepted_kwargs(
    function: Callable[..., Result], **kwargs: object
) -> Result:
    parameters = inspect.signature(function).parameters
    return function(
        **{name: value for name, value in kwargs.items() if name in parameters}
    )


def _output_result(df: DataFrame, name: str, arguments: Namespace) -> None:
    """Print the first rows, and write all rows to `results/<name>` if an output folder is set."""
    if arguments.output:
        df = publish(
            df, SharedPath(df.sparkSession, arguments.output) / "results", name
        )
    df.show(arguments.rows, truncate=False)


def _selector_entry(text: str) -> tuple[str, object]:
    column, separator, value = text.partition("=")
    if not separator or column not in SERVICE_FIELDS:
        raise ArgumentTypeError(
            f"{text!r} does not set one of {', '.join(SERVICE_FIELDS)}"
        )
    return column, int(value) if column == "frequency" else value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="feetrace", description="Audit subscription billing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        handler: Callable, reads_tables: bool = True, requires_output: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--output",
            required=requires_output,
            help="the folder for results and state",
        )
        if reads_tables:
            command.add_argument("--input", help="the folder of the source tables")
            command.add_argument(
                "--config", type=read_config, default=Config(), help="a TOML file"
            )
            command.add_argument(
                "--rules", help="a CSV export to use in place of rule_sheet"
            )
            command.add_argument(
                "--run-date", default=datetime.now(UTC).date(), **date_kwargs
            )
            command.add_argument(
                "--rows", type=int, default=100, help="how many rows to print"
            )
        return command

    add_command(weekly).add_argument(
        "--refresh", action="store_true", help="take all extracts anew"
    )

    subparser = add_command(backfill)
    subparser.add_argument("--first-week", required=True, **date_kwargs)
    subparser.add_argument("--last-week", required=True, **date_kwargs)

    subparser = add_command(query, requires_output=False)
    subparser.add_argument("name", choices=QUERIES, metavar="NAME")
    subparser.add_argument("--history-weeks", type=int, default=DEFAULTS.history_weeks)

    subparser = add_command(drill_down, requires_output=False)
    subparser.add_argument("--country", required=True)
    subparser.add_argument(
        "selector", nargs="*", type=_selector_entry, metavar="COLUMN=VALUE"
    )
    subparser.add_argument(
        "--review", help="use the extracts saved in this output of `weekly`"
    )

    subparser = add_command(extract, requires_output=False)
    subparser.add_argument("extract", help="the name of a stored extract, or SQL text")
    subparser.add_argument("--country", required=True)
    subparser.add_argument("--start", required=True, **date_kwargs)
    subparser.add_argument(
        "--end", required=True, help="the first day that is left out", **date_kwargs
    )
    subparser.add_argument(
        "--in-warehouse",
        action="store_true",
        help="let the database in --config run the SQL",
    )

    subparser = add_command(ingest, reads_tables=False)
    subparser.add_argument("--inbox", required=True, help="the folder of the CSV files")

    subparser = add_command(merge, reads_tables=False)
    subparser.add_argument("table", choices=_MERGED_TABLES)
    subparser.add_argument(
        "--inbox", required=True, help="the Parquet files of the batch"
    )
    subparser.add_argument("--batch", required=True, type=int)

    subparser = add_command(stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    subparser.add_argument(
        "--every", help="keep running at an interval such as '10 minutes'"
    )
    subparser.add_argument("--files-per-batch", type=int)
    return parser
