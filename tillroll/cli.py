"""Command-line interface. Every command except ``list`` runs one job and prints or saves the resulting table."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll import registry
from tillroll.plans.cleaned_table import CleanedTable
from tillroll.plans.customer_table import CustomerTable
from tillroll.plans.reporting import run_reporting
from tillroll.plans.validation import validate
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.session import build_session
from tillroll.settings import ScoreRules
from tillroll.sources.csv_export import write_csv
from tillroll.sources.csv_import import load_csv, read_text
from tillroll.sources.spreadsheets import load_spreadsheets
from tillroll.sources.tables import read_ledger, read_rules, read_table, write_table
from tillroll.streaming.feed_jobs import (
    DailyCountryRevenue,
    DescriptionWinners,
    LineIngest,
    LiveReportingLines,
)
from tillroll.streaming.job import StreamJob, file_stream_reader
from tillroll.streaming.ledger_jobs import CsvIngest, LiveSegments

# Maps each streaming job to the table whose schema its source files use. None means raw CSV exports, read as text.
STREAM_SOURCES = {
    "csv": None,
    "segments": "invoice_lines",
    "lines": "invoice_feed",
    "reporting": "invoice_feed",
    "winners": "invoice_feed",
    "revenue": "invoice_feed",
}
WRITERS = {"parquet": write_table, "csv": write_csv}
DATA_HELP = "the folder that holds the input tables"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print("\n".join(_format_query_list()))
        return
    if (
        options.command == "stream"
        and options.job in ("reporting", "winners")
        and not options.data
    ):
        parser.error(f"the {options.job} job starts from a ledger: give --data")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result = options.run(build_session(f"tillroll {options.command}"), options)
    if options.save:
        WRITERS[options.format](result, options.save)
    else:
        result.show(options.show, truncate=40)


def _format_query_list() -> Iterator[str]:
    for package in registry.PACKAGES:
        yield package
        for name, query in registry.get_package_queries(package).items():
            yield f"  {name:30}{inspect.getdoc(query).splitlines()[0]}"


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return registry.get_all_queries()[options.name](spark, options.data)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    description_rules = (
        spark.read.schema(TABLE_SCHEMAS["description_rules"]).parquet(options.rules)
        if options.rules
        else None
    )
    profile_dir = options.profile or options.output
    score_rules = ScoreRules(strict=options.strict)
    loader = (
        load_spreadsheets
        if options.spreadsheet
        else partial(load_csv, timestamp_format=options.timestamp_format)
    )
    report_kwargs = {
        "score_rules": score_rules,
        "load": loader,
        "as_sheets": options.csv_bundles,
    }
    return validate(
        run_reporting(
            spark,
            options.source,
            profile_dir,
            options.output,
            description_rules,
            **report_kwargs,
        )
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.kind == "customers":
        table = CustomerTable(spark, options.table)
    else:
        table = CleanedTable(spark, options.table, read_rules(spark, options.data))
    table.create(read_ledger(spark, options.data))
    table.merge(read_table(spark, options.data, "invoice_feed"))
    if options.compact:
        table.compact()
    return table.read()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reader = file_stream_reader(spark, options.files_per_batch)
    table_name = STREAM_SOURCES[options.job]
    source = (
        reader.schema(TABLE_SCHEMAS[table_name]).parquet(options.source)
        if table_name
        else read_text(reader, options.source)
    )
    job = _create_stream_job(spark, options.job, options.table, options.data)
    return job.run(source, options.every, options.state_partitions)


def _create_stream_job(
    spark: SparkSession, name: str, root: str, data_dir: str | None
) -> StreamJob:
    if name == "reporting":
        return LiveReportingLines(
            spark, root, read_ledger(spark, data_dir), read_rules(spark, data_dir)
        )
    if name == "winners":
        job = DescriptionWinners(spark, root, read_rules(spark, data_dir))
        job.seed(read_ledger(spark, data_dir))
        return job
    job_classes = {
        "csv": CsvIngest,
        "segments": LiveSegments,
        "lines": LineIngest,
        "revenue": DailyCountryRevenue,
    }
    return job_classes[name](spark, root)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Profile, clean, segment and report on invoice lines."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable[..., DataFrame], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        output_group = subparser.add_argument_group("the resulting table")
        output_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows (default: 20)",
        )
        output_group.add_argument(
            "--save", metavar="PATH", help="write all of it to a folder instead"
        )
        output_group.add_argument(
            "--format",
            choices=WRITERS,
            default="parquet",
            help="how to save it (default: parquet)",
        )
        return subparser

    query_parser = add_command("query", _run_query, "run a ready-made query")
    query_parser.add_argument(
        "name",
        choices=registry.get_all_queries(),
        metavar="NAME",
        help="a query, as named by 'list'",
    )
    query_parser.add_argument("--data", required=True, help=DATA_HELP)

    report_parser = add_command(
        "report",
        _run_report,
        "load, profile, clean, segment and export CSV files, and check the totals",
    )
    report_parser.add_argument(
        "--source", required=True, help="a CSV file, or a folder of them"
    )
    report_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the loaded, support and reporting tables",
    )
    report_parser.add_argument(
        "--profile", help="the folder for the profile (default: the output folder)"
    )
    report_parser.add_argument(
        "--rules",
        help="a Parquet table of description rules (default: the built-in ones)",
    )
    report_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop if a customer is outside the score ranges",
    )
    report_parser.add_argument(
        "--csv-bundles",
        action="store_true",
        help="write the profile and support tables as CSV sheets",
    )
    dialect_group = report_parser.add_mutually_exclusive_group()
    dialect_group.add_argument(
        "--timestamp-format",
        metavar="PATTERN",
        help="a datetime pattern, such as 'M/d/yyyy H:mm'",
    )
    dialect_group.add_argument(
        "--spreadsheet",
        action="store_true",
        help="allow fields that span lines, and recognise timestamp spellings",
    )

    merge_parser = add_command(
        "merge",
        _run_merge,
        "merge the feed into a stored table, which is first built from the ledger",
    )
    merge_parser.add_argument("kind", choices=("customers", "cleaned-lines"))
    merge_parser.add_argument("--data", required=True, help=DATA_HELP)
    merge_parser.add_argument(
        "--table", required=True, help="the folder of the stored table"
    )
    merge_parser.add_argument(
        "--compact",
        action="store_true",
        help="then rewrite the table without its outdated rows",
    )

    stream_parser = add_command(
        "stream", _run_stream, "keep a table current as files arrive in a folder"
    )
    stream_parser.add_argument("job", choices=STREAM_SOURCES)
    stream_parser.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--table", required=True, help="the folder of the job's table and progress"
    )
    stream_parser.add_argument(
        "--data", help=f"for the reporting and winners jobs, {DATA_HELP}"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=1_000,
        metavar="FILES",
        help="default: 1000",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="fixed at the first start (default: cores)",
    )
    return parser
