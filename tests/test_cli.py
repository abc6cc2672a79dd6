"""Test the CLI using the shared test SparkSession."""

import os
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from tests.tables import (
    CSV_HEADER,
    line,
    make_feed_message,
    write_parquet,
    write_tables,
)
from tillroll import cli
from tillroll.customers.rfm import OutOfRangeError
from tillroll.registry import get_all_queries


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_command_and_docs_describe_every_query(run):
    descriptions = dict(
        row.split(maxsplit=1) for row in run("list").splitlines() if row.startswith(" ")
    )
    assert descriptions.keys() == get_all_queries().keys()

    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, description in descriptions.items()
        if f"| `{name}` | {description} |" not in query_docs
    ] == []


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_query_saves_full_result(run, small_data, tmp_path, kind):
    run(
        "query",
        "rfm_score_distribution",
        "--data",
        small_data,
        "--save",
        tmp_path / "scores",
        "--format",
        kind,
    )
    saved_table = ds.dataset(tmp_path / "scores", format=kind).to_table()
    assert (saved_table.column_names, len(saved_table)) == (
        ["measure", "score", "customers"],
        12,
    )


def test_report_prints_totals_and_supports_strict_mode(run, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"{CSV_HEADER}\n1,10,MUG,-4,2023-01-01 10:00:00,2.5,7,Aldermark\n"
    )
    command = ("report", "--source", tmp_path / "in.csv", "--output", tmp_path / "out")
    assert "|reporting|1|-4|-10.000|" in run(*command).replace(" ", "")
    with pytest.raises(OutOfRangeError):
        run(*command, "--strict")


@pytest.mark.parametrize(
    "dialect", [["--spreadsheet"], ["--timestamp-format", "M/d/yyyy H:mm"]]
)
def test_report_parses_custom_timestamp_format_and_writes_csv_bundles(
    run, tmp_path, dialect
):
    (tmp_path / "in.csv").write_text(
        f"{CSV_HEADER}\n1,10,MUG,4,12/1/2010 8:26,2.5,7,Aldermark\n"
    )
    run(
        "report",
        "--source",
        tmp_path / "in.csv",
        "--output",
        tmp_path,
        "--csv-bundles",
        *dialect,
    )
    customers, summary_stats = (
        ds.dataset(tmp_path / sheet, format="csv").to_table().to_pydict()
        for sheet in ("Support/Customers", "Descriptive/Description")
    )
    assert (
        customers["Customer ID"],
        customers["TotalSpent(M)"],
        customers["RFMScore"],
    ) == ([7], [10], [411])
    assert summary_stats["Statistic"] == [
        "count",
        "mean",
        "std",
        "min",
        "25%",
        "50%",
        "75%",
        "max",
    ]
    assert summary_stats["Quantity"] == [1, 4, None, 4, 4, 4, 4, 4]


def test_merge_creates_table_and_applies_feed(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        invoice_lines=[line()],
        invoice_feed=[make_feed_message(1, price="2")],
    )
    assert "3.000" in run(
        "merge",
        "customers",
        "--data",
        data_dir,
        "--table",
        tmp_path / "table",
        "--compact",
    )


def test_stream_resumes_from_checkpoint_and_reads_file_with_old_mtime(run, tmp_path):
    command = (
        "stream",
        "revenue",
        "--source",
        tmp_path / "in",
        "--table",
        tmp_path / "table",
        "--state-partitions",
        1,
    )
    write_parquet(
        tmp_path / "in" / "1.parquet", "invoice_feed", [make_feed_message(1, price="2")]
    )
    assert "2.000" in run(*command)
    write_parquet(
        tmp_path / "in" / "2.parquet",
        "invoice_feed",
        [make_feed_message(1, price="2"), make_feed_message(2, price="5")],
    )
    os.utime(tmp_path / "in" / "2.parquet", (0, 0))
    assert "7.000" in run(*command)


def test_stream_exits_when_required_ledger_is_missing(run):
    with pytest.raises(SystemExit):
        run("stream", "winners", "--source", "in", "--table", "out")
