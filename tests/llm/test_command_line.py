"""Tests for the corpus query CLI, run against the shared test SparkSession."""

import pyarrow.dataset as ds
import pytest

from tillroll.llm import __main__ as command_line
from tillroll.registry import get_package_queries


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert (
        len(get_package_queries("llm").keys() & set(capsys.readouterr().out.split()))
        == 10
    )


def test_save_writes_full_query_result(spark, monkeypatch, small_data, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        ["document_shards", "--data", small_data, "--save", str(tmp_path / "shards")]
    )
    saved, source = (
        ds.dataset(path).to_table()
        for path in (tmp_path / "shards", f"{small_data}/documents.parquet")
    )
    assert sorted(saved["doc_id"].to_pylist()) == sorted(source["doc_id"].to_pylist())
