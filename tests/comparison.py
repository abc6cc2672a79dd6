"""Helpers for comparing Spark results with reference SQL results and expected rows."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.tables import table_path
from tillroll.sql_checks import build_check_sql


def get_expected_result(result_name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for ``result_name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(build_check_sql(result_name)).to_arrow_table()


def assert_tables_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floating-point values are compared with a tolerance."""
    actual = df.toArrow()
    assert dict(zip(actual.schema.names, actual.schema.types)) == dict(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, (left, right) in enumerate(zip(actual_col, expected_col))
                if left != right
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} should be {expected.slice(index, 1).to_pylist()}"
            )


def to_row_counter(df: DataFrame) -> Counter:
    """Collect a small DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert to_row_counter(df) == Counter(expected)
