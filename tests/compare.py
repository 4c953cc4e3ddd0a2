"""Helpers for comparing tables, ignoring row order and floating-point rounding error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketframe.plans import sql
from marketframe.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "3GB"})
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table)
    return connection


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.render_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, including duplicates. Null and NaN are not equal."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in different rows"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=1e-12, err_msg=name
            )
        else:
            mismatches = actual.filter(pc.not_equal(actual_col, expected_col))
            assert (
                mismatches.num_rows == 0
            ), f"{name} differs in {mismatches.slice(0, 3).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
