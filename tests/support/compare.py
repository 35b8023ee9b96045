"""Helpers for comparing a DataFrame with a DuckDB query over the same raw tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sources.schemas import SOURCE_SCHEMAS


def run_sql(sql: str, source: str) -> pa.Table:
    """Run a DuckDB query with the raw tables in ``source`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame, sql: str, source: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the query, with a 1e-12 float tolerance."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, source)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _normalize_rows(actual, ordered), _normalize_rows(expected, ordered)
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a small DataFrame into a Counter of row tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )


def get_input_files(df: DataFrame) -> set[str]:
    """Return the paths of the files containing the DataFrame's rows."""
    return {row[0] for row in df.selectExpr("input_file_name()").distinct().collect()}


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).replace("Etc/", "")) for column in table.schema
    ]


def _normalize_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return (
        rows
        if ordered
        else sorted(rows, key=lambda row: [(v is not None, v) for v in row])
    )


def _values_match(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-12, abs_tol=1e-12)
    return mine == theirs
