"""Helpers for comparing a DataFrame with a DuckDB query result or another DataFrame."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point noise."""
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_labels(result: DataFrame, column: str = "cluster") -> list:
    """Collect the values of one column, ordered by question id."""
    return [label for _, label in rows(result, "question_id", column)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return exact_keys + [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type) and data_type.tz:
        return "instant"
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
