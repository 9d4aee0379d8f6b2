"""Helpers for comparing query results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column, sorted with nulls last."""
    return sorted(
        df.select(column_name).toArrow()[0].to_pylist(),
        key=lambda value: (value is None, value),
    )


def _sort_key(row: Sequence) -> tuple:
    def to_exact_key(value) -> str:
        return repr(value.timestamp() if hasattr(value, "timestamp") else value)

    float_keys = [f"{value + 0:.6e}" for value in row if isinstance(value, float)]
    return [
        to_exact_key(value) for value in row if not isinstance(value, float)
    ], float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(
        expected
    ), f"got {_column_types(actual_table)}, expected {_column_types(expected)}"
    assert_rows_equal(actual_table, collect_tuples(expected))
