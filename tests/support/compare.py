"""Helpers for comparing query results as multisets of rows, ignoring row order."""

import math

import duckdb

from tests.support.builders import TABLE_SCHEMAS
from tillroll.sql_definitions import load_sql_definition


def collect_rows(df):
    return df.toArrow().to_pylist()


def query_duckdb(name, data_dir):
    """Query an input table or SQL definition with DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        rows = connection.execute(
            load_sql_definition(name) or f"FROM {name}"
        ).fetchall()
        column_names = [column[0] for column in connection.description]
    return [dict(zip(column_names, row, strict=True)) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, with a float tolerance to allow for summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, actual_row


def _row_sort_key(row):
    exact_keys = [repr(value) for value in row.values() if not isinstance(value, float)]
    float_keys = [
        f"{value + 0.0:.7g}" for value in row.values() if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
