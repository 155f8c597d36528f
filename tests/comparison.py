"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

import math

import duckdb
import pyarrow as pa

from kithstars.sources.tables import SCHEMAS, table_path


def connect(data_dir):
    """Open a DuckDB connection with a view for every table in the data directory."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def rows_of(table):
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def physical_plan(df):
    """Return a DataFrame's formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual = sorted(
        actual if isinstance(actual, list) else rows_of(actual), key=_values_match
    )
    expected = sorted(expected, key=_values_match)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual, query, data_dir, in_order=False):
    """Assert that an Arrow table matches the columns, types and rows of a DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert _columns(actual) == _columns(
        expected
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, rows_of(expected))
    assert not in_order or rows_of(actual) == rows_of(
        expected
    ), "the rows are in another order"


def _columns(table):
    return [(field.name, field.type.id) for field in table.schema]


def _values_match(row):
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _same(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
