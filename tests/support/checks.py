"""Helpers for comparing query results and temporarily overriding Spark configuration."""

import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import TABLES
from wardtally.operators.skew import MIN_PIECE_ROWS_SETTING
from wardtally.statements import load_query

# Force large-table code paths on small inputs: split hot keys and disable automatic broadcast joins.
LARGE_DATA_CONF = {
    MIN_PIECE_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Lower the target partition size so that a few kilobytes need more than one task.
SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(source) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_duckdb(source: str, query: str) -> list[tuple]:
    return connect_duckdb(source).execute(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, ignoring order unless `ordered`. Floats get a tolerance for summation order."""
    if not ordered:
        actual = sorted(actual, key=_non_float_sort_key)
        expected = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, query_name: str, source: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same schema and rows as the named SQL query run in DuckDB."""
    connection = connect_duckdb(source).execute(load_query(query_name))
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in connection.description
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(df), connection.fetchall(), ordered)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-8)
    return got == wanted
