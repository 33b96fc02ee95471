"""Helpers for comparing Spark results against reference SQL run on DuckDB."""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame

from tillmark.crosscheck import get_reference_sql, with_shared_relations
from tillmark.sources.staging import TEXT_COLUMNS


def run_sql(staging: str, sql: str, tables: Iterable[str] = TEXT_COLUMNS) -> list[dict]:
    """Run self-contained SQL on DuckDB over the Parquet tables in a directory (the staging tables by default)."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{staging}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def expected(staging: str, query_name: str) -> list[dict]:
    """Run one of the library's reference queries and return its rows."""
    return run_sql(staging, get_reference_sql(query_name))


def run_sql_with_shared_relations(staging: str, sql: str) -> list[dict]:
    """Run SQL that can select from the library's reference queries by name."""
    return run_sql(staging, with_shared_relations(sql))


def records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def run_concurrently(
    func: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Call `func` for each case in a thread pool, since a Spark job on small tables uses only one core."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _sort_key(record: Mapping) -> tuple:
    exact_values = [
        (value is None, value)
        for _, value in sorted(record.items())
        if not isinstance(value, float | None)
    ]
    float_or_null_flags = [
        (name, isinstance(value, float | None))
        for name, value in sorted(record.items())
    ]
    return float_or_null_flags, exact_values


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that the rows match, ignoring order. Doubles allow for rounding error; all other values must be equal."""
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
