"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import datetime
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from corater.operators import scoring, skew
from corater.workspace import pin

TOLERANCE = 1e-9

# A small query uses little more than one core, so run several at once.
MAX_CONCURRENT_QUERIES = 6

Query = Callable[[SparkSession, str], DataFrame]


def run_queries_concurrently(
    spark: SparkSession, runs: Iterable[tuple[Query, str]]
) -> Callable[[Query, str], DataFrame]:
    """Run queries concurrently and return a result lookup that re-raises a failed query's error."""

    def run_query(query: Query, data_dir: str) -> DataFrame:
        return pin(query(spark, data_dir))

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        futures = {pair: pool.submit(run_query, *pair) for pair in runs}
    return lambda query, data_dir: futures[query, data_dir].result()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths by disabling broadcast joins and lowering skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(skew, "ROWS_PER_STRIPE", 16)
        patch.setattr(skew, "ROWS_PER_TILE_SIDE", 16)
        patch.setattr(skew, "ROWS_PER_TASK", 20_000)
        patch.setattr(scoring, "ENTRIES_PER_LIST", 16)
        patch.setattr(scoring, "LINKS_PER_TILE", 16)
        patch.setattr(scoring, "CONTRIBUTIONS_PER_SLICE", 900)
        yield


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a UTF-8 file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_part_file_lines(directory: Path | str) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    text = b"".join(
        part.read_bytes() for part in sorted(Path(directory).glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with open_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, with timestamps in UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_plain(row) for row in zip(*columns)]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates, with doubles within ``TOLERANCE``."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(_plain, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    mismatches = [
        (a, b) for a, b in zip(left, right) if a != b and not _values_close(a, b)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query over ``data_dir``."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def _plain(value: object) -> object:
    if isinstance(value, dict):
        return _plain(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]
    return exact_values, float_values


def _values_close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE / 10
        )
    return left == right
