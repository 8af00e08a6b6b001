"""Shared test helpers for locating test data, running DuckDB queries and comparing rows."""

import importlib
import inspect
import io
import math
import os
import pkgutil
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path
from types import ModuleType

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from tallyforge.session import configured
from tallyforge.sql_text import get_equivalent_sql

# Lower the hot-key and broadcast thresholds and disable partition coalescing so small inputs exercise skew handling.
FORCE_SKEW_HANDLING_CONF = {
    HOT_KEY_ROWS_CONF: "7",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def find_queries(module: ModuleType) -> list[Callable]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        query
        for name, query in functions
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]


def find_queries_with_sql(package: ModuleType) -> list[Callable]:
    module_names = [
        module.name
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if name.endswith(".queries")
    ]
    return [
        query
        for module in modules
        for query in find_queries(module)
        if get_equivalent_sql(query)
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the shuffle data files currently on disk for a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for path in local_dirs
        for _, _, names in os.walk(path)
        for name in names
        if name.endswith(".data")
    }


def run_sql(sql: str, input_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in collect_records(df)), key=_sort_key)


def _is_number(value: object) -> bool:
    return isinstance(value, int | float | Decimal)


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (3, [_sort_key(item) for item in value])
    if _is_number(value):
        return (2, float(f"{value:.8g}") if value != int(value) else int(value))
    return (0, "") if value is None else (1, str(value))


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if _is_number(actual) and _is_number(expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for numeric rounding error."""
    assert len(actual) == len(expected)
    assert [list(row) for row in actual[:1]] == [list(row) for row in expected[:1]]
    sorted_rows = (
        sorted((list(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(
        collect_records(df),
        [dict(zip(df.columns, row, strict=True)) for row in expected],
    )


def assert_matches_sql(spark: SparkSession, query: Callable, input_dir: str) -> None:
    assert_same_rows(
        collect_records(query(spark, input_dir)),
        run_sql(get_equivalent_sql(query), input_dir),
    )


def assert_matches_sql_under_stress(spark: SparkSession, query: Callable) -> None:
    """Assert SQL equivalence with forced skew handling, a non-UTC time zone, and edge-case data if available."""
    input_dir = (
        data_dir("odd") if Path(data_dir("odd")).is_dir() else data_dir("sf0.001")
    )
    with configured(
        spark,
        FORCE_SKEW_HANDLING_CONF | {"spark.sql.session.timeZone": "Pacific/Chatham"},
    ):
        assert_matches_sql(spark, query, input_dir)
