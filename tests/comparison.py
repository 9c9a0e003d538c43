"""Helpers for comparing Spark results with DuckDB results."""

import datetime
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from shelfwright.schemas import SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the plain Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table | list[dict], expected: pa.Table | list[dict]
) -> None:
    """Assert that two results have the same columns and exactly the same rows, ignoring row order."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, _to_dicts(result)))
        for result in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _to_dicts(result: pa.Table | list[dict]) -> list[dict]:
    return result.to_pylist() if isinstance(result, pa.Table) else result


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(item)) for name, item in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value
