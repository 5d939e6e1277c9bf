"""Helpers for writing small test datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lapsecast.sources.schemas import TABLE_SCHEMAS

PROFILE_COLUMNS = dict.fromkeys(
    ("account_id", "account_type", "account_open_date", "gender", "region"), "string"
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "FLOAT[]": "array<float>",
}


def write_table(
    data_dir: Path | str, name: str, rows: Iterable[Sequence], part: str | None = None
) -> None:
    """Write a wallet table as a single Parquet file, or as a part file in its directory if `part` is given."""
    columns = PROFILE_COLUMNS if name == "kyc" else TABLE_SCHEMAS[name]
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    path = Path(data_dir) / f"{name}.parquet"
    if part is not None:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_predictions(
    data_dir: Path | str, accounts: Sequence[tuple[float, float, float, int]]
) -> None:
    """Write labels and identical predictions for six models from (risk, probability, duration, event) tuples."""
    rows = [(f"a{i}", *account) for i, account in enumerate(accounts)]
    predictions = [
        (account_id, 1, *[risk] * 6, *[probability] * 12)
        for account_id, risk, probability, *_ in rows
    ]
    write_table(data_dir, "prior_oof_scores", predictions)
    write_table(
        data_dir,
        "train_labels",
        [(account_id, duration, event) for account_id, _, _, duration, event in rows],
    )


def read_table(data_dir: Path | str, name: str) -> list[tuple]:
    columns = PROFILE_COLUMNS if name == "kyc" else TABLE_SCHEMAS[name]
    return [
        tuple(row[column] for column in columns)
        for row in pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
    ]


def copy_tables(source_dir: Path | str, target_dir: Path, *excluded_tables: str) -> str:
    for name in ("kyc", *TABLE_SCHEMAS):
        if name not in excluded_tables:
            write_table(target_dir, name, read_table(source_dir, name))
    return str(target_dir)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, e, 1e-6) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_approx_equal(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, allowing for floating-point error."""
    actual_rows = _sort_rows(actual_df.collect())
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        cells = zip(actual_df.columns, actual_row, expected_row, strict=True)
        differences = {
            name: (a, e) for name, a, e in cells if not _is_close(a, e, tolerance)
        }
        assert not differences, f"Row {actual_row[:3]} differs: {differences}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the schema (column names, order and types) and rows match the result of `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        assert actual_df.dtypes == [
            (name, DUCKDB_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in expected_schema
        ]
        assert_rows_approx_equal(actual_df, connection.execute(sql).fetchall())


def brute_force_pair_counts(
    accounts: Sequence[tuple[float, float, int]],
) -> tuple[int, int, int]:
    """Count comparable, concordant and tied pairs by checking every pair of (risk, duration, event) tuples."""
    pairs = [
        (risk, other_risk)
        for risk, duration, event in accounts
        if event
        for other_risk, other_duration, other_event in accounts
        if other_duration > duration or (other_duration == duration and not other_event)
    ]
    return len(pairs), sum(a > b for a, b in pairs), sum(a == b for a, b in pairs)


def c_index(accounts: Sequence[tuple[float, float, int]]) -> float | None:
    comparable, concordant, tied = brute_force_pair_counts(accounts)
    return (concordant + tied / 2) / comparable if comparable else None
