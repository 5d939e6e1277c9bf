"""Wallet table schemas and helpers for casting loosely typed data to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.functions.text import quoted
from lapsecast.settings import CURVE_MODELS, HORIZONS, RISK_MODELS, SCORE_COLUMNS

_MODEL_OUTPUT_SCHEMA = {
    "account_id": "string",
    "fold": "int",
    **{f"risk_{model}": "float" for model in RISK_MODELS},
    **{
        f"prob_{horizon}_{model}": "float"
        for model in CURVE_MODELS
        for horizon in HORIZONS
    },
    **{f"prob_{horizon}_h{horizon}": "float" for horizon in HORIZONS},
}

TABLE_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "wallet_txns": {
        "src_account": "string",
        "dst_account": "string",
        "trx_datetime": "timestamp_ntz",
        "trx_type": "string",
        "trx_amt": "double",
        "file_date": "date",
    },
    "txn_text_feed": {
        "line_id": "bigint",
        **dict.fromkeys(
            ("src_account", "dst_account", "trx_datetime", "trx_type", "trx_amt"),
            "string",
        ),
    },
    "dayend_balance": {
        "account_id": "string",
        "balance_date": "date",
        "available_balance": "double",
    },
    "train_labels": {
        "account_id": "string",
        "duration_days": "double",
        "event_flag": "int",
    },
    "test_accounts": {"account_id": "string"},
    "prior_oof_scores": _MODEL_OUTPUT_SCHEMA,
    "prior_test_scores": _MODEL_OUTPUT_SCHEMA,
    "submitted_scores": {
        "account_id": "string",
        **dict.fromkeys(SCORE_COLUMNS, "double"),
        "run_date": "date",
    },
}

# Export columns to fall back to when the declared column is missing.
_FALLBACK_COLUMNS = {"balance_date": "date", "file_date": "trx_datetime"}


def schema_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items())


def try_cast_column(name: str, source_type: str, target_type: str) -> Column:
    """Cast a column, returning null on failure. A bigint cast to a date or timestamp is read as epoch nanoseconds."""
    column = F.col(quoted(name))
    if source_type == target_type:
        return column
    if source_type == "bigint" and target_type in ("date", "timestamp_ntz"):
        microseconds = f"{quoted(name)} DIV 1000"
        column = F.expr(
            f"TIMESTAMP_NTZ'1970-01-01' + ({microseconds}) * INTERVAL '0.000001' SECOND"
        )
    elif source_type == "string" and target_type == "int":
        column = column.try_cast("double")
    return column.try_cast(target_type)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns by case-insensitive name and cast them to the declared types.

    Columns that already have the right type are not cast, which preserves predicate pushdown.
    """
    input_cols = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    sources = {
        name: input_cols.get(name) or input_cols.get(_FALLBACK_COLUMNS.get(name))
        for name in TABLE_SCHEMAS[table]
    }
    if missing_cols := [name for name, source in sources.items() if source is None]:
        raise ValueError(f"Table {table} lacks the columns {', '.join(missing_cols)}")
    return df.select(
        *(
            try_cast_column(*sources[name], dtype).alias(name)
            for name, dtype in TABLE_SCHEMAS[table].items()
        )
    )
