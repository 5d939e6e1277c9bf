"""Helpers for unpivoting columns and annotating small reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.sources.scratch import materialize


def unpivot_variants(
    df: DataFrame, id_cols: Sequence[str], variants: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Return one row per input row and variant. A variant maps output column names to columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return df.select(*id_cols, F.inline(F.array(*structs)))


def name_at_index(index_col: str, names: Sequence[str]) -> Column:
    """Look up a name by zero-based index, so shuffles can carry an integer instead of a string."""
    return F.get(F.split(F.lit("\n".join(names)), "\n"), F.col(index_col))


def with_best_flag(
    report: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add `is_best`, true only for the first row when sorted by `order_cols`."""
    report = materialize(report)
    best = (
        report.orderBy(*order_cols)
        .limit(1)
        .select(*key_cols, F.lit(True).alias("is_best"))
    )
    return report.join(F.broadcast(best), list(key_cols), "left").fillna(
        {"is_best": False}
    )
