"""Harrell's concordance index (C-index), computed exactly without materializing pairs.

A pair of accounts is comparable if one churned and the other survived longer, or equally long but was
censored. It is concordant if the churned account has the higher risk; tied risks count as half.

Accounts with identical risk and labels are first aggregated into weighted *cells*. Risk and duration are
then each bucketed into bands, and every pair is counted in exactly one of three steps of bounded task size:

1. within a risk band, on the original cells;
2. within a duration band, with each risk replaced by its band;
3. across both, on the grid of bands, which is further partitioned into strips if too large for one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.operators.joins import join_lookup
from lapsecast.operators.ordering import (
    BAND_COL,
    ROWS_PER_TASK,
    band_count,
    is_single_value_bucket,
    with_bands,
)
from lapsecast.operators.pair_counts import RiskLevelCounts, count_pairs
from lapsecast.operators.reshape import name_at_index
from lapsecast.settings import LABEL_COLUMNS
from lapsecast.sources.scratch import materialize
from lapsecast.sources.tables import create_literal_df

# Column holding the duration band; BAND_COL holds the risk band.
PERIOD_COL = "_period"

_PAIR_COUNT_COLUMNS = ("comparable_pairs", "concordant_pairs", "tied_pairs")

# Pair counts are decimals because they overflow a long beyond a few billion accounts.
_PAIR_COUNT_PRECISION = 28
PAIR_COUNT_SCHEMA = ", ".join(
    f"{name} decimal({_PAIR_COUNT_PRECISION})" for name in _PAIR_COUNT_COLUMNS
)

_MIN_STRIP_WIDTH = 16


class Grid(NamedTuple):
    """The number of risk bands and duration bands, and the target number of cells per task."""

    bands: int
    periods: int
    cells_per_task: int


def compute_pair_count_arrays(cells: RiskLevelCounts) -> dict[str, pa.Array]:
    """Return the pair counts for the given cells as single-row Arrow columns."""
    return {
        name: pa.array([count], pa.decimal128(_PAIR_COUNT_PRECISION))
        for name, count in zip(_PAIR_COUNT_COLUMNS, count_pairs(cells))
    }


def tally(
    cells: DataFrame, group_cols: Sequence[str], subgroup_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the pairs within each group of `group_cols` and `subgroup_cols`. Groups must be bounded in size."""

    def count_group_pairs(group: pa.Table) -> pa.Table:
        level_counts = RiskLevelCounts.of(
            *(
                group[name].to_numpy()
                for name in ("risk", *LABEL_COLUMNS, "events", "accounts")
            )
        )
        return pa.table(
            {name: group[name][:1] for name in group_cols}
            | compute_pair_count_arrays(level_counts)
        )

    return cells.groupBy(*group_cols, *subgroup_cols).applyInArrow(
        count_group_pairs,
        f"{cells.select(*group_cols).schema.toDDL()}, {PAIR_COUNT_SCHEMA}",
    )


def merge_cells(cells: DataFrame, *keys: Column | str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("events").alias("events"), F.sum("accounts").alias("accounts")
    )


def _aggregate_cells(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = rows.groupBy(*group_cols, *LABEL_COLUMNS, PERIOD_COL).agg(
        F.count("*").alias("accounts")
    )
    return counts.withColumn("events", F.col("accounts") * F.col("event_flag"))


def _compute_tie_corrections(within_band_counts: DataFrame) -> DataFrame:
    """Return additive corrections for a coarser count that treated all within-band pairs as ties."""
    tie_correction = F.col("tied_pairs") - F.col("comparable_pairs")
    return within_band_counts.withColumns(
        {"comparable_pairs": F.lit(0), "tied_pairs": tie_correction}
    )


def _count_pairs_across_bands(
    coarse_cells: DataFrame, group_cols: Sequence[str], grid: Grid
) -> DataFrame:
    """Count all pairs using the risk band as the risk, so that pairs within a band count as tied."""
    cells = coarse_cells.withColumnRenamed(BAND_COL, "risk")
    pair_counts = tally(cells, group_cols, [PERIOD_COL])
    cells = merge_cells(
        cells, *group_cols, "risk", F.col(PERIOD_COL).alias("duration_days")
    ).withColumn("event_flag", F.lit(1))
    # Each boundary value gets its own band, which doubles the band count.
    num_bands = 2 * grid.bands
    strip_width = max(_MIN_STRIP_WIDTH, grid.cells_per_task // (2 * grid.periods))
    while num_bands > strip_width:
        strips = cells.withColumn("_strip", F.expr(f"risk DIV {strip_width}"))
        pair_counts = pair_counts.unionByName(
            _compute_tie_corrections(tally(strips, group_cols, ["_strip"]))
        )
        cells = merge_cells(
            strips, *group_cols, F.col("_strip").alias("risk"), *LABEL_COLUMNS
        )
        num_bands = math.ceil(num_bands / strip_width)
    return pair_counts.unionByName(tally(cells, group_cols))


def combine_pair_counts(
    within_band_counts: DataFrame,
    coarse_cells: DataFrame | None,
    group_cols: Sequence[str],
    grid: Grid,
) -> DataFrame:
    """Compute the C-index from `within_band_counts` and, if there are multiple risk bands, their `coarse_cells`."""
    comparable, concordant, tied = map(F.col, _PAIR_COUNT_COLUMNS)
    partial_counts = (
        within_band_counts
        if coarse_cells is None
        else _count_pairs_across_bands(coarse_cells, group_cols, grid).unionByName(
            _compute_tie_corrections(within_band_counts)
        )
    )
    totals = partial_counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _PAIR_COUNT_COLUMNS)
    )
    c_index = F.try_divide(
        (2 * concordant + tied).cast("double"), (2 * comparable).cast("double")
    )
    return totals.select(
        *group_cols,
        *(F.col(name).cast("long") for name in _PAIR_COUNT_COLUMNS),
        c_index.alias("c_index"),
    )


def _num_periods(size: int, rows_per_task: int) -> int:
    return max(2, math.ceil((size + 1) / rows_per_task))


def _unpivot_risks(
    accounts: DataFrame,
    risks: Mapping[str, Column | str],
    group_cols: Sequence[str],
    rows_per_task: int,
) -> tuple[DataFrame, int]:
    """Return one row per account and risk score, indexed by `_risk`, along with the account count."""
    projected = accounts.select(
        *group_cols, *LABEL_COLUMNS, F.array(*risks.values()).alias("_risks")
    )
    materialized = materialize(projected)
    num_accounts = materialized.count()
    banded = with_bands(
        materialized,
        "duration_days",
        _num_periods(num_accounts, rows_per_task),
        num_accounts,
        PERIOD_COL,
    )
    return (
        banded.select("*", F.posexplode("_risks").alias("_risk", "risk")).drop(
            "_risks"
        ),
        num_accounts,
    )


def _attach_risk_names(
    report: DataFrame, risk_names: Sequence[str], group_cols: Sequence[str], name: str
) -> DataFrame:
    """Replace risk indices with names. Ungrouped reports keep one row per risk score even with no accounts."""
    if not group_cols:
        risk_indices = create_literal_df(
            report.sparkSession, zip(range(len(risk_names))), "_risk int"
        )
        report = risk_indices.join(report, "_risk", "left").fillna(
            0, [c for c in _PAIR_COUNT_COLUMNS if c in report.columns]
        )
    return report.select(name_at_index("_risk", risk_names).alias(name), "*").drop(
        "_risk"
    )


def compute_concordance(
    accounts: DataFrame,
    risks: Mapping[str, Column | str],
    group_cols: Sequence[str] = (),
    name: str = "model",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the exact C-index of each risk score over the pairs within each group of labelled accounts.

    Returns `name`, `group_cols`, comparable_pairs, concordant_pairs, tied_pairs and c_index, which is
    null if there are no comparable pairs. Risk scores must not be null or NaN.
    """
    rows, num_accounts = _unpivot_risks(accounts, risks, group_cols, rows_per_task)
    min_bands = (
        math.ceil(num_accounts * len(risks) / rows_per_task)
        if num_accounts > rows_per_task
        else 1
    )
    num_bands = max(math.ceil(band_count(rows) / len(risks)), min_bands)
    keys = ["_risk", *group_cols]
    banded = with_bands(rows, "risk", num_bands, num_accounts * len(risks))
    within_band_counts = tally(
        _aggregate_cells(
            banded.filter(~is_single_value_bucket()), [*keys, BAND_COL, "risk"]
        ),
        keys,
        [BAND_COL],
    )
    grid = Grid(num_bands, _num_periods(num_accounts, rows_per_task), rows_per_task)
    return _attach_risk_names(
        combine_pair_counts(
            within_band_counts, _aggregate_cells(banded, [*keys, BAND_COL]), keys, grid
        ),
        list(risks),
        group_cols,
        name,
    )


def compute_concordance_bounds(
    accounts: DataFrame,
    risks: Mapping[str, Column | str],
    max_width: float = 0.01,
    name: str = "model",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute guaranteed lower and upper bounds on the C-index, at most `max_width` apart.

    Only counts per risk band and duration are shuffled, so pairs within a multi-value band remain
    unresolved. If that leaves the bounds wider than `max_width`, the bands that may exceed their
    share of the error budget are counted exactly.
    """
    rows, num_accounts = _unpivot_risks(accounts, risks, (), rows_per_task)
    num_bands = math.ceil(3 * len(risks) / max_width)
    banded = with_bands(rows, "risk", num_bands, num_accounts * len(risks))
    coarse_cells = _aggregate_cells(banded, ["_risk", BAND_COL])
    # Count the multi-value bands again on their own to distinguish unresolved pairs from true ties.
    mixed_only_flags = F.when(is_single_value_bucket(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    grid = Grid(num_bands, _num_periods(num_accounts, rows_per_task), rows_per_task)
    pair_counts = _count_pairs_across_bands(
        coarse_cells.withColumn("_mixed_only", F.explode(mixed_only_flags)),
        ["_risk", "_mixed_only"],
        grid,
    )
    totals = materialize(
        pair_counts.groupBy("_risk").agg(
            F.expr("sum(IF(_mixed_only, 0, comparable_pairs)) AS pairs"),
            F.expr(
                "sum(IF(_mixed_only, 0, 2 * concordant_pairs + tied_pairs)) AS halves"
            ),
            F.expr("sum(IF(_mixed_only, tied_pairs, 0)) AS undecided"),
        )
    )
    risks_to_refine = totals.filter(F.col("undecided") > max_width * F.col("pairs"))
    if not risks_to_refine.isEmpty():
        multi_value_bands = merge_cells(
            coarse_cells.filter(~is_single_value_bucket()), "_risk", BAND_COL
        ).join(risks_to_refine, "_risk")
        bands_to_refine = multi_value_bands.filter(
            F.col("events").cast("double") * F.col("accounts")
            > max_width / num_bands * F.col("pairs")
        )
        rows_to_refine = join_lookup(
            banded,
            bands_to_refine.select("_risk", BAND_COL),
            ["_risk", BAND_COL],
            "semi",
        )
        band_rows = rows_to_refine.selectExpr(
            "_risk AS number", f"{BAND_COL} AS band", "risk", *LABEL_COLUMNS
        )
        corrections = compute_concordance(
            band_rows, {"risk": "risk"}, ["number", "band"], rows_per_task=rows_per_task
        ).selectExpr(
            "number",
            "0",
            "2 * concordant_pairs + tied_pairs - comparable_pairs",
            "-comparable_pairs",
        )
        totals = (
            totals.union(corrections)
            .groupBy("_risk")
            .agg(*(F.sum(c).alias(c) for c in totals.columns[1:]))
        )
    signs = {"c_estimate": 0, "c_lower": -1, "c_upper": 1}
    c_index_exprs = (
        f"try_divide(DOUBLE(halves + {sign} * undecided), DOUBLE(2 * pairs)) AS {c}"
        for c, sign in signs.items()
    )
    return _attach_risk_names(
        totals.selectExpr("_risk", "BIGINT(pairs) AS comparable_pairs", *c_index_exprs),
        list(risks),
        (),
        name,
    )
