"""Exact ranks, running totals and quantiles for groups too large for one task.

A window over a whole group would sort it in a single task. Instead, values are split into
range buckets (*bands*) of similar size. Each band is sorted independently, then offset by the
totals of preceding bands from a table with one row per group and band. Band boundaries only affect
load balancing: results are always exact. Grouping columns and values must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsecast.functions.numbers import numeric_array_literal
from lapsecast.operators.joins import join_lookup
from lapsecast.session import shuffle_partition_count
from lapsecast.settings import SEED
from lapsecast.sources.scratch import materialize

BAND_COL = "_band"
BANDS_PER_TASK = 4
MAX_BANDS = 1 << 16
SAMPLES_PER_BAND = 32

# A group up to this size is sorted by one task. At most MAX_LARGE_GROUPS groups are treated as large.
ROWS_PER_TASK = 1_000_000
MAX_LARGE_GROUPS = 100_000


def band_count(rows: DataFrame) -> int:
    return BANDS_PER_TASK * shuffle_partition_count(rows.sparkSession)


def quantile_boundaries(value: str, num_buckets: int) -> Column:
    """Return an aggregate of the `num_buckets - 1` boundaries that split a column into roughly equal buckets."""
    probabilities = numeric_array_literal(
        i / num_buckets for i in range(1, num_buckets)
    )
    return F.percentile_approx(value, probabilities, 8 * num_buckets)


def with_bucket_index(
    rows: DataFrame, value: str, boundaries: Column, size: int, name: str
) -> DataFrame:
    """Add the number of boundaries at or below the value, by binary search over the `size` ascending `boundaries`."""
    indexed = rows.withColumns({"_reached": F.lit(0), "_cuts": boundaries})
    for step in (1 << bit for bit in reversed(range(size.bit_length()))):
        increment = f"IF(get(_cuts, _reached + {step - 1}) <= {value}, {step}, 0)"
        indexed = indexed.withColumn("_reached", F.expr(f"_reached + {increment}"))
    # The explode blocks predicate pushdown, which would inline the search and double the expression at each step.
    return indexed.withColumn(name, F.explode(F.array("_reached"))).drop(
        "_reached", "_cuts"
    )


def sample_for_boundaries(rows: DataFrame, size: int, bands: int) -> DataFrame:
    """Sample enough of the `size` rows to estimate boundaries for the given number of bands."""
    return rows.sample(min(1.0, SAMPLES_PER_BAND * bands / max(size, 1)), seed=SEED)


def with_bands(
    rows: DataFrame,
    value: str,
    bands: int | None = None,
    size: int | None = None,
    name: str = BAND_COL,
) -> DataFrame:
    """Add a band index that is non-decreasing in the value. Triggers a count of `rows` unless `size` is given.

    Rows equal to a boundary get their own odd-numbered band. Frequent values become boundaries,
    so even bands stay small, and odd bands need no sorting regardless of size. Boundaries are
    computed across all rows, which also bounds the band sizes within each group.
    """
    size = rows.count() if size is None else size
    bands = max(2, min(bands or min(band_count(rows), math.isqrt(size)), MAX_BANDS))
    boundaries = sorted(
        set(
            sample_for_boundaries(rows, size, bands)
            .agg(quantile_boundaries(value, bands))
            .first()[0]
            or ()
        )
    )
    boundary_array = numeric_array_literal(boundaries, dict(rows.dtypes)[value])
    is_boundary = F.get(boundary_array, F.col(name) - 1).eqNullSafe(F.col(value))
    bucketed = with_bucket_index(rows, value, boundary_array, len(boundaries), name)
    return bucketed.withColumn(name, 2 * F.col(name) - is_boundary.cast("int"))


def is_single_value_bucket() -> Column:
    """Return whether the row's band contains only rows equal to a boundary."""
    return F.col(BAND_COL) % 2 == 1


def with_running_totals(
    banded: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Add each measure's inclusive running total as NAME and its group total as NAME_total.

    The bands in `banded` must follow `order_cols`, which must uniquely order the rows of each group.
    """
    direction = F.desc if descending else F.asc
    band_keys = [*group_cols, BAND_COL]
    band_order = Window.partitionBy(*group_cols).orderBy(direction(BAND_COL))
    preceding_bands = band_order.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = band_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        banded.groupBy(*band_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *band_keys,
            *(
                F.coalesce(F.sum(name).over(preceding_bands), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ),
            *(F.sum(name).over(all_bands).alias(f"{name}_total") for name in measures),
        )
    )
    band_window = (
        Window.partitionBy(*band_keys)
        .orderBy(*map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(f"_before_{name}") + F.sum(measure).over(band_window)
        for name, measure in measures.items()
    }
    return (
        banded.join(offsets, band_keys)
        .withColumns(running_totals)
        .drop(*(f"_before_{name}" for name in measures))
    )


def _with_position_ranges(
    counts: DataFrame, group_cols: Sequence[str], order_col: str, offset: Column
) -> DataFrame:
    """Add each row's zero-based position range [`_start`, `_end`) from the cumulative counts."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = offset + F.sum("count").over(running_window)
    return counts.withColumns({"_start": end - F.col("count"), "_end": end})


def _bucket_position_ranges(banded: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each band's position range within its group of `_size` rows."""
    band_ranges = _with_position_ranges(
        banded.groupBy(*group_cols, BAND_COL).count(), group_cols, BAND_COL, F.lit(0)
    )
    return band_ranges.withColumn(
        "_size", F.sum("count").over(Window.partitionBy(*group_cols))
    ).drop("count")


def with_average_ranks(
    rows: DataFrame, group_cols: Sequence[str], value: str, salt_col: str = "account_id"
) -> DataFrame:
    """Add the ascending rank of each value within its group, averaged over ties.

    `twice_rank` is the rank doubled to make it an integer, so its weighted sums tie exactly
    when they are mathematically equal. `unit_rank` is the rank divided by `group_size`, in
    (0, 1]. Rows with a frequent value are salted by `salt_col` to spread them across tasks.
    """
    banded = with_bands(materialize(rows), value)
    salt = F.when(
        is_single_value_bucket(),
        F.pmod(F.xxhash64(salt_col), F.lit(shuffle_partition_count(rows.sparkSession))),
    )
    salted = join_lookup(
        banded, _bucket_position_ranges(banded, group_cols), [*group_cols, BAND_COL]
    ).withColumn("_salt", salt)
    band_window = Window.partitionBy(*group_cols, BAND_COL, "_salt").orderBy(value)
    min_rank = F.col("_start") + F.rank().over(band_window)
    max_rank = F.when(is_single_value_bucket(), F.col("_end")).otherwise(
        F.col("_start") + F.count("*").over(band_window)
    )
    ranked = salted.select(
        *rows.columns,
        (min_rank + max_rank).alias("twice_rank"),
        F.col("_size").alias("group_size"),
    )
    return ranked.withColumn(
        "unit_rank", F.col("twice_rank") / (2 * F.col("group_size"))
    )


def with_approx_ranks(
    rows: DataFrame, rank_cols: Mapping[str, str], tolerance: float = 0.002
) -> DataFrame:
    """Add approximate percentile ranks. `rank_cols` maps each output column to its input column.

    All quantile sketches are built in one pass, without shuffling the rows. Estimates are within
    `tolerance` of the true rank and are non-decreasing in the value.
    """
    num_buckets = math.ceil(1 / tolerance)
    column_boundaries = rows.agg(
        *(quantile_boundaries(value, num_buckets) for value in rank_cols.values())
    ).first()
    for (name, value), boundaries in zip(rank_cols.items(), column_boundaries):
        bucketed = with_bucket_index(
            rows, value, numeric_array_literal(boundaries or ()), num_buckets - 1, name
        )
        rows = bucketed.withColumn(name, (F.col(name) + 0.5) / num_buckets)
    return rows


def _contains_quantile_position(probabilities: Mapping[str, float]) -> Column:
    """Return whether the zero-based range [`_start`, `_end`) contains a position needed by any quantile."""
    conditions = (
        f"(_start <= ceil({q!r}D * (_size - 1)) AND _end > floor({q!r}D * (_size - 1)))"
        for q in probabilities.values()
    )
    return F.expr(" OR ".join(conditions))


def _interpolate_quantiles(
    position_ranges: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Linearly interpolate each group's quantiles from its values and their position ranges."""

    def interpolate(probability: float) -> Column:
        position = f"{probability!r}D * (_size - 1)"
        lower = f"min(IF(_end > floor({position}), {value}, NULL))"
        upper = f"min(IF(_end > ceil({position}), {value}, NULL))"
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )

    candidates = position_ranges.filter(_contains_quantile_position(probabilities))
    return candidates.groupBy(*group_cols).agg(
        *(
            interpolate(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles of a few large groups, interpolated at zero-based position q * (n - 1).

    Row counts per band identify the bands containing the required positions, and only those are
    shuffled. `rows` is read several times, so it should be a scan or a materialized result.
    """
    band_keys = [*group_cols, BAND_COL]
    banded = with_bands(rows.select(*group_cols, value), value)
    target_bands = _bucket_position_ranges(banded, group_cols).filter(
        _contains_quantile_position(probabilities)
    )
    band_offsets = target_bands.select(
        *band_keys, "_size", F.col("_start").alias("_offset")
    )
    value_counts = (
        join_lookup(banded, band_offsets, band_keys)
        .groupBy(*band_keys, "_size", "_offset", value)
        .count()
    )
    return _interpolate_quantiles(
        _with_position_ranges(value_counts, band_keys, value, F.col("_offset")),
        group_cols,
        value,
        probabilities,
    )


def exact_quantiles_skewed(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    group_sizes: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute exact quantiles for skewed data, where most groups are small and a few may be very large.

    `group_sizes` holds each group's row count in a `size` column. The distinct values of each small
    group are sorted in a single task; large groups use `exact_quantiles`.
    """
    total_rows, max_group_size = group_sizes.agg(F.sum("size"), F.max("size")).first()
    size_threshold = max(rows_per_task, (total_rows or 0) // MAX_LARGE_GROUPS)

    def compute_small_group_quantiles(df: DataFrame) -> DataFrame:
        position_ranges = _with_position_ranges(
            df.groupBy(*group_cols, value).count(), group_cols, value, F.lit(0)
        )
        ranges_with_size = position_ranges.withColumn(
            "_size", F.sum("count").over(Window.partitionBy(*group_cols))
        )
        return _interpolate_quantiles(
            ranges_with_size, group_cols, value, probabilities
        )

    if (max_group_size or 0) <= size_threshold:
        return compute_small_group_quantiles(rows)
    large_groups = group_sizes.filter(F.col("size") > size_threshold).select(
        *group_cols
    )
    large_group_quantiles = exact_quantiles(
        materialize(
            join_lookup(
                rows.select(*group_cols, value), large_groups, group_cols, "semi"
            )
        ),
        group_cols,
        value,
        probabilities,
    )
    return compute_small_group_quantiles(
        join_lookup(rows, large_groups, group_cols, "anti")
    ).unionByName(large_group_quantiles)
