"""Feature table profiling: narrowest storage types and drift between cutoffs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsecast.functions.numbers import clip
from lapsecast.functions.text import quoted, sql_columns
from lapsecast.operators.feature_table import INTEGER_TYPES, feature_columns
from lapsecast.operators.joins import join_lookup
from lapsecast.operators.ordering import with_running_totals, with_bands
from lapsecast.operators.reshape import name_at_index
from lapsecast.sources.scratch import materialize
from lapsecast.sources.tables import create_literal_df

FLOAT_MAX = 3.4028234663852886e38

# Compare values at this many decimal places so that floating-point summation order cannot break ties.
COMPARISON_DECIMALS = 6

# Log-scale width of the histogram cells (bins) used in the first drift pass. The width does not affect the result.
CELL_WIDTH = 0.01

_SAMPLE_FILTERS = {"before": "is_before", "after": "NOT is_before"}
_CELL_KEY = ["_feature", "cell"]


def to_fixed_point(value: str) -> Column:
    """Convert a column to fixed point with `COMPARISON_DECIMALS` decimal places, preserving order and ties."""
    return F.expr(f"rint({quoted(value)} * 1e{COMPARISON_DECIMALS})")


def _unpivot_features(
    features: DataFrame, feature_cols: list[str], *passthrough_cols: str
) -> DataFrame:
    double_casts = ", ".join(f"double({quoted(name)})" for name in feature_cols)
    # Spark includes the explode in whole-stage codegen only if its input has few columns.
    packed = features.selectExpr(*passthrough_cols, f"array({double_casts}) AS _values")
    return packed.selectExpr(
        *passthrough_cols, "posexplode(_values) AS (_feature, value)"
    )


def _narrowest_type(kind: str, min_value: float, max_value: float) -> str:
    if kind not in INTEGER_TYPES:
        return "double" if max(-min_value, max_value) > FLOAT_MAX else "float"
    limits = zip(INTEGER_TYPES, (2**7, 2**15, 2**31, math.inf))
    return next(
        dtype for dtype, limit in limits if -limit <= min_value and max_value < limit
    )


def infer_narrowest_types(features: DataFrame) -> DataFrame:
    """Return each feature's min, max and the narrowest type in its family (integer or floating point) that fits."""
    feature_cols = feature_columns(features)
    dtypes = dict(features.dtypes)
    min_max_rows = (
        _unpivot_features(features, feature_cols)
        .groupBy("_feature")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    ranges = dict.fromkeys(feature_cols, (None, None)) | {
        feature_cols[index]: bounds for index, *bounds in min_max_rows
    }
    rows = (
        (name, low, high, _narrowest_type(dtypes[name], low or 0, high or 0))
        for name, (low, high) in ranges.items()
    )
    schema = "feature string, min_value double, max_value double, narrow_type string"
    return create_literal_df(features.sparkSession, rows, schema)


def downcast_features(features: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """Cast each feature to the type selected by `infer_narrowest_types`."""
    target_types = {row.feature: row.narrow_type for row in inferred_types.collect()}
    casts = (
        f"CAST({quoted(name)} AS {target_types[name]}) AS {quoted(name)}"
        for name in feature_columns(features)
    )
    return features.selectExpr("account_id", *casts)


def _cell_index(scaled_value: Column) -> Column:
    """Return a cell index that is non-decreasing in the value. As in a sort, null comes first and NaN last."""
    return clip(
        F.signum(scaled_value) * F.log1p(F.abs(scaled_value)) / CELL_WIDTH, -1e9, 1e9
    ).cast("int")


def _cdf_gap(before: str, after: str) -> Column:
    """Return the absolute difference between the two empirical CDFs, given their cumulative count columns."""
    return F.abs(
        F.try_divide(before, "size_before") - F.try_divide(after, "size_after")
    )


def _build_cumulative_histogram(values: DataFrame) -> DataFrame:
    """Compute each sample's value sum and exclusive (`below`) and inclusive (`up_to`) running counts per feature and cell."""
    agg_exprs = {"is_mixed": "min(step) < max(step)"}
    feature_window = Window.partitionBy("_feature")
    window_exprs = {}
    for sample, predicate in _SAMPLE_FILTERS.items():
        agg_exprs |= {
            f"accounts_{sample}": f"count_if({predicate})",
            f"sum_{sample}": f"sum(IF({predicate}, value, NULL))",
        }
        account_count = F.col(f"accounts_{sample}")
        cumulative_count = F.sum(account_count).over(feature_window.orderBy("cell"))
        window_exprs |= {
            f"below_{sample}": cumulative_count - account_count,
            f"up_to_{sample}": cumulative_count,
            f"size_{sample}": F.sum(account_count).over(feature_window),
        }
    return (
        values.groupBy(*_CELL_KEY)
        .agg(*sql_columns(agg_exprs))
        .withColumns(window_exprs)
    )


def _max_gaps_within_cells(values: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each feature's maximum CDF gap within the cells that could exceed its largest gap at a cell boundary."""
    # The gap within a cell is largest when all accounts from one sample sort before those from the other.
    gap_upper_bound = F.greatest(
        _cdf_gap("up_to_before", "below_after"), _cdf_gap("below_before", "up_to_after")
    )
    is_candidate = F.col("is_mixed") & (
        gap_upper_bound > F.max("gap").over(Window.partitionBy("_feature"))
    )
    candidate_cells = cells.withColumn("could_win", is_candidate).filter("could_win")
    value_counts = (
        join_lookup(values, candidate_cells.select(*_CELL_KEY), _CELL_KEY, "semi")
        .groupBy(*_CELL_KEY, "step")
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS accounts_{sample}")
                for sample, predicate in _SAMPLE_FILTERS.items()
            )
        )
    )
    count_cols = {sample: F.col(f"accounts_{sample}") for sample in _SAMPLE_FILTERS}
    running_totals = with_running_totals(
        with_bands(materialize(value_counts), "step"), _CELL_KEY, ["step"], count_cols
    )
    cumulative_exprs = {
        sample: F.col(f"below_{sample}") + F.col(sample) for sample in _SAMPLE_FILTERS
    }
    cumulative_counts = join_lookup(
        running_totals, candidate_cells, _CELL_KEY
    ).withColumns(cumulative_exprs)
    return cumulative_counts.groupBy("_feature").agg(
        F.max(_cdf_gap("before", "after")).alias("gap_inside")
    )


def compute_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each feature's mean in both tables and the exact Kolmogorov-Smirnov distance between the tables.

    Features have high cardinality, so grouping by value would hold nearly every value in memory. Values are
    instead binned into cells, whose number depends on the value range rather than the account count. Only
    the cells that may contain the maximum CDF gap are then evaluated at each distinct value.
    """
    feature_cols = feature_columns(before)
    combined = before.select(*map(quoted, feature_cols), F.lit(True).alias("is_before"))
    combined = combined.union(after.select(*map(quoted, feature_cols), F.lit(False)))
    values = _unpivot_features(
        materialize(combined), feature_cols, "is_before"
    ).withColumn("step", to_fixed_point("value"))
    values = values.withColumn("cell", _cell_index(F.col("step")))
    cells = materialize(
        _build_cumulative_histogram(values).withColumn(
            "gap", _cdf_gap("up_to_before", "up_to_after")
        )
    )
    mean_exprs = {
        f"mean_{sample}": f"try_divide(sum(sum_{sample}), sum(accounts_{sample}))"
        for sample in _SAMPLE_FILTERS
    }
    report = cells.groupBy("_feature").agg(
        *sql_columns(mean_exprs), F.max("gap").alias("gap")
    )
    return report.join(
        _max_gaps_within_cells(values, cells), "_feature", "left"
    ).select(
        name_at_index("_feature", feature_cols).alias("feature"),
        *mean_exprs,
        F.greatest("gap", "gap_inside").alias("ks_distance"),
    )
