"""Jobs that report on wallet activity and maintain the persisted activity tables."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.operators import behaviour, deliveries, silence
from lapsecast.operators.balances import compute_range_and_trend
from lapsecast.operators.joins import collect_bounded
from lapsecast.operators.transactions import to_transaction_legs, filter_to_population
from lapsecast.settings import STUDY, Period, Study
from lapsecast.sources.merged_table import MergedTable
from lapsecast.sources.scratch import resolve_work_dir
from lapsecast.sources.tables import overwrite_partitions
from lapsecast.sources.wallet import WalletData

# Maximum number of (file, delivery month) pairs merged in one run.
MAX_FILES = 1_000_000
_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


def txn_type_shares(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the shares of transfers, merchant payments, bills, cash-in and cash-out per account and side."""
    data = WalletData(spark, data_dir)
    return filter_to_population(
        behaviour.compute_type_shares(
            to_transaction_legs(data.transactions(), study.history)
        ),
        data.population(),
    )


def txn_intensity(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the exact median amount and transactions per active day for each account and side."""
    data = WalletData(spark, data_dir)
    return behaviour.compute_intensity(
        data.population(), data.transactions(), study.history
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per account and side in a single pass."""
    data = WalletData(spark, data_dir)
    quantiles = {"amt_p50": 0.5, "amt_p90": 0.9, "amt_p99": 0.99}
    return filter_to_population(
        behaviour.estimate_amount_quantiles(
            to_transaction_legs(data.transactions(), study.history), quantiles
        ),
        data.population(),
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate active account counts per trailing window for each day from the cutoff to the study's end."""
    report_period = Period(study.cutoff, study.span.last)
    return behaviour.estimate_active_accounts(
        WalletData(spark, data_dir).transactions(), report_period, study.windows
    )


def balance_range_trend(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute each account's balance range, daily trend and last known balance over the history period."""
    data = WalletData(spark, data_dir)
    return compute_range_and_trend(data.population(), data.balances(), study.history)


def activity_decline(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the trend in each account's weekly transaction counts to detect declining activity."""
    data = WalletData(spark, data_dir)
    return behaviour.compute_weekly_trend(data.population(), data.transactions(), study)


def inactivity_watchlist(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return accounts that are inactive at the cutoff and can still be contacted before they count as churned."""
    data = WalletData(spark, data_dir)
    return filter_to_population(
        silence.gone_quiet(data.transactions(), study), data.population()
    )


def silence_spells(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return each inactivity period long enough to count as churn, with the reactivation date, if any."""
    data = WalletData(spark, data_dir)
    return silence.spells(
        filter_to_population(
            silence.active_days(data.transactions(), study.span), data.population()
        ),
        study,
    )


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill core point-in-time activity features for each cutoff (weekly by default).

    Writes one partition of `feature_history` per cutoff and returns the full table.
    Rerunning a cutoff overwrites only its partition.
    """
    data = WalletData(spark, data_dir)
    cutoffs = cutoffs or [
        study.cutoff + timedelta(days=days)
        for days in range(0, study.follow_up_days + 1, 7)
    ]
    features = deliveries.build_point_in_time_features(
        data.population(), data.transactions(), cutoffs, study.history_days
    )
    return overwrite_partitions(
        features,
        f"{resolve_work_dir(spark, work_dir, 'backfill')}/feature_history",
        "cutoff_date",
    )


def _find_unmerged_files_by_month(
    listing: DataFrame, table: MergedTable
) -> tuple[list[tuple[str, dict]], dict[str, str]]:
    """Return the unmerged files per delivery month, each flagged with whether that is the file's last month.

    Also returns the full path of each such file. Resets the table if a merged file has been rewritten.
    """
    batches = [json.loads(name) for name in table.batch_names]
    merged = {(file, month) for month, files in batches for file in files}
    completed_files = [
        file
        for _, files in batches
        for file, is_last_month in files.items()
        if is_last_month
    ]
    incomplete_files = listing.filter(~F.col("file").isin(completed_files)).select(
        "file", "month", "file_path"
    )
    candidates = [
        row
        for row in collect_bounded(incomplete_files, MAX_FILES, "new files")
        if row.month is not None
    ]
    pending = sorted({(row.file, row.month) for row in candidates} - merged)

    versions = dict(file.rsplit(" ", 1) for file, _ in merged)
    if any(
        versions.get(name, version) != version
        for name, version in (file.rsplit(" ", 1) for file, _ in pending)
    ):
        table.start_over()
        return _find_unmerged_files_by_month(listing, table)
    last_month_by_file = dict(pending)
    files_by_month = defaultdict(dict)
    for file, month in pending:
        files_by_month[month][file] = month == last_month_by_file[file]
    return sorted(files_by_month.items()), {
        row.file: row.file_path for row in candidates
    }


def daily_activity_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
    max_layers: int = 12,
) -> DataFrame:
    """Upsert new files into `daily_activity` in monthly batches, oldest first, and return the table.

    Each batch records its source files, so later runs read only newly arrived files, regardless of the
    dates they contain. If a merged file has been rewritten, the table is rebuilt from the current files.
    Late-arriving rows update their event date. A month's partition is merged on read until it has more
    than `max_layers` batches, and is then compacted.
    """
    data = WalletData(spark, data_dir)
    transactions = data.transactions().select(
        "*", *(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS)
    )
    version = F.concat_ws("-", "file_size", F.unix_millis("file_modification_time"))
    # File identifiers are expensive to build, so build them per file and month rather than per row.
    listing = (
        transactions.select(
            *_FILE_METADATA_COLUMNS, F.trunc("file_date", "month").alias("month")
        )
        .distinct()
        .withColumns(
            {
                "file": F.concat_ws(" ", data.transaction_file("file_path"), version),
                "month": F.col("month").cast("string"),
            }
        )
    )

    def build_batch(month: str, paths: Iterable[str]) -> DataFrame:
        in_month = F.expr(
            f"file_date BETWEEN DATE'{month}' AND last_day(DATE'{month}')"
        )
        batch_transactions = transactions.filter(
            in_month & F.col("file_path").isin(list(paths))
        )
        return deliveries.build_daily_activity(
            batch_transactions, data.population(), study.span
        )

    table_path = f"{resolve_work_dir(spark, work_dir, 'activity')}/daily_activity"
    schema = deliveries.aggregate_daily_totals(
        to_transaction_legs(transactions, study.span)
    ).schema
    partition_expr = "trunc(activity_date, 'month')"
    table = MergedTable(
        spark,
        table_path,
        schema,
        deliveries.add_daily_activity,
        partition_expr,
        max_layers,
        deliveries.DAY_KEY,
    )
    files_by_month, paths = _find_unmerged_files_by_month(listing, table)
    table.apply_all(
        {
            json.dumps((month, files)): build_batch(month, map(paths.get, files))
            for month, files in files_by_month
        }
    )
    return table.read()
