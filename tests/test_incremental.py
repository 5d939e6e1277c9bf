"""Test that incremental tables and streams match a full batch run, regardless of arrival order or restarts."""

import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsecast.plans import activity, activity_sql, inputs
from lapsecast.streaming import accounts, accounts_sql, monitoring, monitoring_sql
from lapsecast.streaming.runner import TriggerOptions
from tests.helpers import (
    assert_matches_sql,
    assert_rows_approx_equal,
    copy_tables,
    read_table,
    write_table,
)

ONE_FILE_PER_BATCH = TriggerOptions(max_bytes_per_batch=1)
STREAM_CASES = [
    (accounts.stream_account_totals, "wallet_txns", accounts_sql.ACCOUNT_TOTALS),
    (accounts.stream_churn_status, "wallet_txns", accounts_sql.ACTIVITY_PERIODS),
    (accounts.stream_latest_balance, "dayend_balance", accounts_sql.LATEST_BALANCE),
    (
        monitoring.stream_daily_type_volume,
        "wallet_txns",
        monitoring_sql.DAILY_TYPE_VOLUME,
    ),
    (
        monitoring.stream_urgent_account_returns,
        "wallet_txns",
        monitoring_sql.URGENT_ACCOUNT_RETURNS,
    ),
]


def test_late_arriving_transaction_retracts_churn(spark, awkward_dir, tmp_path):
    data_dir = copy_tables(awkward_dir, tmp_path / "data", "wallet_txns")
    work_dir = str(tmp_path / "work")

    def ingest_batch(part, *timestamps):
        write_table(
            data_dir,
            "wallet_txns",
            [("hub", None, ts, None, None, date(2024, 7, 1)) for ts in timestamps],
            part,
        )
        return accounts.stream_churn_status(spark, data_dir, work_dir)

    may, june = date(2024, 5, 1), date(2024, 6, 20)
    separate_periods = [
        ("hub", may, may, 1, date(2024, 5, 31)),
        ("hub", june, june, 1, None),
    ]
    assert_rows_approx_equal(
        ingest_batch("first", datetime(2024, 5, 1), datetime(2024, 6, 20)),
        separate_periods,
    )
    assert_rows_approx_equal(
        ingest_batch("late", datetime(2024, 5, 31)), [("hub", may, june, 3, None)]
    )


def test_daily_activity_upsert_resumes_mid_month(spark, awkward_dir, tmp_path):
    partial_dir = copy_tables(awkward_dir, tmp_path / "earlier")
    work_dir = str(tmp_path / "work")
    write_table(
        partial_dir,
        "wallet_txns",
        [
            row
            for row in read_table(partial_dir, "wallet_txns")
            if row[-1] < date(2024, 3, 26)
        ],
    )
    activity.daily_activity_upsert(spark, partial_dir, work_dir)
    for _ in range(2):
        activity_df = activity.daily_activity_upsert(spark, awkward_dir, work_dir)
        assert_matches_sql(activity_df, activity_sql.DAILY_ACTIVITY, awkward_dir)


@pytest.mark.parametrize("folder", ["wallet_txns.parquet", "transactions"])
def test_new_file_for_existing_date_is_upserted_exactly_once(spark, tmp_path, folder):
    write_table(tmp_path, "train_labels", [("a", 91.0, 0)])
    write_table(tmp_path, "test_accounts", [])
    (tmp_path / "train_labels.csv").write_text(
        "ACCOUNT_ID,DURATION_DAYS,EVENT_FLAG\na,91,0\n"
    )
    (tmp_path / "test.csv").write_text("ACCOUNT_ID\n")
    (tmp_path / folder).mkdir()

    def upsert_and_collect_totals() -> list:
        activity_df = activity.daily_activity_upsert(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return activity_df.select("txn_rows", "amt_sum").collect()

    for amount, expected in ((10.0, (1, 10.0)), (5.0, (2, 15.0))):
        row = {
            "src_account": "a",
            "dst_account": "b",
            "trx_datetime": datetime(2024, 2, 1),
            "trx_type": "P2P",
        }
        file_date_field = (
            {} if folder == "transactions" else {"file_date": date(2024, 2, 1)}
        )
        arrow_table = pa.Table.from_pylist(
            [row | file_date_field | {"trx_amt": amount}]
        )
        pq.write_table(arrow_table, tmp_path / folder / f"a {amount}.parquet")
        assert upsert_and_collect_totals() == [expected]
    commits = set(tmp_path.glob("work/*/commits/*"))
    assert upsert_and_collect_totals() == [expected]
    assert set(tmp_path.glob("work/*/commits/*")) == commits


def test_backfill_rerun_overwrites_only_its_cutoff_partition(
    spark, awkward_dir, tmp_path
):
    activity.feature_backfill(spark, awkward_dir, str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    rerun_df = activity.feature_backfill(
        spark, awkward_dir, str(tmp_path), cutoffs=[date(2024, 4, 7)]
    )
    assert {
        path.parent.name for path in files_before ^ set(tmp_path.rglob("*.parquet"))
    } == {"cutoff_date=2024-04-07"}
    assert_matches_sql(rerun_df, activity_sql.FEATURE_BACKFILL, awkward_dir)


def test_text_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        parsed_rows = inputs.ingest_text_transactions(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    assert_rows_approx_equal(
        spark.read.parquet(str(tmp_path / "transactions")),
        [row[:-1] for row in parsed_rows if row.status == "kept"],
    )
    invalid_line_ids = {row.line_id for row in parsed_rows if row.status == "bad_time"}
    expected_quarantine = [
        row
        for row in read_table(awkward_dir, "txn_text_feed")
        if row[0] in invalid_line_ids
    ]
    assert_rows_approx_equal(
        spark.read.parquet(str(tmp_path / "quarantine")), expected_quarantine
    )
