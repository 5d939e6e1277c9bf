"""Tests for daily activity, which shuffles transactions once and then reshuffles only days with late-arriving rows."""

from lapsecast.operators.deliveries import build_daily_activity, aggregate_daily_totals
from lapsecast.operators.transactions import to_transaction_legs, filter_to_population
from lapsecast.settings import STUDY
from tests.helpers import assert_rows_approx_equal


def test_daily_aggregation_and_population_filter_share_one_shuffle(spark, capsys):
    # Synthetic skewed data: one account receives a third of the transactions.
    transactions_df = spark.range(6000).selectExpr(
        "STRING(id % 500) AS src_account",
        "STRING(IF(id % 3 = 0, 0, id % 499)) AS dst_account",
        "TIMESTAMP_NTZ'2024-02-01' + make_dt_interval(INT(id % 7)) AS trx_datetime",
        "DOUBLE(id) AS trx_amt",
        "DATE'2024-02-10' AS file_date",
    )
    population_df = spark.range(400).selectExpr("STRING(id) AS account_id")
    totals_df = build_daily_activity(transactions_df, population_df, STUDY.span)
    totals_df.explain()
    plan_above_expand = capsys.readouterr().out.split("Expand")[0]
    assert plan_above_expand.count("Exchange") == 1
    assert "_salt" in plan_above_expand
    assert_rows_approx_equal(
        totals_df,
        filter_to_population(
            aggregate_daily_totals(to_transaction_legs(transactions_df, STUDY.span)),
            population_df,
        ).collect(),
    )
