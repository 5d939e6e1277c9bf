import math

import pandas as pd

from lapsecast.plans import retention
from lapsecast.plans.shared_sql import VALID_SCORES
from tests.helpers import (
    assert_rows_approx_equal,
    connect_duckdb,
    copy_tables,
    read_table,
    write_table,
)

AT_RISK = f"""
WITH {VALID_SCORES}
SELECT account_id, segment,
    EXISTS (FROM wallet_txns
        WHERE src_account = account_id AND trx_datetime::DATE - run_date BETWEEN 1 AND 30) AS active
FROM latest WHERE segment <> 'low'
"""


def test_split_is_balanced_per_segment_and_independent_of_file_layout(
    spark, data_dir, tmp_path
):
    split_df = retention.retention_holdout_split(spark, data_dir)
    assert_rows_approx_equal(
        split_df.drop("arm"),
        [row[:2] for row in connect_duckdb(data_dir).execute(AT_RISK).fetchall()],
    )
    for _, arms in split_df.toPandas().groupby("segment").arm:
        assert abs((arms == "treatment").sum() - (arms == "control").sum()) <= 1

    for part in range(3):
        write_table(
            tmp_path,
            "submitted_scores",
            read_table(data_dir, "submitted_scores")[::-1][part::3],
            str(part),
        )
    assert_rows_approx_equal(
        retention.retention_holdout_split(spark, str(tmp_path)), split_df.collect()
    )
    assert set(
        retention.retention_holdout_split(spark, data_dir, seed=1).collect()
    ) != set(split_df.collect())


def test_readout_uses_stored_assignments_without_score_files(spark, data_dir, tmp_path):
    work_dir = str(tmp_path / "work")
    assignments = retention.retention_holdout_split(
        spark, data_dir, work_dir, seed=9
    ).toPandas()
    accounts = assignments.merge(
        pd.DataFrame(
            connect_duckdb(data_dir).execute(AT_RISK).fetchall(),
            columns=["account_id", "segment", "active"],
        )
    )
    expected = []
    for segment, rows in accounts.groupby("segment"):
        treated, control = (
            rows[rows.arm == arm].active for arm in ("treatment", "control")
        )
        effect_and_stderr = (None, None)
        if len(control):
            effect_and_stderr = (
                treated.mean() - control.mean(),
                math.sqrt(
                    sum(arm.var(ddof=0) / len(arm) for arm in (treated, control))
                ),
            )
        expected.append(
            (
                segment,
                len(rows),
                rows.active.sum(),
                len(treated),
                treated.sum(),
                *effect_and_stderr,
            )
        )
    no_scores_dir = copy_tables(data_dir, tmp_path / "later", "submitted_scores")
    assert_rows_approx_equal(
        retention.retention_experiment_readout(spark, no_scores_dir, work_dir), expected
    )
