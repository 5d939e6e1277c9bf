"""Retention analytics based on churn scores: segments, offers, outreach, budgets and experiment results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsecast.functions.text import slugify
from lapsecast.operators.transactions import to_transaction_legs
from lapsecast.settings import HORIZONS, Period, Study
from lapsecast.sources.tables import create_literal_df

RETENTION_ACTIONS = {
    "urgent": "immediate_offer",
    "medium": "engagement_campaign",
    "low": "standard_communication",
}


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds for the 'urgent' (high risk score, low 30-day survival) and 'low' (high 90-day survival) segments."""

    urgent_risk: float = 0.9
    urgent_30d_below: float = 0.9
    low_90d_from: float = 0.9

    def segment(self) -> Column:
        is_urgent = (F.col("risk_score") >= self.urgent_risk) & (
            F.col("surv_prob_30d") < self.urgent_30d_below
        )
        return (
            F.when(is_urgent, "urgent")
            .when(F.col("surv_prob_90d") >= self.low_90d_from, "low")
            .otherwise("medium")
        )


@dataclass(frozen=True)
class Offer:
    """An offer targeting users of one transaction type and side. `lapsed_only` restricts it to former users."""

    name: str
    type_slug: str
    side: str
    lapsed_only: bool = False


OFFERS = (
    Offer("merchant_cashback", "merchant_payment", "out"),
    Offer("bill_reminder", "bill_payment", "out"),
    Offer("cash_in_waiver", "cash_in", "in", lapsed_only=True),
    Offer("transfer_incentive", "p2p", "out", lapsed_only=True),
)


def with_segments(scores: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Add `segment` and its `retention_action`. The scores must already be valid."""
    action_map = F.map_from_arrays(
        F.lit(list(RETENTION_ACTIONS)), F.lit(list(RETENTION_ACTIONS.values()))
    )
    return scores.withColumn("segment", rules.segment()).withColumn(
        "retention_action", action_map[F.col("segment")]
    )


def filter_at_risk(segmented: DataFrame) -> DataFrame:
    return segmented.filter(F.col("segment") != "low").select("account_id", "segment")


def match_offers(
    accounts: DataFrame,
    transactions: DataFrame,
    study: Study,
    offers: Sequence[Offer] = OFFERS,
) -> DataFrame:
    """Return one row per account and offer matching its transaction history, falling back to the 'general' offer."""
    usage = (
        to_transaction_legs(transactions, study.history)
        .groupBy("account_id", "side", "trx_type")
        .agg(F.count("*").alias("uses"), F.max("activity_date").alias("last_used_on"))
    )
    offer_rules = create_literal_df(
        accounts.sparkSession,
        (
            (offer.name, offer.type_slug, offer.side, offer.lapsed_only)
            for offer in offers
        ),
        "offer string, slug string, side string, lapsed_only boolean",
    )
    eligible_offers = (
        usage.withColumn("slug", slugify(F.col("trx_type")))
        .join(F.broadcast(offer_rules), ["slug", "side"])
        .groupBy("account_id", "offer")
        .agg(
            F.sum("uses").alias("uses"),
            F.max("last_used_on").alias("last_used_on"),
            F.max("lapsed_only").alias("lapsed_only"),
        )
        .filter(
            f"NOT lapsed_only OR last_used_on < DATE'{study.window(study.churn_days).first}'"
        )
    )
    matched = accounts.join(eligible_offers, "account_id", "left").fillna(
        {"offer": "general", "uses": 0}
    )
    return matched.select("account_id", "offer", "segment", "uses", "last_used_on")


def count_segment_transitions(
    segmented: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Count accounts per segment transition between consecutive run dates."""
    interval_rows = (
        (run_date, from_date, to_date)
        for from_date, to_date in pairwise(sorted(run_dates))
        for run_date in (from_date, to_date)
    )
    intervals = create_literal_df(
        segmented.sparkSession,
        interval_rows,
        "run_date date, from_date date, to_date date",
    )
    segment_exprs = (
        F.expr(
            f"coalesce(max(IF(run_date = {prefix}_date, segment, NULL)), 'unscored') AS {prefix}_segment"
        )
        for prefix in ("from", "to")
    )
    transitions = (
        segmented.join(F.broadcast(intervals), "run_date")
        .groupBy("from_date", "to_date", "account_id")
        .agg(*segment_exprs)
    )
    transition_counts = transitions.groupBy(
        "from_date", "to_date", "from_segment", "to_segment"
    ).agg(F.count("*").alias("accounts"))
    return transition_counts.withColumn(
        "share",
        F.col("accounts")
        / F.sum("accounts").over(Window.partitionBy("from_date", "from_segment")),
    )


def top_risk_accounts(scores: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return the `top_n` highest-risk accounts per group. Spark applies the limit per partition before the shuffle."""
    rank_window = Window.partitionBy(group_col).orderBy(
        F.desc("risk_score"), "surv_prob_30d", "account_id"
    )
    ranked = scores.select(
        group_col,
        F.row_number().over(rank_window).alias("outreach_rank"),
        "account_id",
        "risk_score",
        "surv_prob_30d",
    )
    return ranked.filter(F.col("outreach_rank") <= top_n)


def aggregate_payments(transactions: DataFrame, period: Period) -> DataFrame:
    """Return each payer's payment count and total `volume` for the period."""
    period_transactions = transactions.filter(period.holds_time("trx_datetime"))
    return period_transactions.groupBy(F.col("src_account").alias("account_id")).agg(
        F.count("*").alias("payments"), F.sum("trx_amt").alias("volume")
    )


def compute_value_at_risk(
    scores: DataFrame, payment_totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's expected churn count per horizon and the payment volume expected to be lost to churn."""
    volume = F.coalesce("volume", F.lit(0.0))
    return (
        scores.join(payment_totals, "account_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("accounts"),
            *(
                F.sum(1 - F.col(f"surv_prob_{horizon}d")).alias(
                    f"expected_churn_{horizon}d"
                )
                for horizon in HORIZONS
            ),
            F.sum(volume).alias("volume_30d"),
            F.sum(volume * (1 - F.col(f"surv_prob_{HORIZONS[-1]}d"))).alias(
                "volume_at_risk"
            ),
        )
    )


def compute_uplift(assignment: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Return the uplift per segment: the treatment arm's share of paying accounts minus the control arm's."""
    is_active = F.col("payments").isNotNull()
    is_treated = F.col("arm") == "treatment"
    segment_counts = (
        assignment.join(payment_totals, "account_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(is_active).alias("active_accounts"),
            F.count_if(is_treated).alias("treated"),
            F.count_if(is_treated & is_active).alias("treated_active"),
        )
    )
    control_count = F.col("accounts") - F.col("treated")
    treatment_rate = F.try_divide("treated_active", "treated")
    control_rate = F.try_divide(
        F.col("active_accounts") - F.col("treated_active"), control_count
    )
    variance = F.try_divide(
        treatment_rate * (1 - treatment_rate), "treated"
    ) + F.try_divide(control_rate * (1 - control_rate), control_count)
    return segment_counts.withColumns(
        {"uplift": treatment_rate - control_rate, "uplift_se": F.sqrt(variance)}
    )
