"""Churn study date settings and constants shared by all jobs."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
FOLDS = 5

# Days after the cutoff for which a survival probability is published.
HORIZONS = (30, 60, 90)

# Transaction direction: 'out' for the paying account, 'in' for the receiving account.
SIDES = ("out", "in")

# Ensemble members. Curve models predict every horizon; each classifier predicts a single horizon.
HAZARD_MODELS = ("cox", "rf")
CURVE_MODELS = (*HAZARD_MODELS, "aft")
RISK_MODELS = (*CURVE_MODELS, *(f"h{horizon}" for horizon in HORIZONS))
PROBABILITY_MODELS = (*CURVE_MODELS, "horizon_classifier")

LABEL_COLUMNS = ("duration_days", "event_flag")
PROBABILITY_COLUMNS = tuple(f"p{horizon}" for horizon in HORIZONS)
SURVIVAL_COLUMNS = tuple(f"surv_prob_{horizon}d" for horizon in HORIZONS)
SCORE_COLUMNS = ("risk_score", *SURVIVAL_COLUMNS)

# Feature reported alongside refreshed scores as a sanity check.
RECENT_PAYMENTS_COLUMN = "out_txn_count_30d"

# Maximum number of distinct delivery or run dates in a table: one per day for 100 years.
MAX_DATES = 36_525

# Placeholder category level for unknown values.
MISSING = "missing"


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def after(cls, day: date, days: int) -> Period:
        return cls(day + timedelta(days=1), day + timedelta(days=days))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def holds_date(self, column: str) -> Column:
        return F.expr(f"{column} BETWEEN DATE'{self.first}' AND DATE'{self.last}'")

    def holds_time(self, column: str) -> Column:
        """Return a range predicate on a TIMESTAMP_NTZ column, left uncast to allow predicate pushdown."""
        end = self.last + timedelta(days=1)
        return F.expr(
            f"{column} >= TIMESTAMP_NTZ'{self.first}' AND {column} < TIMESTAMP_NTZ'{end}'"
        )


@dataclass(frozen=True)
class Study:
    """Configuration of a churn study's observation window, follow-up period and features.

    Attributes:
        cutoff: Last day of the history. Durations are measured from this date.
        history_days: Length of the history used to compute features.
        follow_up_days: Days after the cutoff at which accounts still active are censored.
        churn_days: Consecutive days without a transaction that count as churn.
        windows: Lengths of the trailing feature windows, each ending on the cutoff date.
        top_types: Number of most frequent transaction types that get feature columns, per side.
        silent_recency: Default recency for an account with no transactions on a side.
        max_levels: Maximum number of category levels to one-hot encode. More is an error; none are dropped.
    """

    cutoff: date = date(2024, 3, 31)
    history_days: int = 91
    follow_up_days: int = 91
    churn_days: int = 30
    windows: tuple[int, ...] = (1, 3, 7, 14, 30, 60, 90)
    top_types: int = 12
    silent_recency: int = 0
    max_levels: int = 2_000

    def __post_init__(self) -> None:
        if not all(1 <= days <= self.history_days for days in self.windows):
            raise ValueError(
                f"Windows {self.windows} must fit into the {self.history_days}-day history"
            )

    @property
    def history(self) -> Period:
        return self.window(self.history_days)

    @property
    def span(self) -> Period:
        """The period covering both history and follow-up."""
        return Period(
            self.history.first, self.cutoff + timedelta(days=self.follow_up_days)
        )

    @property
    def lookbacks(self) -> dict[str, int]:
        """Length in days of the history and of each window, keyed by feature column suffix."""
        return {"total": self.history_days} | {
            f"{days}d": days for days in self.windows
        }

    def window(self, days: int) -> Period:
        return Period.ending(self.cutoff, days)

    def at(self, cutoff: date) -> Study:
        return replace(self, cutoff=cutoff)

    def moved(self, days: int) -> Study:
        return self.at(self.cutoff + timedelta(days=days))

    def to_document(self) -> dict:
        return asdict(self) | {
            "cutoff": self.cutoff.isoformat(),
            "windows": list(self.windows),
        }

    @classmethod
    def from_document(cls, document: dict) -> Study:
        parsed_fields = {
            "cutoff": date.fromisoformat(document["cutoff"]),
            "windows": tuple(document["windows"]),
        }
        return cls(**document | parsed_fields)


STUDY = Study()
