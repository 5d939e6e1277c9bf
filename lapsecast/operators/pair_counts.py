"""Concordance index pair counts over the bounded set of (risk, level) cells in a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Above this many accounts, the pair count can overflow int64.
_MAX_FAST_ACCOUNTS = 3_000_000_000


class RiskLevelCounts(NamedTuple):
    """Event and account counts per (risk, level) cell. Each event is comparable with all accounts at a higher level."""

    risk: np.ndarray
    level: np.ndarray
    events: np.ndarray
    accounts: np.ndarray

    @classmethod
    def of(
        cls,
        risk: np.ndarray,
        duration: np.ndarray,
        event_flag: np.ndarray,
        events: np.ndarray,
        accounts: np.ndarray,
    ) -> RiskLevelCounts:
        """Assign levels in duration order, ranking censored accounts above churned accounts of the same duration."""
        return cls(
            risk,
            2 * np.searchsorted(np.unique(duration), duration) + 1 - event_flag,
            events,
            accounts,
        )

    def take(self, indices: np.ndarray) -> RiskLevelCounts:
        return RiskLevelCounts(*(column[indices] for column in self))

    def pairs_with(self, pairs_per_event: np.ndarray) -> int:
        """Return the total pair count, given the number of pairs per event in each cell."""
        may_overflow = (
            max(self.events.sum(), pairs_per_event.max(initial=0)) > _MAX_FAST_ACCOUNTS
        )
        return int(
            np.dot(
                self.events.astype(object if may_overflow else np.int64, copy=False),
                pairs_per_event,
            )
        )


def _prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return an array whose element i is the sum of the first i counts."""
    return np.concatenate(([0], np.cumsum(counts)))


def _count_pairs_between(
    earlier: RiskLevelCounts, later: RiskLevelCounts
) -> tuple[int, int]:
    """Count concordant and tied pairs. `later` must be sorted by risk, with all levels above those of `earlier`."""
    cum_accounts = _prefix_sums(later.accounts)
    num_below, num_at_or_below = (
        cum_accounts[np.searchsorted(later.risk, earlier.risk, side)]
        for side in ("left", "right")
    )
    return earlier.pairs_with(num_below), earlier.pairs_with(
        num_at_or_below - num_below
    )


def _count_pairs_within(cells: RiskLevelCounts, num_levels: int) -> tuple[int, int]:
    """Count concordant and tied pairs among `cells`, which must be sorted by risk."""
    risk_offset = np.searchsorted(cells.risk, cells.risk) * num_levels
    cells = cells.take(np.argsort(risk_offset + cells.level, kind="stable"))
    sort_key = risk_offset + cells.level
    cum_accounts = _prefix_sums(cells.accounts)
    level_end = np.searchsorted(sort_key, sort_key + 1)
    risk_end = np.searchsorted(sort_key, risk_offset + num_levels)
    tied = cells.pairs_with(cum_accounts[risk_end] - cum_accounts[level_end])

    # As in a radix sort, a pair is counted at the most significant bit in which its two levels differ.
    # Cells that share all higher bits form a contiguous run that remains sorted by risk.
    concordant = 0
    for bit in reversed(range(num_levels.bit_length())):
        is_bit_set = ((cells.level >> bit) & 1).astype(bool)
        cum_higher = _prefix_sums(cells.accounts * is_bit_set)[:-1]
        is_run_start = np.diff(cells.level >> (bit + 1), prepend=-1) != 0
        cum_higher_in_run = cum_higher - np.maximum.accumulate(
            cum_higher * is_run_start
        )
        concordant += cells.pairs_with(cum_higher_in_run * ~is_bit_set)
        cells = cells.take(np.argsort(is_bit_set, kind="stable"))
    return concordant, tied


def count_pairs(cells: RiskLevelCounts) -> tuple[int, int, int]:
    """Return the counts of comparable, concordant and tied pairs."""
    cum_accounts = np.cumsum(np.bincount(cells.level, cells.accounts).astype(np.int64))
    top_level = len(cum_accounts) - 1

    # Most accounts are at the top level (still active when the study ends) and only need to be sorted.
    risk_order = np.argsort(cells.risk)
    is_top = cells.level[risk_order] == top_level
    lower_cells = cells.take(risk_order[~is_top])
    concordant, tied = map(
        sum,
        zip(
            _count_pairs_between(lower_cells, cells.take(risk_order[is_top])),
            _count_pairs_within(lower_cells, top_level),
        ),
    )
    return (
        lower_cells.pairs_with(
            cum_accounts[top_level] - cum_accounts[lower_cells.level]
        ),
        concordant,
        tied,
    )
