"""Generate a small synthetic wallet dataset from edge-case values."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.helpers import write_table

CUTOFF = datetime(2024, 3, 31)
ACCOUNTS = [
    "hub",
    "HUB",
    " hub ",
    "",
    'a,"b"',
    "null",
    "line\nbreak",
    "ü",
    *(f"acct{n}" for n in range(42)),
]
TYPES = [
    "P2P",
    "p2p",
    "p2p 2",
    "Cash-In",
    "CASH_IN",
    "Cash-Out",
    "Merchant Payment",
    "Bill Payment",
    "Bill Payment ",
    "",
    "!",
    "missing",
    "送金",
    "Gift 🎁",
    "it's `odd`",
    "a.b",
    None,
]
AMOUNTS = [10.0, 10.0, 25.5, 0.125, 0.0, -1.0, -40.0, 2_500_000.0, None, math.nan]

# Day offsets from the cutoff on both sides of each window boundary, and times on both sides of midnight.
DAY_OFFSETS = [
    -20_000,
    -91,
    -90,
    -89,
    -61,
    -60,
    -59,
    -31,
    -30,
    -29,
    -14,
    -13,
    -7,
    -6,
    -3,
    -2,
    -1,
    0,
    1,
    7,
    30,
    31,
    35,
    61,
    62,
    91,
    92,
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=12),
    timedelta(days=1, microseconds=-1),
]

# A mix of valid and deliberately malformed strings.
TIMESTAMP_STRINGS = [
    "2024-03-31",
    "2024-03-31 00:30:00",
    "2024-03-30 00:00:01",
    "2024-04-01",
    "2024-02-29T23:59:59",
    " 2024-01-01 ",
    "2023-02-29",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01 10:00",
    "2024-1-1",
    "2024-01-01\n",
    "0000-00-00",
    "1900-01-01",
    "2019-06-01 08:00:00",
    "２０２４-01-01",
    "01/02/2024",
    "",
    None,
]
AMOUNT_STRINGS = [
    "12",
    " +12.50 ",
    "-0.5",
    ".5",
    "5.",
    "1e3",
    "12,50",
    "NaN",
    "inf",
    "40.00 CR",
    "１２０",
    "7\n",
    "1d",
    "",
    None,
]
CATEGORY_LEVELS = ["Town", "TOWN", "Town ", "St. Ives", "Dravè", "missing", "", None]


def _generate_transactions(rng: random.Random) -> list[tuple]:
    def choose_account() -> str | None:
        return (
            "hub"
            if rng.random() < 1 / 3
            else rng.choice([*ACCOUNTS[:44], "stranger", "passer-by", None])
        )

    rows = []
    for _ in range(420):
        event_time = (
            CUTOFF + timedelta(days=rng.choice(DAY_OFFSETS)) + rng.choice(TIME_OFFSETS)
        )
        delivery_date = max(event_time.date(), date(2024, 1, 1)) + timedelta(
            days=rng.choice([0, 0, 0, 1, 8])
        )
        rows.append(
            (
                choose_account(),
                choose_account(),
                rng.choice([event_time] * 30 + [None]),
                rng.choice(TYPES),
                rng.choice(AMOUNTS),
                delivery_date,
            )
        )
    redelivered = [
        (*row[:-1], row[-1] + timedelta(days=rng.choice([-1, 0, 9])))
        for row in rng.sample(rows, 60)
    ]
    return rows + redelivered


def _generate_balances(rng: random.Random) -> list[tuple]:
    def offset_to_date(offset: int) -> date:
        return CUTOFF.date() + timedelta(days=offset)

    balances = [0.0, -1.0, 0.5, 99.75, 100.0, 4_000.25, None, math.nan]
    random_rows = [
        (
            rng.choice([*ACCOUNTS[:30], "stranger"]),
            offset_to_date(rng.choice([*DAY_OFFSETS, 0, 0])),
            rng.choice(balances),
        )
        for _ in range(500)
    ]
    return (
        random_rows
        + [(ACCOUNTS[31], offset_to_date(-n), -1.0) for n in range(40)]
        + [(ACCOUNTS[32], offset_to_date(-n), 0.1) for n in range(2, 95)]
    )


def _model_outputs(rng: random.Random, account: str, fold: int) -> tuple:
    hazards = [
        rng.choice([1e-11, 0.5, 1.0, rng.random(), 80_000.0]),
        rng.choice([1.0, 1.0, 2.0]),
    ]
    probabilities = [rng.choice([0.0, 1.0, rng.random(), 0.9]) for _ in range(12)]
    return (
        account,
        fold,
        *hazards,
        -rng.uniform(-4, 16),
        0.25,
        rng.random(),
        round(rng.random(), 1),
        *probabilities,
    )


def _generate_score_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for week in (0, 1, 3):
        for account in [
            *ACCOUNTS[:6],
            *ACCOUNTS[20:],
            None,
            None,
            "stranger",
            ACCOUNTS[25 + week],
        ]:
            survival_curve = sorted(
                (rng.choice([0.0, 0.5, 0.875, 0.9, 1.0]) for _ in range(3)),
                reverse=True,
            )
            scores = [rng.choice([0.0, 0.5, 0.9, 1.0, 7.0]), *survival_curve]
            if rng.random() < 0.25:
                scores[rng.randrange(4)] = rng.choice(
                    [None, math.nan, math.inf, -0.25, 1.5, 0.95]
                )
            if rng.random() < 0.9:
                rows.append((account, *scores, CUTOFF.date() + timedelta(weeks=week)))
    return [*rows, (None, None, 1.0, None, None, CUTOFF.date() + timedelta(weeks=2))]


def write_edge_case_wallet(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    durations = [0.0, 0.25, 12.0, 30.0, 30.5, 60.0, 90.0, 91.0, 91.0, 91.0]
    tables = {
        "wallet_txns": _generate_transactions(rng),
        "dayend_balance": _generate_balances(rng),
        "txn_text_feed": [
            (
                n,
                rng.choice(ACCOUNTS),
                None,
                TIMESTAMP_STRINGS[n % len(TIMESTAMP_STRINGS)],
                rng.choice(TYPES),
                AMOUNT_STRINGS[n % len(AMOUNT_STRINGS)],
            )
            for n in range(60)
        ],
        "kyc": [
            (
                account,
                rng.choice(CATEGORY_LEVELS),
                TIMESTAMP_STRINGS[n % len(TIMESTAMP_STRINGS)],
                rng.choice(CATEGORY_LEVELS[4:]),
                rng.choice(CATEGORY_LEVELS),
            )
            for n, account in enumerate([*ACCOUNTS[2:46], "stranger"])
        ],
        "train_labels": [
            (account, rng.choice(durations), rng.randrange(2))
            for account in ACCOUNTS[:36]
        ],
        "test_accounts": [(account,) for account in (*ACCOUNTS[:8], *ACCOUNTS[22:])],
        "prior_oof_scores": [
            _model_outputs(rng, account, rng.randint(1, 4))
            for account in ACCOUNTS[2:40]
        ],
        "prior_test_scores": [
            _model_outputs(rng, account, fold)
            for account in (*ACCOUNTS[:8], *ACCOUNTS[30:])
            for fold in range(rng.randint(1, 4), 6)
        ],
        "submitted_scores": _generate_score_rows(rng),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)
