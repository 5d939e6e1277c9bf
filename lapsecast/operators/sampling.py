"""Deterministic fold assignment, sampling and experiment arm assignment with exact sizes.

Accounts are ordered by a seeded hash of the account id, so results do not depend on row order,
file layout, cluster size or task retries. Each use case salts the hash differently, which keeps
the random orderings independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.operators.ordering import BAND_COL, band_count, with_running_totals
from lapsecast.settings import FOLDS, SEED


def with_random_position(
    accounts: DataFrame, salt: str, seed: int = SEED, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based row number in random order within each group. Accounts must be unique."""
    account_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), "account_id")
    # Bands use the hash's leading bits, so rows stay in hash order regardless of the number of bands.
    banded = accounts.withColumns(
        {
            "_draw": account_hash,
            BAND_COL: F.shiftright(
                account_hash, 65 - band_count(accounts).bit_length()
            ),
        }
    )
    numbered = with_running_totals(
        banded, group_cols, ["_draw", "account_id"], {"position": F.lit(1)}
    )
    return numbered.select(*accounts.columns, "position")


def assign_folds(
    labels: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based stratified `fold`. Fold sizes differ by at most one, per event flag and overall.

    Churned accounts are assigned round-robin from the first fold and censored accounts in reverse
    from the last, so their remainders overlap only after every fold has received an extra account.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {num_folds}")
    fold_offset = (F.col("position") - 1) % num_folds
    fold = F.when(F.col("event_flag") == 1, 1 + fold_offset).otherwise(
        num_folds - fold_offset
    )
    numbered = with_random_position(labels, "folds", seed, ["event_flag"])
    return numbered.select(*labels.columns, fold.cast("int").alias("fold"))


def draw_exact_samples(
    accounts: DataFrame, sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """For each `sample_size`, sample that many accounts (or all, if fewer) without replacement."""
    numbered = with_random_position(accounts, "sample", seed)
    exploded = numbered.withColumn("sample_size", F.explode(F.lit(list(sizes))))
    return exploded.filter(F.col("position") <= F.col("sample_size")).select(
        "sample_size", *accounts.columns
    )


def assign_arms(
    accounts: DataFrame, group_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add `arm`, splitting each group evenly between 'treatment' and 'control'."""
    arm = F.when(F.col("position") % 2 == 1, "treatment").otherwise("control")
    return with_random_position(accounts, "arms", seed, group_cols).select(
        *accounts.columns, arm.alias("arm")
    )
