"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.functions.text import quoted
from lapsecast.session import shuffle_partition_count
from lapsecast.settings import SEED
from lapsecast.sources.scratch import materialize

BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

_SALTS_PER_TASK = 4
# Hot keys are detected from a sample and get one salt per _SAMPLED_ROWS_PER_SALT sampled rows.
_SAMPLE_FRACTION = 0.01
_SAMPLED_ROWS_PER_SALT = 5

# Maximum Bloom filter size in 64-bit words. More keys raise the false positive rate, not the size.
FILTER_WORDS = 1 << 20


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list:
    """Collect a result expected to be small, raising instead of truncating if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return collected


def join_without_broadcast(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the number of accounts.

    Spark estimates table size from compressed files. A few megabytes on disk can hold hundreds of
    thousands of accounts, whose broadcast hash table takes over a hundred megabytes on the driver.
    """
    return left.join(right.hint("merge"), "account_id", how)


def flag_possible_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, true for every row with a null-safe match in `keys`. False positives are possible.

    The keys are broadcast as a Bloom filter, so `rows` is not shuffled. Key column types must match.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys.columns))})"
    bloom_cols = {
        "_word": F.expr(f"pmod(shiftright({hash_sql}, 12), {FILTER_WORDS})"),
        "_bits": F.expr(
            f"shiftleft(1L, INT({hash_sql} & 63)) | shiftleft(1L, INT(shiftright({hash_sql}, 6) & 63))"
        ),
    }
    bloom_filter = (
        keys.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    joined = rows.withColumns(bloom_cols).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(
        *map(quoted, rows.columns),
        F.expr("(coalesce(_set, 0) & _bits) = _bits").alias(flag_col),
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a `lookup` with few rows per key.

    The lookup is eagerly materialized once and broadcast if its measured size allows. Otherwise,
    this falls back to `join_salted`. `how` is inner, left, semi or anti.
    """
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    lookup = materialize(lookup)
    lookup_head = lookup.limit(max_rows + 1).toArrow()
    if lookup_head.num_rows <= max_rows and lookup_head.nbytes <= MAX_BROADCAST_BYTES:
        return facts.join(
            F.broadcast(facts.sparkSession.createDataFrame(lookup_head, lookup.schema)),
            list(on),
            how,
        )
    return join_salted(facts, lookup, on, how)


def join_salted(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join all rows on salted keys. `salt_hot_keys` samples `facts` first, so it should be cheap to scan."""
    # Unlike a random salt, this hash is stable across task retries. The partition ID spreads duplicate rows.
    row_hash = F.xxhash64(*map(quoted, facts.columns), F.spark_partition_id())
    facts, lookup, join_keys = salt_hot_keys(facts, lookup, on, row_hash)
    return facts.join(lookup, join_keys, how).drop(*join_keys[len(on) :])


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], salt_source: Column
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `facts` using the numeric `salt_source`, and replicate their lookup rows per salt.

    Return both sides and their join keys. Hot keys are detected by eagerly sampling the key
    columns. The sample affects only the query plan, not the join result.
    """
    on, max_salts = list(on), _SALTS_PER_TASK * shuffle_partition_count(
        facts.sparkSession
    )
    sample_counts = (
        facts.select(*on)
        .sample(_SAMPLE_FRACTION, SEED)
        .groupBy(*on)
        .count()
        .filter(F.col("count") > _SAMPLED_ROWS_PER_SALT)
    )
    # The limit bounds the broadcast size. Any key it excludes holds less than 1 / max_salts of the rows.
    top_keys = sample_counts.orderBy(F.desc("count")).limit(max_salts)
    salt_counts = top_keys.select(
        *on,
        F.least(
            F.ceil(F.col("count") / _SAMPLED_ROWS_PER_SALT), F.lit(max_salts)
        ).alias("_salts"),
    )
    salt_counts_arrow = salt_counts.toArrow()
    if not salt_counts_arrow.num_rows:
        return facts, lookup, on
    hot_keys = F.broadcast(
        facts.sparkSession.createDataFrame(salt_counts_arrow, salt_counts.schema)
    )
    has_null_key = reduce(or_, (F.col(name).isNull() for name in on))
    num_salts = F.when(has_null_key, max_salts).otherwise(
        F.coalesce("_salts", F.lit(1))
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return rows.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")

    replicated_lookup = with_salt(
        lookup.filter(~has_null_key), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        with_salt(facts, F.pmod(salt_source, num_salts)),
        replicated_lookup,
        [*on, "_salt"],
    )
