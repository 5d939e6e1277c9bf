"""Build a web archive capture index, ordered by URL key and timestamp, using an external merge sort.

1. Each task sorts the captures in its archives and writes them as one sorted *run* of CDXJ lines.
2. Splitters range-partition the key space into shards of roughly equal size, and each run into one slice per shard.
   Splitters are whole lines, so the history of a heavily captured URL can span multiple shards, avoiding skew.
3. Each shard merges its slices with a loser tree (Knuth, "The Art of Computer Programming", 5.4.1).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, count, groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.llm.batches import materialize
from lapsecast.session import shuffle_partition_count
from lapsecast.sources.scratch import staged

CAPTURES_PER_SHARD = 250_000

# These limits bound the size of the splitter list, which is sent to every task. Past the limit, shards grow instead.
MAX_SHARDS = 1 << 16
_MAX_SPLITTER_BYTES = 1024

T = TypeVar("T")

_SAMPLES_PER_SHARD = 32
_SPLITTERS_PER_TASK = 4096
_LINES_PER_BATCH = 10_000
# Capture groups: host without 'www', non-default port, path and query.
_AUTHORITY_PATTERN = r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www[0-9]*\.)?([^/?#]*?)\.?(?::(?:80|443)|(:[0-9]+))?(?=[/?#]|$)"
_URL_PATTERN = rf"^(?:{_AUTHORITY_PATTERN})?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Convert a URL to its SURT sort key: 'https://www.Example.org/a/?y&x#z' becomes 'org,example)/a?x&y'."""
    normalized_url = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.when(
        query != "",
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
    )
    return F.concat_ws(
        "", reversed_host, port, F.lit(")/"), F.btrim(path, F.lit("/")), sorted_query
    )


def merge_sorted_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Perform a stable k-way merge of sorted runs using a loser tree, with one comparison per tree level."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (
            heads[i] is not None and (heads[i], i) < (heads[j], j)
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if num_runs else 0
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _select_splitters(runs_df: DataFrame, per_shard: int) -> list[bytes]:
    """Select evenly spaced lines from a sorted sample as shard boundaries. They affect load balance, not sort order."""
    num_lines = max(runs_df.count(), 1)
    num_shards = min(
        max(shuffle_partition_count(runs_df.sparkSession), -(-num_lines // per_shard)),
        MAX_SHARDS,
    )
    sample_df = runs_df.select("line").filter(
        F.pmod(F.xxhash64("line"), F.lit(num_lines)) < _SAMPLES_PER_SHARD * num_shards
    )
    sorted_df = sample_df.repartitionByRange(
        1 + num_shards // _SPLITTERS_PER_TASK, "line"
    ).sortWithinPartitions("line")
    splitters_df = sorted_df.filter(
        F.monotonically_increasing_id() % _SAMPLES_PER_SHARD == 0
    ).limit(2 * MAX_SHARDS)
    return sorted(
        splitters_df.select(F.substring("line", 1, _MAX_SPLITTER_BYTES))
        .toArrow()[0]
        .to_pylist()
    )


def _partition_runs(
    splitters: list[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = zip(batch["run"].to_pylist(), batch["line"].to_pylist())
        slices = groupby(
            entries, lambda entry: (entry[0], bisect_right(splitters, entry[1]))
        )
        yield pa.RecordBatch.from_pylist(
            [
                {"shard": shard, "lines": [line for _, line in group]}
                for (_, shard), group in slices
            ]
        )


def _merge_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = [
        (line.as_py() for line in lines.values)
        for batch in batches
        for lines in batch["lines"]
    ]
    for start, lines in zip(
        count(0, _LINES_PER_BATCH), batched(merge_sorted_runs(slices), _LINES_PER_BATCH)
    ):
        positions = start + np.arange(len(lines))
        yield pa.record_batch(
            {
                "shard": pa.repeat(key[0], len(lines)),
                "position": positions,
                "line": pa.array(lines),
            }
        )


def index_captures(
    records: DataFrame, per_shard: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Index the response and revisit records, adding `shard`, `position`, `url_key` and a 14-digit `timestamp`.

    Ordering by shard and position sorts by URL key and timestamp, so each URL's captures are chronological. Ties
    are broken by file and offset. All `read_archives` columns except the payload are kept; any that share a name
    with an added column are replaced. A null URL is treated as empty, and a null date sorts first.
    """
    index_cols = ("shard", "position", "url_key", "timestamp")
    captures_df = records.filter("record_type in ('response', 'revisit')").drop(
        "payload", *index_cols
    )
    details_df = captures_df.select(
        "file",
        "offset",
        *(captures_df[name] for name in captures_df.drop("file", "offset").columns),
    )
    timestamp = F.rpad(
        F.regexp_replace(F.coalesce("date", F.lit("")), "[^0-9]", ""), 14, "0"
    )
    line = (
        F.concat_ws(" ", url_key(F.col("url")), timestamp, F.to_json(F.struct("*")))
        .cast("binary")
        .alias("line")
    )
    sorted_df = (
        details_df.select(line)
        .sortWithinPartitions("line")
        .withColumn("run", F.spark_partition_id())
    )
    with staged(records.sparkSession, sorted_df) as runs_df:
        slices_df = runs_df.mapInArrow(
            partial(_partition_runs, _select_splitters(runs_df, per_shard)),
            "shard bigint, lines array<binary>",
        )
        merged_df = slices_df.groupBy("shard").applyInArrow(
            _merge_shard, "shard bigint, position bigint, line binary"
        )
        index_df = materialize(merged_df, "capture-index")
    key_col, timestamp_col, json_col = (
        F.split(F.col("line").cast("string"), " ", 3)[i] for i in range(3)
    )
    parsed_cols = [
        key_col.alias("url_key"),
        timestamp_col.alias("timestamp"),
        F.from_json(json_col, details_df.schema).alias("details"),
    ]
    return index_df.select("shard", "position", *parsed_cols).select(
        *index_cols, "details.*"
    )
