"""Near-duplicate detection using MinHash LSH, with exact verification of the candidates.

1. Compute one sketch per document. Documents with identical shingle sets are linked immediately, and only one
   representative continues to the next steps.
2. Turn each LSH bucket into a *star*: one candidate edge from each member to the minimum id (the hub), rather than
   all pairs. Stars whose hubs share several buckets are merged, so a text is shuffled about once, not once per band.
3. Compare the members of each star exactly in one task, which emits only a spanning forest of the groups it finds.
4. Split oversized stars into *tiles*, replicating the most central member and a small sample to every tile.
5. Recover cross-tile links with a prefix filter (Bayardo, Ma and Srikant, "Scaling up all pairs similarity
   search", 2007). Members of large stars are regrouped by their rarest shingles, which separates documents that
   only share boilerplate. In each new star, members outside the largest group are compared with all other members.

Two similar documents that share a bucket therefore always end up in the same group, regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.functions.text import quoted
from lapsecast.llm.arrays import to_list_array, run_bounds, to_struct_array
from lapsecast.llm.batches import (
    Materializer,
    materialize,
    scratch_tables,
    make_text_udf,
    split_batches_by_group,
    expand_struct,
)
from lapsecast.llm.components import connected_components
from lapsecast.llm.minhash import (
    SimilarityConfig,
    compute_lsh_buckets,
    cluster_similar_sets,
    compute_shingle_sets,
    compute_signatures,
)
from lapsecast.operators.joins import join_salted

TILE_SHINGLES = 400_000

# Per-member overhead added to a tile's load, in shingles, and the fraction of a tile replicated across its star.
_MEMBER_OVERHEAD = 100
_OVERLAP = 0.05
# Merge stars whose hubs share at least this fraction of the buckets expected to match at the similarity threshold.
_CLOSE_HUBS = 1 / 3


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    buckets = compute_lsh_buckets(
        compute_signatures(shingles, offsets, similarity.bands * similarity.band_rows),
        similarity.bands,
    )
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=[
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        buckets=to_list_array(buckets.ravel(), np.full(len(texts), similarity.bands)),
    )


def _compute_shingle_arrays(shingle_words: int, texts: pa.Array) -> pa.ListArray:
    shingles, offsets = compute_shingle_sets(texts, shingle_words)
    return to_list_array(shingles.view(np.int64), np.diff(offsets))


def _find_links_in_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_group(batches, ["tile"], "text"):
        shingles, offsets = compute_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        nodes = batch["group"].to_numpy()
        sizes = np.diff(offsets)
        roots = nodes.copy()
        for start, end in run_bounds(batch["tile"].to_numpy()):
            tile = shingles[offsets[start] : offsets[end]]
            roots[start:end] = cluster_similar_sets(
                tile, sizes[start:end], nodes[start:end], similarity.percent
            )
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def _links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare members (`doc_id`, `group`, `tiles`) within each tile and return the links as (`node`, `root`) rows."""
    tile_members = members.join(texts, "doc_id").select(
        "group", "text", F.explode("tiles").alias("tile")
    )
    tiles = tile_members.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(
        partial(_find_links_in_tiles, similarity), "node bigint, root bigint"
    )


def _merge_buckets_into_stars(
    docs: DataFrame,
    bucket_filter: Column,
    min_shared_buckets: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return (`star`, `doc_id`) rows such that each bucket matching `bucket_filter` is fully contained in one star.

    A star is merged if its hub appears in at least `min_shared_buckets` buckets of a hub with a lower id. `company`
    is the total size of a member's buckets in the star, a centrality score that ranks an original above edited copies.
    """
    doc_buckets = docs.withColumn("bucket", F.explode("buckets"))
    bucket_aggs = [
        F.min("doc_id").alias("hub"),
        F.count("*").alias("company"),
        bucket_filter.alias("is_open"),
    ]
    hubs = checkpoint(
        doc_buckets.groupBy("bucket")
        .agg(*bucket_aggs)
        .filter("is_open")
        .drop("is_open")
    )
    centrality = F.sum("company").alias("company")
    hub_doc_pairs = join_salted(
        doc_buckets.select("doc_id", "bucket"), hubs, ["bucket"]
    ).groupBy("hub", "doc_id")
    edges = checkpoint(hub_doc_pairs.agg(F.count("*").alias("buckets"), centrality))
    merge_edges = edges.filter(
        (F.col("buckets") >= min_shared_buckets) | (F.col("hub") == F.col("doc_id"))
    )
    hub_to_star = merge_edges.groupBy(F.col("doc_id").alias("hub")).agg(
        F.min("hub").alias("star")
    )
    return (
        join_salted(edges, hub_to_star, ["hub"])
        .groupBy("star", "doc_id")
        .agg(centrality)
    )


def _total_load() -> Column:
    return F.sum(F.col("n_shingles") + _MEMBER_OVERHEAD).alias("load")


def _build_first_pass_tiles(members: DataFrame, large_stars: DataFrame) -> DataFrame:
    """Split each large star into `parts` tiles that share its `centre` and a small sample. Other stars get one tile."""
    num_tiles = F.coalesce("parts", F.lit(1))
    is_replicated = (F.col("doc_id") == F.col("centre")) | (
        F.pmod(F.hash("doc_id"), F.ceil(num_tiles / _OVERLAP)) == 0
    )
    assigned_tile = F.array(F.pmod(F.xxhash64("doc_id"), num_tiles))
    tile_indices = F.when(is_replicated, F.sequence(F.lit(0), num_tiles - 1)).otherwise(
        assigned_tile
    )
    tiles = F.transform(tile_indices, lambda tile_index: F.xxhash64("star", tile_index))
    joined = join_salted(members, large_stars, ["star"], "left")
    return joined.select("doc_id", F.col("doc_id").alias("group"), tiles.alias("tiles"))


def _build_prefix_filter_stars(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Build stars that cover every similar pair from different groups, with each member's `shared` shingle count.

    If a match requires k common shingles, the rarest of them cannot be among the document's k - 1 most frequent.
    Shingles unique to one group cannot contribute to a match, so most documents end up with an empty prefix.
    """
    shingles_udf = make_text_udf(
        partial(_compute_shingle_arrays, similarity.shingle_words), "array<bigint>"
    )
    doc_shingles = texts.join(members, "doc_id").select(
        "doc_id", "group", F.explode(shingles_udf("text")).alias("shingle")
    )
    is_cross_group = F.min("group") < F.max("group")
    shingle_counts = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), is_cross_group.alias("is_mixed")
    )
    shared_shingles = join_salted(
        doc_shingles.drop("group"),
        checkpoint(shingle_counts.filter("is_mixed").drop("is_mixed")),
        ["shingle"],
    )
    rarest_first = F.sort_array(F.collect_set(F.struct("holders", "shingle")))[
        "shingle"
    ]
    shingle_lists = (
        shared_shingles.groupBy("doc_id")
        .agg(rarest_first.alias("buckets"))
        .join(members, "doc_id")
    )
    overlap_slack = F.size("buckets") - F.ceil(
        similarity.percent * F.col("least_shingles") / 100
    )
    prefix_columns = {
        "shared": F.size("buckets").cast("bigint"),
        "buckets": F.slice("buckets", 1, (overlap_slack + 1).cast("int")),
    }
    candidates = checkpoint(
        shingle_lists.filter(overlap_slack >= 0).withColumns(prefix_columns)
    )
    return checkpoint(
        _merge_buckets_into_stars(candidates, is_cross_group, 1, checkpoint).join(
            candidates.drop("buckets"), "doc_id"
        )
    )


def _build_second_pass_tiles(
    members: DataFrame,
    threshold_percent: int,
    tile_shingles: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Build tiles that pair each member outside its star's largest group with every other member of the star."""
    # Even the smallest candidate adds its unshared shingles to the union, which tightens the Jaccard upper bound.
    min_sizes = members.groupBy("star").agg(F.min("least_shingles").alias("partner"))
    min_union_size = F.col("least_shingles") + F.greatest(
        F.col("partner") - F.col("shared"), F.lit(0)
    )
    members = join_salted(members, min_sizes, ["star"]).filter(
        100 * F.col("shared") >= threshold_percent * min_union_size
    )
    members = checkpoint(members.select("star", "doc_id", "n_shingles", "group"))

    group_loads = members.groupBy("star", "group").agg(_total_load())
    stars = group_loads.groupBy("star").agg(
        F.max(F.struct("load", "group"))["group"].alias("largest"),
        F.ceil(2 * F.max("load") / tile_shingles).alias("inner"),
        F.ceil(2 * (F.sum("load") - F.max("load")) / tile_shingles).alias("outer"),
    )
    in_largest_group = F.col("group") == F.col("largest")
    inner_splits = F.col("inner")
    outer_splits = F.col("outer")
    split = F.when(
        in_largest_group, outer_splits + F.pmod(F.xxhash64("doc_id"), inner_splits)
    ).otherwise(F.pmod(F.xxhash64("doc_id"), outer_splits))
    paired_splits = F.sequence(
        F.lit(0),
        F.when(in_largest_group, outer_splits).otherwise(outer_splits + inner_splits)
        - 1,
    )
    tiles = F.transform(
        paired_splits,
        lambda other: F.xxhash64(
            "star", F.least(split, other), F.greatest(split, other)
        ),
    )
    return join_salted(members, stars.filter(outer_splits > 0), ["star"]).select(
        "doc_id", "group", tiles.alias("tiles")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (minimum id in the connected component) and `kept` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. `kept` is true for the minimum id in each group.
    Null and blank texts have no shingles or links. Rows with the same id are treated as one node and assigned
    to the same group. Rows with a null id are never linked: they have a null group and are kept. Other columns
    are ignored. `tile_shingles` limits how much a task compares at once and does not affect recall.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        sketches = checkpoint(expand_struct(docs, sketch_udf("text")).drop("text"))
        valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
        min_ids = valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("root"))
        exact_groups = checkpoint(
            join_salted(valid_sketches, min_ids, ["digest"]).drop("digest")
        )
        representatives = exact_groups.filter("doc_id = root")

        # A duplicated id can have several texts, in which case these sizes are upper and lower bounds.
        size_aggs = [
            F.sum("n_shingles").alias("n_shingles"),
            F.min("n_shingles").alias("least_shingles"),
        ]
        stars = _merge_buckets_into_stars(
            representatives,
            F.count("*") > 1,
            round(_CLOSE_HUBS * similarity.shared_bands),
            checkpoint,
        )
        members = checkpoint(
            stars.join(valid_sketches.groupBy("doc_id").agg(*size_aggs), "doc_id")
        )
        has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
        texts = checkpoint(
            docs.filter(has_words)
            .join(members.select("doc_id"), "doc_id", "semi")
            .distinct()
        )

        centre = F.max(F.struct("company", "doc_id"))["doc_id"].alias("centre")
        large_star_loads = (
            members.groupBy("star")
            .agg(_total_load(), centre)
            .filter(F.col("load") > tile_shingles)
        )
        large_stars = checkpoint(
            large_star_loads.select(
                "star", "centre", F.ceil(F.col("load") / tile_shingles).alias("parts")
            )
        )
        exact_links = exact_groups.filter("doc_id != root").select(
            F.col("doc_id").alias("node"), "root"
        )
        groups = connected_components(
            exact_links.union(
                _links(_build_first_pass_tiles(members, large_stars), texts, similarity)
            ),
            checkpoint,
        )
        if not large_stars.isEmpty():
            large_star_members = join_salted(
                members, large_stars, ["star"], "semi"
            ).dropDuplicates(["doc_id"])
            with_groups = large_star_members.join(
                groups.toDF("doc_id", "group"), "doc_id", "left"
            )
            second_pass_members = checkpoint(
                with_groups.withColumn("group", F.coalesce("group", "doc_id")).drop(
                    "star", "company"
                )
            )
            prefix_stars = _build_prefix_filter_stars(
                second_pass_members, texts, similarity, checkpoint
            )
            second_pass_links = checkpoint(
                _links(
                    _build_second_pass_tiles(
                        prefix_stars, similarity.percent, tile_shingles, checkpoint
                    ),
                    texts,
                    similarity,
                )
            )
            if not second_pass_links.isEmpty():
                groups = connected_components(
                    groups.union(second_pass_links), checkpoint
                )

        with_roots = sketches.join(groups.toDF("doc_id", "root"), "doc_id", "left")
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return materialize(
            with_roots.select(
                "doc_id", "n_shingles", component_id, F.isnull("root").alias("kept")
            ),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_near_duplicate_groups`, preserving all columns.

    If several rows have that id, one row is kept per distinct text. All rows with a null id are kept.
    """
    kept_ids = (
        find_near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    tiebreaker = F.array(
        *(F.col(quoted(name)).cast("string") for name in docs.drop("text").columns)
    )
    first_row = F.min_by(F.struct(*map(quoted, docs.columns)), tiebreaker).alias("row")
    deduplicated = (
        docs.join(kept_ids, "doc_id", "semi")
        .groupBy("doc_id", F.xxhash64("text"))
        .agg(first_row)
        .select("row.*")
    )
    return deduplicated.union(docs.filter("doc_id is null"))
