"""License detection using the Dice coefficient over word bigrams between text segments and license templates.

Only built-in Spark expressions are used. Template bigrams are broadcast as an inverted index, so a segment is
shuffled only if it shares a bigram with a template of compatible size.

Sliding windows use prefix filtering: a matching window can miss at most k of a template's bigrams, so it must
contain at least one of any k + 1 of them. Searching only around those bigrams produces no false negatives.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsecast.llm.batches import evaluate_once
from lapsecast.llm.license_templates import TEMPLATES

MIN_SIMILARITY_PERCENT = 80
MAX_TEMPLATE_CHARACTERS = 8 << 20

# Block size, in words, for grouping overlapping matches. It bounds the group size and never affects the result.
_BLOCK_WORDS = 64

# Copyright holders vary between copies, so copyright lines are stripped up to any license terms on the same line.
_COPYRIGHT_PATTERN = r"copyright[^\p{L}\p{N}\n]*(?:c\)|[0-9]{4})|©|\(c\) *[0-9]{4}"
_COPYRIGHT_HOLDER_PATTERN = (
    rf"(?m)^[^\p{{L}}\n]*?(?:{_COPYRIGHT_PATTERN}).*?(?=all rights|licen[cs]|$)"
)


def _normalize_text_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lowercase `text`, normalize the spelling of 'license' and replace all but words and newlines with spaces.

    The end of a copyright holder's name cannot be detected reliably, so a text that has any yields two variants,
    indexed by `reading`: one with the holders stripped and one with them intact.
    """
    lowercase_df = df.select(*keys, evaluate_once(F.lower("text")).alias("text"))
    variants = F.array_distinct(
        F.array(F.regexp_replace("text", _COPYRIGHT_HOLDER_PATTERN, ""), "text")
    )
    variants_df = lowercase_df.select(
        *keys, F.posexplode(variants).alias("reading", "text")
    )
    normalized_text = F.regexp_replace(
        F.replace("text", F.lit("licence"), F.lit("license")),
        r"[^a-z \n\p{L}\p{N}]+",
        " ",
    )
    return variants_df.select(
        *keys, "reading", evaluate_once(normalized_text).alias("text")
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), "")


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _build_bigram_arrays(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert `words` to an ordered array of hashed `bigrams`, dropping rows with fewer than two words."""
    words_df = df.select(*keys, evaluate_once(F.col("words")).alias("words")).filter(
        F.size("words") > 1
    )
    left_words, right_words = (
        F.slice("words", start, F.size("words") - 1) for start in (1, 2)
    )
    bigrams = F.zip_with(
        left_words, right_words, lambda left, right: F.xxhash64(left, right)
    )
    return words_df.select(*keys, bigrams.alias("bigrams"))


def _explode_distinct_bigrams(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `words` into one row per distinct `bigram` hash, with the distinct bigram count in `size`."""
    bigram_sets_df = _build_bigram_arrays(df, keys).select(
        *keys, evaluate_once(F.array_distinct("bigrams")).alias("bigrams")
    )
    size = F.size("bigrams").cast("bigint").alias("size")
    return bigram_sets_df.select(
        *keys, size, F.explode_outer("bigrams").alias("bigram")
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per template variant with its id, `license`, normalized `words` and word count."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates of more than {MAX_TEMPLATE_CHARACTERS:,} characters cannot be broadcast"
        )
    indexed_pairs = F.posexplode(
        _json_literal(list(templates), "array<array<string>>")
    ).alias("template", "pair")
    pair_cols = {"license": F.col("pair")[0], "text": F.col("pair")[1]}
    texts_df = _normalize_text_variants(
        spark.range(1, numPartitions=1).select(indexed_pairs).withColumns(pair_cols),
        ["template", "license"],
    )
    tokenized_df = texts_df.withColumns(
        {
            "template": 2 * F.col("template") + F.col("reading"),
            "words": _words(F.col("text")),
        }
    )
    return tokenized_df.select(
        "template", "license", "words", F.size("words").alias("template_length")
    )


def _filter_by_similarity(overlaps_df: DataFrame, min_percent: int) -> DataFrame:
    """Keep rows whose Dice similarity is at least `min_percent`, adding a `match` struct that sorts best first."""
    match = F.struct(
        (-2 * F.col("common") / F.col("both_sizes")).alias("negated"), "license"
    )
    meets_threshold = 200 * F.col("common").cast("bigint") >= min_percent * F.col(
        "both_sizes"
    ).cast("bigint")
    return overlaps_df.filter(meets_threshold).withColumn("match", match)


def _match_segments(
    texts_df: DataFrame, templates_df: DataFrame, min_percent: int
) -> DataFrame:
    """Return the best `match`, if any, for each line, paragraph and full text."""
    segments = F.concat(
        F.split("text", "\n"), F.split("text", r"\n *\n"), F.array("text")
    )
    segments_df = texts_df.select(
        "row", F.posexplode(F.array_distinct(segments)).alias("part", "text")
    )
    bigrams_df = _explode_distinct_bigrams(
        segments_df.withColumn("words", _words(F.col("text"))), ["row", "part"]
    )
    index_df = _explode_distinct_bigrams(
        templates_df, ["template", "license"]
    ).withColumnRenamed("size", "template_size")

    # Size filter: the overlap cannot exceed the smaller set, so most templates can be pruned by size alone.
    total_size = F.col("size") + F.col("template_size")
    passes_size_filter = (
        200 * F.least("size", "template_size") >= min_percent * total_size
    )
    candidates_df = bigrams_df.join(F.broadcast(index_df), "bigram").filter(
        passes_size_filter
    )
    by_pair = candidates_df.groupBy(
        "row", "part", "template", "license", total_size.alias("both_sizes")
    )
    matches_df = _filter_by_similarity(
        by_pair.agg(F.size(F.collect_set("bigram")).alias("common")), min_percent
    )
    return (
        matches_df.groupBy("row", "part")
        .agg(F.min("match").alias("match"))
        .drop("part")
    )


def _min_required_overlap(size: Column, min_percent: int) -> Column:
    """Return how many of a template's `size` bigrams a match needs in the best case, where it has no others."""
    return F.ceil(min_percent * size.cast("bigint") / (200 - min_percent))


def _select_rarest_bigrams(templates_df: DataFrame, min_percent: int) -> DataFrame:
    """Select one more `bigram` per template than a match can miss, preferring rarer bigrams, then longer words."""
    bigram_arrays_df = _build_bigram_arrays(
        templates_df.withColumn("spelt", F.col("words")), ["template", "spelt"]
    )
    char_count = F.length(
        F.concat(F.get("spelt", "place"), F.get("spelt", F.col("place") + 1))
    )
    exploded_df = bigram_arrays_df.select(
        "template", "spelt", F.posexplode_outer("bigrams").alias("place", "bigram")
    )
    bigrams_df = exploded_df.groupBy("template", "bigram").agg(
        F.max(char_count).alias("letters")
    )
    frequencies_df = bigrams_df.withColumn(
        "holders", F.count("*").over(Window.partitionBy("bigram"))
    )
    template_window = Window.partitionBy("template")
    rank = F.row_number().over(
        template_window.orderBy(F.desc("holders"), "letters", "bigram")
    )
    ranked_df = frequencies_df.withColumns(
        {"rank": rank, "size": F.count("*").over(template_window)}
    )
    return ranked_df.filter(
        F.col("rank") >= _min_required_overlap(F.col("size"), min_percent)
    ).select("template", "bigram")


def _match_windows(
    texts_df: DataFrame, templates_df: DataFrame, min_percent: int
) -> DataFrame:
    """Match each template against sliding windows of its length, truncated at the end of the text."""
    template_sets_df = _build_bigram_arrays(
        templates_df, ["template", "license", "template_length"]
    )
    template_sets_df = template_sets_df.withColumn(
        "own", F.array_distinct("bigrams")
    ).drop("bigrams")
    bigram_arrays_df = _build_bigram_arrays(
        texts_df.withColumn("words", _words(F.col("text"))), ["row"]
    )
    exploded_df = bigram_arrays_df.select(
        "*", F.posexplode_outer("bigrams").alias("place", "bigram")
    )
    hits_df = exploded_df.join(
        F.broadcast(_select_rarest_bigrams(templates_df, min_percent)), "bigram"
    ).join(F.broadcast(template_sets_df), "template")

    # Hits in the same template-length tile share one span, which covers every window containing any of them.
    length = F.col("template_length")
    start = F.col("start")
    origin = F.col("origin")
    tiled_df = hits_df.withColumn("tile", F.col("place") - F.col("place") % length)
    tiled_df = tiled_df.withColumn(
        "origin", F.greatest(F.col("tile") - length + 2, F.lit(0))
    )
    span = evaluate_once(
        F.slice("bigrams", origin + 1, F.col("tile") + 2 * length - 2 - origin)
    ).alias("stretch")
    spans_df = tiled_df.select("row", *template_sets_df.columns, "tile", "origin", span)
    candidates_df = spans_df.filter(
        F.size(F.array_intersect("stretch", "own"))
        >= _min_required_overlap(F.size("own"), min_percent)
    )

    starts = F.sequence(
        origin, F.least(F.col("tile") + length, origin + F.size("stretch")) - 1
    )
    windows_df = candidates_df.distinct().withColumn("start", F.explode(starts))
    window_sets_df = windows_df.withColumn(
        "held",
        evaluate_once(
            F.array_distinct(F.slice("stretch", start - origin + 1, length - 1))
        ),
    )
    overlaps_df = window_sets_df.withColumn(
        "common", evaluate_once(F.size(F.array_intersect("held", "own")))
    )
    matches_df = _filter_by_similarity(
        overlaps_df.withColumn("both_sizes", F.size("held") + F.size("own")),
        min_percent,
    )
    end = F.least(start + length - 1, origin + F.size("stretch")).alias("end")
    return matches_df.select(
        "row", "template", "template_length", "start", end, "match"
    )


def _suppress_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Apply non-maximum suppression to drop weaker overlapping matches from shifted windows or similar licenses."""
    # After scaling, starts up to half a template apart differ by less than 1, and all others by more.
    scaled_start = F.col("start") / (F.floor(F.col("template_length") / 2) + 0.5)
    neighbor_window = (
        Window.partitionBy("row", "template").orderBy(scaled_start).rangeBetween(-1, 1)
    )
    peaks_df = matches_df.withColumn(
        "least", F.min("match.negated").over(neighbor_window)
    ).filter("match.negated = least")

    midpoint = F.floor((F.col("start") + F.col("end")) / 2).alias("middle")
    blocks = F.sequence(
        *(F.floor(F.col(name) / _BLOCK_WORDS) for name in ("start", "end"))
    )
    by_block = peaks_df.withColumn("block", F.explode(blocks)).groupBy("row", "block")
    block_peaks_df = by_block.agg(
        F.collect_set(F.struct("start", "end", midpoint, "match")).alias("peaks")
    )

    def should_keep(peak: Column) -> Column:
        is_suppressed = F.exists(
            "peaks",
            lambda other: peak.middle.between(other.start, other.end)
            & (other.match < peak.match),
        )
        return (F.floor(peak.middle / _BLOCK_WORDS) == F.col("block")) & ~is_suppressed

    return block_peaks_df.select(
        "row", F.explode(F.filter("peaks", should_keep)["match"]).alias("match")
    )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return each row's `doc_id`, best matching `license`, its Dice `similarity`, and all `licenses` found, sorted.

    `templates` contains (license, text) pairs. Each line, each paragraph and the full text is matched to its most
    similar template if the similarity is at least `min_percent`. Each template is also compared with sliding windows
    of its own length, which detects licenses within a line or spanning paragraphs in the middle of a text. A window
    is kept if it is the template's best match within half the template length and no better match covers its
    midpoint. Ties go to the license that sorts first.

    Texts with no match, including null and empty ones, get empty `licenses` and a null `license` and `similarity`.
    Each row is scored on its own text, even if its id is null or duplicated. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"The percentage must be within 1 to 100, not {min_percent}")
    keyed_df = docs_df.select(
        F.struct("doc_id", F.xxhash64("text").alias("variant")).alias("row"), "text"
    )
    texts_df = _normalize_text_variants(keyed_df, ["row"]).select(
        F.struct("row", "reading").alias("row"), "text"
    )
    templates_df = _tokenize_templates(docs_df.sparkSession, templates)
    window_matches_df = _suppress_overlapping_matches(
        _match_windows(texts_df, templates_df, min_percent)
    )
    matches_by_row = (
        _match_segments(texts_df, templates_df, min_percent)
        .unionByName(window_matches_df)
        .groupBy(F.col("row.row").alias("row"))
    )
    summary_df = matches_by_row.agg(
        F.min("match").alias("best"),
        F.sort_array(F.collect_set("match.license")).alias("licenses"),
    )
    return (
        keyed_df.drop("text")
        .join(summary_df, "row", "left")
        .select(
            "row.doc_id",
            "best.license",
            (-F.col("best.negated")).alias("similarity"),
            F.coalesce("licenses", F.array()).alias("licenses"),
        )
    )
