"""Brute-force DuckDB reference queries for some of the jobs. They compare every window and every pair."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(size: str) -> str:
    """Return SQL for the `start` and `phrase` columns, with one row per n-gram of length `size` in `words`."""
    starts_sql = f"range(1, IF(len(words) > 0, len(words) - {size} + 2, 1))"
    ngrams_sql = f"list_transform({starts_sql}, lambda i: array_to_string(words[i : i + {size} - 1], ' '))"
    return f"unnest({starts_sql}) AS start, unnest({ngrams_sql}) AS phrase"


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
phrases AS (SELECT doc_id, {_ngrams_sql("35")} FROM texts),
repeated AS (SELECT doc_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words, least(len(words), 10) AS size
    FROM benchmark
),
wanted AS (SELECT item_id::VARCHAR AS item, size, {_ngrams_sql("size")} FROM items),
sized AS (SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM wanted)) AS size FROM texts),
phrases AS (SELECT doc_id, {_ngrams_sql("size")} FROM sized),
hits AS (
    SELECT doc_id, item, unnest(range(phrases.start, phrases.start + size)) AS place
    FROM phrases JOIN wanted USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, phrase FROM (SELECT doc_id, {_ngrams_sql("least(len(words), 4)")} FROM texts)),
sized AS (SELECT doc_id, phrase, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, min(other) = doc_id AS kept
FROM reached GROUP BY doc_id
"""
