"""Preparing text corpora for language-model training: filtering, deduplication, tokenization and archives.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Nothing else in the
library depends on this package.
"""
