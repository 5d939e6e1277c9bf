"""Strict parsing of text fields, and column names derived from free text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def parse_timestamp(text: Column, separators: str = " ") -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by one of `separators` and `HH:mm:ss`.

    Returns null for any other format and for invalid dates or times.
    """
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}([{separators}]{_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal number. Returns null for any other format and for values that overflow a double."""
    amount = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}\z") & (F.abs(amount) < float("inf")), amount
    )


def slugify(text: Column) -> Column:
    """Lowercase the text, replace each non-alphanumeric character with '_', and trim leading and trailing '_'."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "_"), F.lit("_"))


def slugify_value(text: str) -> str:
    """Apply the `slugify` rules to a Python string, for use in a column name."""
    chars = (
        char if unicodedata.category(char)[0] in "LN" else "_" for char in text.lower()
    )
    return "".join(chars).strip("_")


def make_unique_slugs(texts: Iterable[str]) -> list[str]:
    """Return one unique slug per text. On collision, later slugs get a numeric suffix starting at 2."""
    slugs = [slugify_value(text) for text in texts]
    base_slugs, names = set(slugs), {}
    for base in slugs:
        name, suffix = base, 1
        while name.upper() in names or (suffix > 1 and name in base_slugs):
            suffix += 1
            name = f"{base}_{suffix}"
        names[name.upper()] = name
    return list(names.values())


def quoted(name: str) -> str:
    """Quote and escape a column name for use as an identifier in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def sql_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of names to SQL. Large sets of columns are much faster to build this way."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
