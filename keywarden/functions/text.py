"""Normalization and fuzzy matching for string keys."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    translate,
    trim,
    try_divide,
    when,
)

# Space, tab, no-break space and hyphen: often added or dropped when a code is typed or scanned.
CODE_SEPARATORS = " \t\N{NO-BREAK SPACE}-"


def normalize_code(code: Column) -> Column:
    """Remove separators and uppercase ASCII letters, returning null if the result is empty."""
    normalized = translate(code, ascii_lowercase + CODE_SEPARATORS, ascii_uppercase)
    return nullif(normalized, lit(""))


def normalize_identifier(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return nullif(translate(trim(text), ascii_uppercase, ascii_lowercase), lit(""))


def normalize_email(email: Column) -> Column:
    """Normalize an email, returning null for placeholders in the reserved ``.invalid`` domain."""
    normalized = normalize_identifier(email)
    return when(~normalized.endswith(".invalid"), normalized)


def trigram_similarity(left: Column, right: Column) -> Column:
    """Compute the case-insensitive Jaccard similarity of two strings' character trigrams.

    Unlike edit distance, this runs in linear time, so very long strings need no special handling.
    """
    left_trigrams, right_trigrams = (
        regexp_extract_all(lower(text), lit("(?s)(?=(...))"), 1)
        for text in (left, right)
    )
    return try_divide(
        array_size(array_intersect(left_trigrams, right_trigrams)),
        array_size(array_union(left_trigrams, right_trigrams)),
    )
