"""Text normalization and fingerprinting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    lower,
    regexp_replace,
    sha2,
    trim,
    unhex,
    when,
)

from marketlens.functions.columns import ColumnLike, as_column

# Every kind of ASCII whitespace other than a single space.
_IRREGULAR_SPACING = ("  ", "\t", "\n", "\v", "\f", "\r")


def normalize_text(text: ColumnLike) -> Column:
    """Normalize text for duplicate detection.

    Lowercases the text, collapses each run of ASCII whitespace to one space and trims both ends.
    Accents, punctuation and non-breaking spaces are preserved.
    """
    text = as_column(text)
    # A substring search is much cheaper than the regex, which few texts need.
    needs_regex = greatest(*map(text.contains, _IRREGULAR_SPACING))
    return lower(
        trim(when(needs_regex, regexp_replace(text, r"\s+", " ")).otherwise(text))
    )


def has_content(text: ColumnLike) -> Column:
    """Return whether the text is non-empty after normalization."""
    return as_column(text).rlike(r"\S")


def fingerprint(text: ColumnLike) -> Column:
    """Hash the full normalized text with SHA-256, so only 32 bytes per text are shuffled."""
    return unhex(sha2(normalize_text(text), 256))
