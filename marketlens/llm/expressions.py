"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, coalesce, lit, regexp_extract_all

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, preserving the column name."""
    return coalesce(col_name, lit("")).alias(col_name)


def split_words(text: Column) -> Column:
    """Split text into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` or its lambdas use it."""
    return aggregate(array(), value, lambda acc, _: acc, body)
