"""Strict parsers for amount and timestamp strings.

A plain cast would round `1.005`, expand `1e3` and accept a date without a time. Each parser trims
spaces, accepts a single format and returns null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from marketlens.functions.columns import ColumnLike

# Match amounts that fit decimal(10,2), and yyyy-MM-dd HH:mm:ss timestamps from year 1 onward.
_MONEY_PATTERN = r"-?[0-9]{1,8}([.][0-9]{1,2})?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_money(text: ColumnLike) -> Column:
    """Parse a string as an exact decimal amount, or return null if it is invalid."""
    return _match_or_null(text, _MONEY_PATTERN).try_cast("decimal(10,2)")


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a string as `timestamp_ntz`, or return null if it is not a valid date and time."""
    return _match_or_null(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def _match_or_null(text: ColumnLike, pattern: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed)
