"""Extract the host and section of a URL. Unlike `parse_url`, these tolerate malformed URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, regexp_replace

from marketlens.functions.columns import ColumnLike

# Matches the scheme, user info, host, port and first path directory.
_URL_PATTERN = (
    r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"
)


def extract_host(url: ColumnLike) -> Column:
    """Return the lowercase host without the port or leading `www.`, or null for a null URL."""
    return regexp_replace(lower(regexp_extract(url, _URL_PATTERN, 1)), r"^www\.", "")


def extract_section(url: ColumnLike) -> Column:
    """Return the first path directory, such as `news`, or an empty string for a top-level page."""
    return regexp_extract(url, _URL_PATTERN, 2)
