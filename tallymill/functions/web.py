"""Column expressions for the hosts and URLs of web requests."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, substring_index, when

from tallymill.functions import ColumnOrName, as_column

# Four dot-separated groups of one to three digits. Octet ranges are not validated.
_IPV4_PATTERN = r"\A\d{1,3}(?:\.\d{1,3}){3}\z"
PAGE_SUFFIXES = ("/", ".html")


def is_named_host(host: ColumnOrName) -> Column:
    """Return false if the host looks like an IPv4 address. Anything else, including IPv6, counts as a hostname."""
    return ~as_column(host).rlike(_IPV4_PATTERN)


def url_basename(url: ColumnOrName) -> Column:
    """Return the part of the URL after the last slash or backslash."""
    return substring_index(substring_index(url, "/", -1), "\\", -1)


def ends_with_any(text: ColumnOrName, suffixes: Sequence[str]) -> Column:
    """Check whether the text ends with any of the suffixes."""
    return reduce(
        or_, [as_column(text).endswith(suffix) for suffix in suffixes], lit(False)
    )


def url_has_suffix(url: ColumnOrName, *suffixes: str) -> Column:
    """Check whether the full URL, including the query string, ends with any of the suffixes (case-insensitive)."""
    return ends_with_any(lower(url), [suffix.lower() for suffix in suffixes])


def viewed_page(url: ColumnOrName) -> Column:
    """Return the lowercased page URL without its query string, or null for images and other assets."""
    path = substring_index(lower(url), "?", 1)
    return when(ends_with_any(path, PAGE_SUFFIXES), path)
