"""Three tokenizers that differ in how they handle case, apostrophes, underscores and accents."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
)

from tallymill.functions import ColumnOrName

# Unicode whitespace (highest code point U+3000), plus the four separator control characters U+001C to U+001F.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Java matches an explicit character list several times faster than the same character class written with ranges.
_SPECIAL_CHAR_PATTERN = f"[^{string.ascii_letters}{string.digits} ]"
# Captures two pipe-delimited tokens but consumes only the first, so that consecutive matches overlap.
_BIGRAM_PATTERN = r"\G(?=([^|]*\|[^|]*))[^|]*\|"


def tokenize_plain(text: ColumnOrName) -> Column:
    """Remove ASCII punctuation and split on whitespace, preserving case: ``Don't`` gives ``Dont``."""
    return _split_on_spaces(
        translate(text, _WHITESPACE + string.punctuation, " " * len(_WHITESPACE))
    )


def tokenize_words(text: ColumnOrName) -> Column:
    """Extract lowercased runs of letters, numbers and underscores: ``Don't`` gives ``don`` and ``t``."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def clean_ascii(text: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits and spaces. Tabs and accented letters are removed."""
    return regexp_replace(text, _SPECIAL_CHAR_PATTERN, "")


def tokenize_ascii(text: ColumnOrName) -> Column:
    """Apply :func:`clean_ascii` and split on spaces, dropping empty tokens."""
    return _split_on_spaces(clean_ascii(text))


def bigrams(text: ColumnOrName, keep_empty: bool = True) -> Column:
    """Return the pipe-delimited bigrams of the lowercased, cleaned line.

    With ``keep_empty``, the line is split on every space and empty tokens are kept, so ``a - b`` gives ``a|`` and
    ``|b``. Without it, the same line gives ``a|b``.
    """
    if keep_empty:
        pipe_delimited = replace(clean_ascii(lower(text)), lit(" "), lit("|"))
    else:
        pipe_delimited = join_tokens(tokenize_ascii(lower(text)), "|")
    return regexp_extract_all(pipe_delimited, lit(_BIGRAM_PATTERN), 1)


def join_tokens(tokens: ColumnOrName, sep: str = " ") -> Column:
    """Join an array of tokens into a single string."""
    return array_join(tokens, sep)


def _split_on_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")
