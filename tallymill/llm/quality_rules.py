"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text.

A good article with a single menu is cleaned and kept, while a page that is mostly navigation is dropped.
Each document is evaluated on its own text, in one pass and without a shuffle.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    regexp_count,
    size,
    split,
    struct,
    try_divide,
)

from tallymill.llm.rows import unpack_rows
from tallymill.llm.text_statistics import SYMBOLS, text_statistics
from tallymill.llm.texts import WORD_PATTERN

# Sentence-ending punctuation in Latin, CJK, Arabic and Indic scripts.
SENTENCE_TERMINATORS = ".!?…。！？؟।"
# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = "|>»›•·"
# Link and button labels, matched against the whole line.
UI_LABEL_PATTERN = (
    "home|menu|search|next|previous|back to top|skip to (?:main )?content|read more|share(?: this)?"
    "|log ?in|log ?out|sign (?:in|up|out)|register|subscribe|contact us|about us"
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASE_PATTERN = (
    "all rights reserved|©|(?:licensed|released) under|privacy policy|cookie policy|terms of (?:use|service)"
    "|uses? cookies|enable javascript|javascript is (?:required|disabled)|lorem ipsum"
)

LineRule = Callable[[Column], Column]


def lacks_punctuation(line: Column) -> Column:
    """Check whether the line contains no sentence terminator."""
    return ~line.rlike(f"[{SENTENCE_TERMINATORS}]")


def abuses_punctuation(line: Column, max_bytes_per_run: int = 25) -> Column:
    """Check whether the line averages at least one run such as ``!!`` or ``$$$`` per ``max_bytes_per_run`` bytes."""
    return regexp_count(
        line, lit(f"[!?{SYMBOLS}]{{2,}}")
    ) * max_bytes_per_run >= octet_length(line)


def is_navigation(line: Column, max_bytes_per_entry: int = 30) -> Column:
    """Check whether the line is a menu of short, delimited entries or a standalone UI label."""
    n_separators = regexp_count(line, lit(f" [{MENU_SEPARATORS}] "))
    is_menu = (n_separators > 0) & (
        octet_length(line) <= (n_separators + 1) * max_bytes_per_entry
    )
    return is_menu | line.rlike(rf"(?i)\A\W*+(?:{UI_LABEL_PATTERN})\W*+\z")


def is_boilerplate(line: Column, max_bytes: int = 160) -> Column:
    """Check for a short line with a boilerplate phrase. Longer lines are more likely to be prose about the topic."""
    return (octet_length(line) <= max_bytes) & line.rlike(
        f"(?i){BOILERPLATE_PHRASE_PATTERN}"
    )


LINE_RULES = (lacks_punctuation, abuses_punctuation, is_navigation, is_boilerplate)


def evaluate_quality_rules(
    documents: DataFrame,
    rules: Sequence[LineRule] = LINE_RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_lost_share: float = 0.4,
) -> DataFrame:
    """Evaluate the quality rules on each row's ``text``, adding the result and its supporting metrics.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_repeat_words``: see :func:`text_statistics`.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``base_failed``: the text has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeat.
    - ``clean_text``: the text without the lines flagged by any of ``rules``. Blank lines are preserved.
    - ``n_removed_lines``, ``lost_share``: the number of lines and the fraction of bytes removed by cleaning.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    Null text is treated as empty and therefore rejected. Rows are evaluated independently, regardless of ids or
    duplicates. Columns with the names above are overwritten, and all others pass through. Long texts are not
    truncated, and empty input returns no rows.
    """

    def has_word(line: Column) -> Column:
        return line.rlike(WORD_PATTERN)

    def passes_rules(line: Column) -> Column:
        return ~(
            has_word(line)
            & reduce(operator.or_, [rule(line) for rule in rules], lit(False))
        )

    text = coalesce("text", lit(""))
    with_stats = documents.select(
        struct("*").alias("row"),
        octet_length(text).alias("n_bytes"),
        split(text, "\n").alias("lines"),
        text_statistics("text").alias("counts"),
    )
    line_groups = struct(
        F.filter("lines", has_word).alias("worded"),
        F.filter("lines", passes_rules).alias("passed"),
    )
    # The generator blocks predicate pushdown, so the rules are evaluated once regardless of how the result is used.
    cleaned = with_stats.select("*", inline(array(line_groups)))

    counts = col("counts")
    clean_text = array_join("passed", "\n")
    lost_share = coalesce(1 - try_divide(octet_length(clean_text), "n_bytes"), lit(0.0))
    is_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < min_words) | is_repetitive
    return unpack_rows(
        cleaned,
        n_words=counts["n_words"],
        word_chars=counts["word_chars"],
        n_symbols=counts["n_symbols"],
        n_dup_lines=(size("worded") - size(array_distinct("worded"))).cast("long"),
        n_repeat_words=counts["n_repeat_words"],
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= max_lost_share),
        n_removed_lines=(size("lines") - size("passed")).cast("long"),
        lost_share=lost_share,
        clean_text=clean_text,
    )


def clean_documents(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, with ``text`` cleaned and other columns unchanged."""
    evaluated = evaluate_quality_rules(
        documents.select("text", struct("*").alias("row")), **options
    )
    return unpack_rows(evaluated.where("kept"), text=col("clean_text"))
