"""Extract the main text of web pages using tag-path ratios (based on Wu et al., CIKM 2013).

An article's paragraphs share a tag path from the root, and that path has more text and punctuation per element than
the paths of menus or comments. Python only parses the HTML and collects per-path statistics. Spark expressions
fuse the ratios, smooth them and apply the threshold. Pages are processed independently, so there is no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.llm.expressions import let
from tallymill.llm.tag_paths import PAGE_SCHEMA, parse_page
from tallymill.llm.texts import map_text_blocks, sanitize_utf8

# A path's weight is 2 ** emphasis, with emphasis clamped to plus or minus this value.
_MAX_EMPHASIS = 60
# Floor for the best score, equal to the score of one plain letter, so that a boilerplate-only page yields no text.
_MIN_BEST_SCORE = 1.0
# Paths with at least this fraction of the best path's weight get the full effect of neighbour smoothing.
_FULL_TRUST_WEIGHT = 0.25
# Binomial smoothing kernel over a block and its two neighbours on each side.
_NEIGHBOUR_WEIGHTS = {-2: 1 / 16, -1: 4 / 16, 0: 6 / 16, 1: 4 / 16, 2: 1 / 16}


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, separator: str = "\n"
) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks that score at least ``threshold`` times the page's best score.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    ``separator``. Scripts, controls and hidden elements are ignored. Tags and class names that indicate a menu, advert
    or comment lower a path's score by a bounded factor, but only the threshold determines what is dropped.

    Null or empty HTML yields empty text. Malformed markup is tolerated, and long pages are not truncated. Rows are
    processed independently, columns other than ``text`` pass through, and empty input returns no rows.
    """
    page_type = to_arrow_type(StructType.fromDDL(PAGE_SCHEMA))

    def parse_pages(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page(html) for html in html_batch.to_pylist()], page_type
        )

    def extract_blocks(page: Column) -> Column:
        return let(
            _score_paths(page["paths"]),
            lambda scores: _select_content_blocks(page["blocks"], scores, threshold),
        )

    blocks = let(
        map_text_blocks(parse_pages, sanitize_utf8("html"), PAGE_SCHEMA), extract_blocks
    )
    return pages.withColumn("text", array_join(blocks, separator))


def _fused_ratios(stats: Column, container: Column) -> Column:
    """Return the geometric mean of non-link text and punctuation counts, each per block and per container element."""
    normalizer = sqrt(
        greatest(stats["n_blocks"].cast("double") * container["n_elements"], lit(1))
    )
    text_ratio = (stats["n_chars"] - stats["n_link_chars"]) / normalizer
    punctuation_ratio = (stats["n_marks"] + 1) / normalizer
    return sqrt(text_ratio * punctuation_ratio)


def _block_ratios(stats: Column) -> Column:
    """Return the geometric mean of non-link text and punctuation counts per block."""
    fused = sqrt((stats["n_chars"] - stats["n_link_chars"]) * (stats["n_marks"] + 1.0))
    return fused / greatest(stats["n_blocks"], lit(1))


def _weight(path: Column) -> Column:
    return F.pow(
        2.0, greatest(least(path["emphasis"], lit(_MAX_EMPHASIS)), lit(-_MAX_EMPHASIS))
    )


def _score_paths(paths: Column) -> Column:
    """Compute each path's ``level`` and ``trust`` in [0, 1], relative to the highest-scoring container.

    Scores are smoothed across paths in the same container, which preserves an article's headings and lists. If a path
    has a lower weight than its container, its gain is scaled by how similar its blocks are to the container's.
    """

    def pooled_score(container: Column) -> Column:
        return _fused_ratios(container["pooled"], container) * _weight(container)

    def score_path(path: Column, best: Column) -> Column:
        container = get(paths, path["container"])
        similarity = least(
            try_divide(_block_ratios(path["own"]), _block_ratios(container["pooled"])),
            lit(1),
        )
        relative_weight = _weight(path) / _weight(container)
        scale = when(relative_weight < 1, relative_weight * similarity).otherwise(1)
        smoothed = greatest(
            _fused_ratios(path["own"], container) * _weight(path),
            scale * pooled_score(container),
        )
        is_text = (2 * path["own"]["n_link_chars"] <= path["own"]["n_chars"]).cast(
            "int"
        )
        level = least(smoothed / greatest(best["score"], lit(_MIN_BEST_SCORE)), is_text)
        trust = least(_weight(path) / (_FULL_TRUST_WEIGHT * best["weight"]), is_text)
        return struct(
            path["kind"].alias("kind"), level.alias("level"), trust.alias("trust")
        )

    scores = transform(
        paths,
        lambda path: struct(
            pooled_score(path).alias("score"), _weight(path).alias("weight")
        ),
    )
    return let(
        array_max(scores),
        lambda best: transform(paths, lambda path: score_path(path, best)),
    )


def _select_content_blocks(
    blocks: Column, path_scores: Column, threshold: float
) -> Column:
    """Filter blocks by score. Prose can also qualify via neighbouring blocks, and headings via the next two blocks."""

    def filter_blocks(scores: Column) -> Column:
        def is_content(_: Column, index: Column) -> Column:
            levels = {
                offset: zeroifnull(get(scores, index + offset)["level"])
                for offset in _NEIGHBOUR_WEIGHTS
            }
            current = get(scores, index)
            weighted_avg = sum(
                weight * levels[offset] for offset, weight in _NEIGHBOUR_WEIGHTS.items()
            )
            next_max = greatest(levels[1], levels[2])
            smoothed = when(current["kind"] == "heading", next_max).when(
                current["kind"] == "prose", weighted_avg
            )
            return (current["level"] >= threshold) | (
                current["trust"] * smoothed >= threshold
            )

        return F.filter(blocks["text"], is_content)

    return let(
        transform(blocks, lambda block: get(path_scores, block["path"])), filter_blocks
    )
