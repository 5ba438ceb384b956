"""Readers for vertex and edge files: two tab-separated fields per line, with no header, quoting or trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, substring_index, when

from tallymill.operators.ranking import top_rows
from tallymill.sources.text import read_lines, read_ordered_lines
from tallymill.sources.validation import handle_malformed

_VERTEX_LINE = r"\A[^\t]+\t[^\t]*\z"
_EDGE_LINE = r"\A[^\t]+\t[^\t]+\z"


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """Add the columns ``is_valid, id, title``. The title may be empty, but the id is required."""
    return _parse_pairs(lines, _VERTEX_LINE, "id", "title")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add the columns ``is_valid, src, dst``. Both endpoints must be non-empty."""
    return _parse_pairs(lines, _EDGE_LINE, "src", "dst")


def parse_vertices(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``(id, title)``, deduplicating by id and keeping the highest ``line_id``."""
    valid_df = handle_malformed(parse_vertex_lines(lines))
    return valid_df.groupBy("id").agg(max_by("title", "line_id").alias("title"))


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``(src, dst)``, keeping duplicates."""
    return handle_malformed(parse_edge_lines(lines)).select("src", "dst")


def first_edges(lines: DataFrame, k: int = 150) -> DataFrame:
    """Return ``(rank, src, dst)`` for the first ``k`` valid lines by ``line_id``."""
    return top_rows(handle_malformed(parse_edge_lines(lines)), k, ["line_id"]).select(
        "rank", "src", "dst"
    )


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read vertices from ``path``, keeping the last title for each duplicate id."""
    return parse_vertices(read_ordered_lines(spark, path))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read edges from ``path``, keeping duplicates."""
    return parse_edges(read_lines(spark, path))


def _parse_pairs(
    lines: DataFrame, pattern: str, first_col: str, second_col: str
) -> DataFrame:
    is_valid = col("is_valid")
    return lines.withColumn(
        "is_valid", coalesce(col("line").rlike(pattern), lit(False))
    ).withColumns(
        {
            first_col: when(is_valid, substring_index("line", "\t", 1)),
            second_col: when(is_valid, substring_index("line", "\t", -1)),
        }
    )
