"""Shared query inputs, as DataFrames and as common table expressions for DuckDB."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.graph.model import Graph, build_graph
from tallymill.sources.access_log import parse_requests
from tallymill.sources.graph import parse_edges, parse_vertices
from tallymill.sources.tables import read_table


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the text corpus."""
    return read_table(spark, data_dir, "corpus_lines")


TOKENS_CTE = r"""
tokens AS (
    SELECT line_id, file_name,
           regexp_extract_all(regexp_replace(line, '[[:punct:]]', '', 'g'), '[^\p{Z}\t-\r\x1c-\x1f\x85]+')
               AS plain_words,
           regexp_extract_all(lower(line), '[\p{L}\p{N}_]+') AS lower_words,
           regexp_replace(line, '[^A-Za-z0-9 ]', '', 'g') AS ascii_line,
           [pieces[i] || '|' || pieces[i + 1] FOR i IN range(1, len(pieces))] AS bigrams
    FROM (SELECT *, string_split(regexp_replace(lower(line), '[^a-z0-9 ]', '', 'g'), ' ') AS pieces FROM corpus_lines)
),
plain_words AS (SELECT line_id, unnest(plain_words) AS word FROM tokens),
plain_counts AS (SELECT word, count(*) AS n FROM plain_words GROUP BY word),
lower_words AS (SELECT file_name, unnest(lower_words) AS word FROM tokens),
lower_counts AS (SELECT word, count(*) AS n FROM lower_words GROUP BY word),
bigram_counts AS (SELECT bigram, count(*) AS n FROM (SELECT unnest(bigrams) AS bigram FROM tokens) GROUP BY bigram)
"""


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access log and parse its valid lines into requests."""
    return parse_requests(read_table(spark, data_dir, "access_log"))


REQUESTS_CTE = r"""
log_fields AS (
    SELECT *, unnest(regexp_extract(
        replace(line, chr(11), chr(9)),  -- DuckDB's \s leaves out the vertical tab.
        '^(\S+) \S+ \S+ \[([^\]\s]+) ([+-]\d{4})\] "([^"\s]+) ([^"\s]+)(?: +([^"\s]+))? *" (\d{3}) (\S+)',
        ['host', 'written_time', 'utc_offset', 'method', 'url', 'protocol', 'status', 'bytes']))
    FROM access_log
),
log_lines AS (
    SELECT *, CASE WHEN regexp_full_match(written_time, '\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d')
                    AND written_time NOT LIKE '%/0000:%'
                   THEN try_strptime(written_time, '%d/%b/%Y:%H:%M:%S') END AS ts
    FROM log_fields
),
requests AS (
    SELECT line_id, server_name, received_at, host, ts, ts::DATE AS day, utc_offset, method, url,
           nullif(protocol, '') AS protocol, status::INT AS status,
           CASE WHEN regexp_full_match(bytes, '\d{1,18}') THEN bytes::BIGINT END AS bytes,
           ts - to_minutes((utc_offset[1] || '1')::INT * (utc_offset[2:3]::INT * 60 + utc_offset[4:5]::INT)) AS ts_utc,
           NOT regexp_full_match(host, '\d{1,3}(\.\d{1,3}){3}') AS is_named,
           lower(url) LIKE '%.gif' AS is_gif
    FROM log_lines WHERE ts IS NOT NULL
)
"""


def read_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily stock prices."""
    return read_table(spark, data_dir, "stock_prices")


PRICE_RECORDS_CTE = r"""
price_fields AS (
    SELECT line_id, symbol, [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS f
    FROM stock_csv_lines
),
records AS (
    SELECT line_id, symbol, try_cast(f[1] AS DATE) AS trade_date,
           try_cast(f[2] AS DOUBLE) AS open_price, try_cast(f[3] AS DOUBLE) AS high_price,
           try_cast(f[4] AS DOUBLE) AS low_price, try_cast(f[5] AS DOUBLE) AS close_price,
           try_cast(f[6] AS BIGINT) AS volume
    FROM price_fields
    WHERE len(f) = 6
      AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND year(try_cast(f[1] AS DATE)) > 0
      AND list_bool_and([regexp_full_match(price, '(\d{1,18}(\.\d+)?)?') FOR price IN f[2:5]])
      AND regexp_full_match(f[6], '\d{0,18}')
)
"""


def read_stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph from the stored vertex and edge tables."""
    return build_graph(
        read_table(spark, data_dir, "graph_vertices"),
        read_table(spark, data_dir, "graph_edges"),
    )


STORED_GRAPH_CTE = """
vertices AS (SELECT id, min(title) AS title FROM graph_vertices WHERE id IS NOT NULL GROUP BY id),
edges AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
links AS (SELECT * FROM edges WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices))
"""


def read_crawl_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph from the valid lines of the newer crawl."""
    return build_graph(
        parse_vertices(read_table(spark, data_dir, "vertex_file_lines")),
        parse_edges(read_table(spark, data_dir, "edge_file_lines")),
    )


CRAWL_CTE = """
vertex_lines AS (
    SELECT line_id, f[1] AS id, f[2] AS title
    FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM vertex_file_lines) WHERE len(f) = 2 AND f[1] <> ''
),
crawled_vertices AS (SELECT id, arg_max(title, line_id) AS title FROM vertex_lines GROUP BY id),
crawled_edges AS (
    SELECT line_id, f[1] AS src, f[2] AS dst
    FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM edge_file_lines)
    WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''
)
"""
