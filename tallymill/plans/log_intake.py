"""Queries that parse, validate and ingest raw access log lines."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.checkpoints import scratch_path
from tallymill.jobs.ingest import ingest_access_log
from tallymill.operators import log_quality
from tallymill.plans.inputs import REQUESTS_CTE, load_requests
from tallymill.sources.access_log import parse_access_log
from tallymill.sources.tables import read_table, table_path
from tallymill.sources.validation import handle_malformed
from tallymill.streaming.runner import replay
from tallymill.streaming.traffic import read_log_ingest, start_log_ingest

_FIELDS = ["host", "ts", "utc_offset", "method", "url", "protocol", "status", "bytes"]


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into typed fields, which are null for invalid lines."""
    return parse_access_log(read_table(spark, data_dir, "access_log")).select(
        "line_id", "is_valid", *_FIELDS, "line"
    )


PARSED_LOG_SQL = f"""
WITH {REQUESTS_CTE}
SELECT line_id, ts IS NOT NULL AS is_valid, {", ".join(_FIELDS)}, line
FROM access_log LEFT JOIN requests USING (line_id)
"""


def valid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log with invalid lines dropped."""
    return handle_malformed(parsed_log(spark, data_dir), "drop").select(
        "line_id", "line"
    )


VALID_LOG_LINES_SQL = (
    f"WITH {REQUESTS_CTE} SELECT line_id, line FROM log_lines WHERE ts IS NOT NULL"
)


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log ingest job and return the stored record for each line."""
    ingested = ingest_access_log(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "log_ingest")
    )
    return ingested.all_lines().select("line_id", "is_valid", *_FIELDS)


ACCESS_LOG_INGEST_SQL = f"SELECT * EXCLUDE (line) FROM ({PARSED_LOG_SQL})"


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the ingest stream and return the request table."""
    output_path = scratch_path(spark, "ingest_stream")
    replay(
        read_table(spark, data_dir, "access_log"),
        start_log_ingest,
        output_path,
        "received_at",
    )
    requests_df = read_log_ingest(spark, output_path).accepted()
    return requests_df.select(
        "line_id", "host", "ts", "ts_utc", "method", "url", "status", "bytes"
    )


STREAM_LOG_INGEST_SQL = f"WITH {REQUESTS_CTE} SELECT line_id, host, ts, ts_utc, method, url, status, bytes FROM requests"


def access_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, blank, malformed and duplicate lines received each day."""
    _, report_df = log_quality.validate_access_log(
        read_table(spark, data_dir, "access_log")
    )
    return report_df


ACCESS_LOG_VALIDATION_SQL = rf"""
WITH {REQUESTS_CTE}
SELECT received_at::DATE AS received_day, count(*) AS n_lines, count(ts) AS n_valid,
       count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (host <> '' AND ts IS NULL) AS n_bad_time,
       count(*) FILTER (host = '' AND NOT is_blank) AS n_bad_shape,
       count(ts) FILTER (line_id > first_id) AS n_repeated
FROM (
    SELECT *, regexp_full_match(line, '[ \t]*') AS is_blank, min(line_id) OVER (PARTITION BY line) AS first_id
    FROM log_lines
)
GROUP BY ALL
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay statistics per server, for use in choosing a streaming watermark."""
    return log_quality.arrival_delays(load_requests(spark, data_dir))


ARRIVAL_DELAYS_SQL = f"""
WITH {REQUESTS_CTE},
delays AS (
    SELECT server_name, floor(epoch(received_at) - epoch(ts_utc))::BIGINT AS delay,
           100 * count(*) OVER (PARTITION BY server_name ORDER BY delay) AS reached,
           count(*) OVER (PARTITION BY server_name) AS n
    FROM requests
)
SELECT server_name, count(*) AS n_requests, count(*) FILTER (delay > 3600) AS n_late,
       min(delay) FILTER (reached >= 50 * n) AS median_delay_s, min(delay) FILTER (reached >= 99 * n) AS p99_delay_s,
       max(delay) AS max_delay_s
FROM delays GROUP BY server_name
"""
