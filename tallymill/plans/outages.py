"""Queries over server errors and failed requests."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.checkpoints import scratch_path
from tallymill.jobs import traffic as jobs
from tallymill.operators import outages
from tallymill.plans.inputs import REQUESTS_CTE, load_requests
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.retries import read_failure_retries, start_failure_retries
from tallymill.streaming.runner import replay


def _run_numbers_sql(table: str, key: str, number: str) -> str:
    """Build a subquery that sessionizes rows by ``key`` with a 30-minute gap; ``number`` names the session column."""
    return f"""(
        SELECT * EXCLUDE (pause), count(*) FILTER (pause IS NULL OR pause >= INTERVAL 1800 SECOND)
                                      OVER (PARTITION BY {key} ORDER BY ts) AS {number}
        FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY {key} ORDER BY ts) AS pause FROM {table})
    )"""


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outage job and return each server outage joined to the sessions that overlap it."""
    return jobs.outage_impact(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "outages")
    )


OUTAGE_IMPACT_SQL = f"""
WITH {REQUESTS_CTE},
visits AS {_run_numbers_sql("requests", "host", "session_no")},
errors AS {_run_numbers_sql("(FROM visits WHERE status >= 500)", "server_name", "spell_no")},
sessions AS (SELECT host, session_no, min(ts) AS session_start, max(ts) AS session_end FROM visits GROUP BY ALL),
spells AS (SELECT server_name, spell_no, min(ts) AS spell_start, max(ts) AS spell_end FROM errors GROUP BY ALL),
met AS (SELECT server_name, spell_no, host, session_no, count(*) AS n FROM errors GROUP BY ALL)
SELECT server_name, spell_start, spell_end, host, session_start, session_end,
       date_diff('second', greatest(spell_start, session_start), least(spell_end, session_end)) AS overlap_s,
       coalesce(n, 0) AS n_errors
FROM spells JOIN sessions ON spell_start <= session_end AND session_start <= spell_end
LEFT JOIN met USING (server_name, spell_no, host, session_no)
"""


def last_server_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the most recent prior error on the same server (a left as-of join)."""
    return outages.last_server_error(load_requests(spark, data_dir))


LAST_SERVER_ERROR_SQL = f"""
WITH {REQUESTS_CTE},
errors AS (
    SELECT server_name AS error_server, max(line_id) AS error_line_id, ts AS error_ts,
           arg_max(status, line_id) AS error_status
    FROM requests WHERE status >= 500 GROUP BY server_name, ts
)
SELECT line_id, server_name, ts, status, error_line_id, error_ts, error_status,
       date_diff('second', error_ts, ts) AS since_s
FROM requests ASOF LEFT JOIN errors ON server_name = error_server AND ts > error_ts
"""


def failure_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed request in the stored log with the first retry from the same host, if any."""
    return outages.failure_retries(load_requests(spark, data_dir))


FAILURE_RETRIES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT failure.line_id, failure.host, lower(failure.url) AS url, failure.ts, failure.status,
       retry.line_id AS retry_line_id, retry.status AS retry_status, date_diff('second', failure.ts, retry.ts) AS wait_s
FROM (FROM requests WHERE status >= 400) failure
LEFT JOIN requests retry
  ON retry.host = failure.host AND lower(retry.url) = lower(failure.url)
 AND retry.ts > failure.ts AND retry.ts < failure.ts + INTERVAL 1800 SECOND
 AND retry.received_at >= failure.received_at - INTERVAL 3600 SECOND
 AND retry.received_at <= failure.received_at + INTERVAL 3600 SECOND
QUALIFY row_number() OVER (PARTITION BY failure.line_id ORDER BY retry.ts, retry.line_id) = 1
"""


def stream_failure_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the retry stream and return each failed request with its retry outcome."""
    output_path = scratch_path(spark, "retry_stream")
    replay(
        read_table(spark, data_dir, "access_log"),
        start_failure_retries,
        output_path,
        "received_at",
    )
    return read_failure_retries(spark, output_path)


STREAM_FAILURE_RETRIES_SQL = FAILURE_RETRIES_SQL
