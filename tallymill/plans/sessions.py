"""Session queries. A session ends after thirty minutes or more of inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, desc

from tallymill.checkpoints import scratch_path
from tallymill.incremental.backfill import backfill
from tallymill.incremental.traffic import load_sessions
from tallymill.jobs import traffic as jobs
from tallymill.operators import navigation, sessions, sketches
from tallymill.operators.ranking import format_ranking_line, top_rows
from tallymill.plans.inputs import REQUESTS_CTE, load_requests
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.runner import replay
from tallymill.streaming.sessions import read_sessions, start_sessions


def _sessions_sql(period_expr: str = "0", condition: str = "true") -> str:
    """Build the ``numbered`` and ``sessions`` CTEs, sessionizing requests that match ``condition`` per period."""
    return f"""{REQUESTS_CTE},
    paused AS (
        SELECT *, ({period_expr})::INT AS period, ts - lag(ts) OVER (PARTITION BY host, period ORDER BY ts) AS pause
        FROM requests WHERE {condition}
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause IS NULL OR pause >= INTERVAL 1800 SECOND)
                      OVER (PARTITION BY host, period ORDER BY ts) AS session_no
        FROM paused
    ),
    sessions AS (
        SELECT period, host, session_no, min(ts) AS session_start, max(ts) AS session_end,
               date_diff('second', min(ts), max(ts)) AS duration_s, count(*) AS n_requests,
               session_no = max(session_no) OVER (PARTITION BY host, period) AS is_last
        FROM numbered GROUP BY period, host, session_no
    )"""


_VIEWS = f"""{_sessions_sql()},
views AS (
    SELECT host, session_no, page, lag(page) OVER visit AS previous_page, lead(page) OVER visit AS next_page
    FROM (SELECT *, split_part(lower(url), '?', 1) AS page FROM numbered)
    WHERE page LIKE '%/' OR page LIKE '%.html'
    WINDOW visit AS (PARTITION BY host, session_no ORDER BY ts, line_id)
)
"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by host and return one row per session."""
    return sessions.sessionize(load_requests(spark, data_dir))


HOST_SESSIONS_SQL = (
    f"WITH {_sessions_sql()} SELECT * EXCLUDE (period, is_last) FROM sessions"
)


def sessions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the session table from the log, batched by arrival time, and return the stored sessions."""
    lines_df = read_table(spark, data_dir, "access_log")
    return backfill(
        lines_df, load_sessions, scratch_path(spark, "sessions"), "received_at"
    )


SESSIONS_UPSERT_SQL = f"WITH {_sessions_sql()} SELECT host, session_start, session_end, n_requests FROM sessions"


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the session stream and return all sessions, excluding late-arriving requests."""
    output_path = scratch_path(spark, "session_stream")
    replay(
        read_table(spark, data_dir, "access_log"),
        start_sessions,
        output_path,
        "received_at",
    )
    return read_sessions(spark, output_path)


STREAM_SESSIONS_SQL = f"""
WITH {_sessions_sql(condition="received_at <= ts_utc + INTERVAL 3600 SECOND")}
SELECT host, session_start, session_end, duration_s, n_requests FROM sessions
"""


def yearly_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum session time per host and year under each of the three rules for handling the last session."""
    return sessions.session_time_by_rule(load_requests(spark, data_dir), "year")


YEARLY_SESSION_TIME_SQL = f"""
WITH {_sessions_sql("year(ts)")}
SELECT period AS year, host, count(*) AS n_sessions, sum(duration_s) / 60 AS minutes_keep,
       sum(if(is_last AND duration_s >= 1800, 0, duration_s)) / 60 AS minutes_drop_long,
       sum(if(is_last, 0, duration_s)) / 60 AS minutes_drop
FROM sessions GROUP BY ALL
"""


def top_hosts_by_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that ranks the top ten hosts per year by session time."""
    return jobs.top_hosts_by_session_time(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "top_hosts")
    )


TOP_HOSTS_BY_SESSION_TIME_SQL = f"""
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY minutes_drop_long DESC, host))::INT AS rank, host,
       minutes_drop_long AS minutes, printf('%.2f minutes', minutes_drop_long) AS label
FROM ({YEARLY_SESSION_TIME_SQL}) QUALIFY rank <= 10
"""


def monthly_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum session time per host and month of the year, excluding the latest session in each group."""
    return sessions.monthly_session_time(load_requests(spark, data_dir))


MONTHLY_SESSION_TIME_SQL = f"""
WITH {_sessions_sql("month(ts)")}
SELECT period AS month, host, sum(if(is_last, 0, duration_s)) / 60 AS minutes FROM sessions GROUP BY ALL
"""


def monthly_session_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-stage job that ranks every row of :func:`monthly_session_time`."""
    output_path = scratch_path(spark, "session_ranking")
    return jobs.monthly_session_time_ranking(
        spark, table_path(data_dir, "access_log"), output_path
    )


MONTHLY_SESSION_TIME_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY minutes DESC, host, month) AS rank, * FROM ({MONTHLY_SESSION_TIME_SQL})
"""


def session_leaders_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top 100 host-month pairs by session time as one comma-separated line."""
    top_df = top_rows(
        monthly_session_time(spark, data_dir), 100, [desc("minutes"), "host", "month"]
    )
    return format_ranking_line(top_df, concat_ws(" ", "host", "month"), 100)


SESSION_LEADERS_LINE_SQL = f"""
SELECT coalesce(string_agg(host || ' ' || month, ',' ORDER BY rank), '') AS line
FROM ({MONTHLY_SESSION_TIME_RANKING_SQL}) WHERE rank <= 100
"""


def daily_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day, for capacity planning."""
    return sessions.daily_peak_sessions(host_sessions(spark, data_dir))


DAILY_PEAK_SESSIONS_SQL = f"""
WITH {_sessions_sql()},
moments AS (SELECT session_start AS moment FROM sessions UNION SELECT day::TIMESTAMP FROM requests),
loads AS (
    SELECT moment, count(*) AS n_open, count(*) FILTER (session_start = moment) AS n_started
    FROM moments JOIN sessions ON moment BETWEEN session_start AND session_end GROUP BY moment
)
SELECT moment::DATE AS day, sum(n_started)::BIGINT AS n_started, max(n_open) AS peak_sessions,
       first(moment ORDER BY n_open DESC, moment) AS peak_at
FROM loads GROUP BY ALL
"""


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of session duration per month."""
    return sketches.approx_session_quantiles(host_sessions(spark, data_dir))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, session entries, exits and bounces per page."""
    return navigation.entry_exit_pages(load_requests(spark, data_dir))


ENTRY_EXIT_PAGES_SQL = f"""
WITH {_VIEWS}
SELECT page, count(*) AS n_views, count(*) FILTER (previous_page IS NULL) AS n_entries,
       count(*) FILTER (next_page IS NULL) AS n_exits,
       count(*) FILTER (previous_page IS NULL AND next_page IS NULL) AS n_bounces
FROM views GROUP BY page
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted graph of page transitions within sessions."""
    return navigation.page_transitions(load_requests(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
WITH {_VIEWS}
SELECT page AS src, next_page AS dst, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM views WHERE next_page IS NOT NULL GROUP BY page, next_page
"""


def page_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that mines association rules for pages viewed in the same session."""
    return jobs.page_association_rules(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "page_rules")
    )


PAGE_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {_VIEWS},
seen AS MATERIALIZED (SELECT DISTINCT dense_rank() OVER (ORDER BY host, session_no) AS visit, page FROM views),
overall AS (SELECT max(visit) AS n, greatest(10, max(visit) / 1000) AS needed FROM seen),
holders AS (
    SELECT DISTINCT visit, []::TEXT[] AS pages FROM seen
    UNION ALL
    SELECT visit, list_append(pages, page) FROM holders JOIN seen USING (visit) WHERE page > coalesce(pages[-1], '')
    QUALIFY count(*) OVER (PARTITION BY pages, page) >= (SELECT needed FROM overall)
),
sets AS (SELECT pages, count(*) AS support FROM holders GROUP BY pages),
rules AS (SELECT *, unnest(pages) AS page FROM sets WHERE len(pages) > 1)
SELECT array_to_string(given.pages, ' ') AS given_pages, page, rules.support AS n_sessions,
       rules.support / given.support AS confidence, confidence * (SELECT n FROM overall) / single.support AS lift
FROM rules JOIN sets given ON given.pages = [other FOR other IN rules.pages IF other <> page]
JOIN sets single ON single.pages = [page]
WHERE confidence >= 0.5
"""
