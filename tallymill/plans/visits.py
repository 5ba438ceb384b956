"""Queries on host visit frequency and retention."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.checkpoints import scratch_path
from tallymill.functions.times import calendar_parts
from tallymill.jobs import traffic as jobs
from tallymill.models import hosts
from tallymill.operators import visits
from tallymill.plans.inputs import REQUESTS_CTE, load_requests
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.runner import replay
from tallymill.streaming.traffic import read_monthly_visits, start_visits


def request_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, year, month, day and weekday of each request."""
    return (
        load_requests(spark, data_dir)
        .select("line_id", calendar_parts("ts").alias("on"))
        .select("line_id", "on.*")
    )


REQUEST_CALENDAR_SQL = f"""
WITH {REQUESTS_CTE}
SELECT line_id, day AS date, year(ts)::INT AS year, month(ts)::INT AS month, dayofmonth(ts)::INT AS day,
       (dayofweek(ts) + 1)::INT AS weekday
FROM requests
"""


def host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit, defined as a distinct (host, day) pair with at least one request."""
    return visits.host_days(load_requests(spark, data_dir))


HOST_DAYS_SQL = f"WITH {REQUESTS_CTE} SELECT DISTINCT host, day FROM requests"


def monthly_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that counts active days per host and month."""
    return jobs.monthly_active_days(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "active_days")
    )


MONTHLY_ACTIVE_DAYS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT host, year(ts)::INT AS year, month(ts)::INT AS month, count(DISTINCT day) AS n,
       host || '-' || year(ts) || '/' || month(ts) AS label
FROM requests GROUP BY ALL
"""


def monthly_active_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-stage job that counts distinct active days of the week per host and month."""
    return jobs.monthly_active_weekdays(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "weekdays")
    )


MONTHLY_ACTIVE_WEEKDAYS_SQL = rf"""
WITH {REQUESTS_CTE}
SELECT host, year(ts)::INT AS year, month(ts)::INT AS month, count(DISTINCT dayofweek(ts)) AS n,
       host || '-' || year(ts) || '\' || (month(ts) - 1) AS label
FROM requests GROUP BY ALL
"""


def stream_monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the visit stream and count visits and distinct hosts per month."""
    output_path = scratch_path(spark, "visit_stream")
    replay(
        read_table(spark, data_dir, "access_log"),
        start_visits,
        output_path,
        "received_at",
    )
    return read_monthly_visits(spark, output_path)


STREAM_MONTHLY_VISITS_SQL = f"""
SELECT year(day)::INT AS year, month(day)::INT AS month, count(*) AS n_visits, count(DISTINCT host) AS n_hosts
FROM ({HOST_DAYS_SQL}) GROUP BY ALL
"""


def host_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of hosts grouped by first-seen month."""
    return visits.host_retention_cohorts(load_requests(spark, data_dir))


HOST_RETENTION_COHORTS_SQL = f"""
WITH {REQUESTS_CTE},
cohorts AS (SELECT host, date_trunc('month', min(ts))::DATE AS cohort_month FROM requests GROUP BY host),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_later, count(DISTINCT host) AS n_hosts,
       count(DISTINCT host) / min(size) AS share
FROM requests JOIN cohorts USING (host) JOIN sizes USING (cohort_month) GROUP BY ALL
"""


def host_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each host active in the second-to-last month, with the actual outcome."""
    return hosts.host_return_model(load_requests(spark, data_dir))
