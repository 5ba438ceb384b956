"""Queries on hosts, URLs and responses in the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from tallymill.checkpoints import scratch_path
from tallymill.functions.web import url_basename
from tallymill.incremental.backfill import backfill
from tallymill.incremental.traffic import load_host_totals
from tallymill.jobs import traffic as jobs
from tallymill.models import forecast, hosts
from tallymill.operators import ranking, traffic
from tallymill.plans.inputs import REQUESTS_CTE, load_requests
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming import traffic as streams
from tallymill.streaming.runner import replay


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full access log job and return its summary metrics."""
    return jobs.traffic_report(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "traffic_report")
    )


TRAFFIC_REPORT_SQL = f"""
WITH {REQUESTS_CTE}
SELECT (SELECT count(*) FROM access_log) AS n_lines, (SELECT count(*) FROM access_log) - count(*) AS n_invalid,
       count(DISTINCT host) AS n_hosts, count(DISTINCT (host, day)) AS n_host_days,
       count(*) FILTER (is_gif) AS n_gif_requests, count(*) FILTER (is_named) AS n_named_requests,
       count(*) FILTER (status <> 200) AS n_not_200
FROM requests
"""


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host, status, lowercase URL and timestamp of each request."""
    return traffic.request_table(load_requests(spark, data_dir))


REQUEST_TABLE_SQL = (
    f"WITH {REQUESTS_CTE} SELECT host, status, lower(url) AS url, ts FROM requests"
)


def gif_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests for GIF images."""
    return traffic.request_table(
        traffic.requests_with_suffix(load_requests(spark, data_dir))
    )


GIF_REQUESTS_SQL = f"{REQUEST_TABLE_SQL} WHERE is_gif"


def gif_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for GIF images."""
    return traffic.suffix_request_count(load_requests(spark, data_dir))


GIF_REQUEST_COUNT_SQL = f"SELECT count(*) AS n FROM ({GIF_REQUESTS_SQL})"


def named_host_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose host is a hostname rather than an IP address."""
    return traffic.named_host_requests(request_table(spark, data_dir))


NAMED_HOST_REQUESTS_SQL = f"{REQUEST_TABLE_SQL} WHERE is_named"


def non_ok_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a non-200 status code."""
    return traffic.non_ok_requests(request_table(spark, data_dir))


NON_OK_REQUESTS_SQL = f"{REQUEST_TABLE_SQL} WHERE status <> 200"


def status_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per non-200 status code."""
    return traffic.status_histogram(load_requests(spark, data_dir))


STATUS_HISTOGRAM_SQL = (
    f"SELECT status, count(*) AS n FROM ({NON_OK_REQUESTS_SQL}) GROUP BY status"
)


def requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per file name, ignoring the directory."""
    return (
        load_requests(spark, data_dir)
        .groupBy(url_basename("url").alias("file_name"))
        .agg(count("*").alias("n"))
    )


REQUESTED_FILES_SQL = rf"""
WITH {REQUESTS_CTE} SELECT regexp_extract(url, '[^/\\]*$') AS file_name, count(*) AS n FROM requests GROUP BY ALL
"""


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hosts, flagging those that are hostnames."""
    return traffic.distinct_hosts(load_requests(spark, data_dir))


DISTINCT_HOSTS_SQL = f"WITH {REQUESTS_CTE} SELECT DISTINCT host, is_named FROM requests"


def distinct_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct hosts."""
    return traffic.distinct_host_count(load_requests(spark, data_dir))


DISTINCT_HOST_COUNT_SQL = f"SELECT count(*) AS n FROM ({DISTINCT_HOSTS_SQL})"


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host counts by day, month, year and overall from stored daily sketches."""
    return jobs.estimate_distinct_hosts(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "sketches")
    )


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per host and day."""
    return traffic.daily_requests(load_requests(spark, data_dir))


DAILY_REQUESTS_SQL = (
    f"WITH {REQUESTS_CTE} SELECT host, day, count(*) AS n FROM requests GROUP BY ALL"
)


def stream_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the streaming version of :func:`daily_requests` and return the stored counts."""
    output_path = scratch_path(spark, "daily_stream")
    replay(
        read_table(spark, data_dir, "access_log"),
        streams.start_daily_requests,
        output_path,
        "received_at",
    )
    return streams.read_daily_requests(spark, output_path)


STREAM_DAILY_REQUESTS_SQL = DAILY_REQUESTS_SQL


def host_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and active days per host."""
    return traffic.host_totals(daily_requests(spark, data_dir))


HOST_TOTALS_SQL = f"""
WITH {REQUESTS_CTE} SELECT host, count(*) AS n_requests, count(DISTINCT day) AS active_days FROM requests GROUP BY host
"""


def host_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the host totals table from the log, batched by arrival time, and return the stored totals."""
    lines_df = read_table(spark, data_dir, "access_log")
    totals_df = backfill(
        lines_df, load_host_totals, scratch_path(spark, "host_totals"), "received_at"
    )
    return totals_df.select("host", "n_requests", "active_days", "first_ts", "last_ts")


HOST_TOTALS_UPSERT_SQL = f"""
WITH {REQUESTS_CTE}
SELECT host, count(*) AS n_requests, count(DISTINCT day) AS active_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM requests GROUP BY host
"""


def avg_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's average requests per active day."""
    return traffic.avg_daily_requests(daily_requests(spark, data_dir))


AVG_DAILY_REQUESTS_SQL = (
    f"SELECT *, n_requests / active_days AS avg_requests FROM ({HOST_TOTALS_SQL})"
)


def heaviest_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by average requests per active day."""
    return ranking.limit_rows(
        avg_daily_requests(spark, data_dir), 10, [desc("avg_requests"), "host"]
    )


HEAVIEST_DAILY_HOSTS_SQL = (
    f"{AVG_DAILY_REQUESTS_SQL} ORDER BY avg_requests DESC, host LIMIT 10"
)


def busiest_named_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named host with the most requests on each day."""
    return traffic.busiest_named_host(daily_requests(spark, data_dir))


BUSIEST_NAMED_HOST_SQL = f"""
WITH {REQUESTS_CTE}
SELECT day, host, count(*) AS n FROM requests WHERE is_named GROUP BY day, host
QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, host) = 1
"""


def quietest_daily_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty rows of :func:`busiest_named_host` with the lowest request counts."""
    return traffic.rank_daily_top_hosts(daily_requests(spark, data_dir))


QUIETEST_DAILY_WINNERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n, day))::INT AS rank, * FROM ({BUSIEST_NAMED_HOST_SQL}) QUALIFY rank <= 20
"""


def host_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a host's request count was at least five times its average on other active days."""
    return traffic.host_traffic_spikes(daily_requests(spark, data_dir))


HOST_TRAFFIC_SPIKES_SQL = f"""
SELECT host, day, n, (n_requests - n) / (active_days - 1) AS usual
FROM ({DAILY_REQUESTS_SQL}) JOIN ({HOST_TOTALS_SQL}) USING (host)
WHERE active_days >= 4 AND n * (active_days - 1) >= 5 * (n_requests - n)
"""


def host_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's traffic features and assign it to one of five clusters."""
    return hosts.host_clusters(load_requests(spark, data_dir))


def image_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and file name of each news image request."""
    return traffic.image_requests(load_requests(spark, data_dir))


IMAGE_REQUESTS_SQL = rf"""
WITH {REQUESTS_CTE}
SELECT year(ts)::INT AS year, regexp_extract(lower(url), '[^/\\]*$') AS image FROM requests
WHERE lower(url) LIKE '/images/newspics%' AND (lower(url) LIKE '%.png' OR lower(url) LIKE '%jpg')
"""


def image_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per news image and year."""
    return traffic.image_hits(load_requests(spark, data_dir))


IMAGE_HITS_SQL = (
    f"SELECT year, image, count(*) AS n FROM ({IMAGE_REQUESTS_SQL}) GROUP BY ALL"
)


def top_images_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that ranks each year's ten most requested news images."""
    return jobs.top_images_per_year(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "top_images")
    )


TOP_IMAGES_PER_YEAR_SQL = f"""
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY n DESC, image))::INT AS rank, image, n
FROM ({IMAGE_HITS_SQL}) QUALIFY rank <= 10
"""


def top_image_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per year with the names of its ten most requested news images in rank order."""
    return ranking.collect_ranking(
        traffic.top_images_per_year(image_hits(spark, data_dir)), ["year"], "image", 10
    )


TOP_IMAGE_LISTS_SQL = f"SELECT year, list(image ORDER BY rank) AS items FROM ({TOP_IMAGES_PER_YEAR_SQL}) GROUP BY year"


def stream_top_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the news image ranking stream and return the latest published ranking."""
    output_path = scratch_path(spark, "image_stream")
    replay(
        read_table(spark, data_dir, "access_log"),
        streams.start_top_images,
        output_path,
        "received_at",
    )
    return streams.read_top_images(spark, output_path)


STREAM_TOP_IMAGES_SQL = TOP_IMAGES_PER_YEAR_SQL


def top_failing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs per month by error responses, with the number of affected hosts."""
    return traffic.top_failing_urls(load_requests(spark, data_dir))


TOP_FAILING_URLS_SQL = f"""
WITH {REQUESTS_CTE},
urls AS (
    SELECT year(ts)::INT AS year, month(ts)::INT AS month, lower(url) AS url, count(*) AS n_requests,
           count(*) FILTER (status >= 400) AS n_failed, count(DISTINCT host) FILTER (status >= 400) AS n_hosts
    FROM requests GROUP BY ALL
)
SELECT year, month, (row_number() OVER (PARTITION BY year, month ORDER BY n_failed DESC, url))::INT AS rank,
       url, n_failed, n_hosts, n_requests
FROM urls WHERE n_failed > 0 QUALIFY rank <= 10
"""


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the error monitoring stream and return one-hour sliding windows with server errors."""
    output_path = scratch_path(spark, "error_stream")
    replay(
        read_table(spark, data_dir, "access_log"),
        streams.start_error_windows,
        output_path,
        "received_at",
    )
    return streams.read_error_windows(spark, output_path)


STREAM_ERROR_WINDOWS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(earlier) AS window_start, count(*) AS n_requests,
       count(*) FILTER (status >= 500) AS n_errors, count(*) FILTER (status >= 500) / count(*) AS error_share
FROM (SELECT ts, status, unnest([0, 15, 30, 45]) AS earlier FROM requests) GROUP BY 1 HAVING n_errors > 0
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, exact distinct hosts, GIF requests, non-200s and bytes by day, month, year and overall."""
    return traffic.traffic_rollup(load_requests(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""
WITH {REQUESTS_CTE}
SELECT grain, period, count(*) AS n_requests, count(DISTINCT host) AS n_hosts, count(*) FILTER (is_gif) AS n_gif,
       count(*) FILTER (status <> 200) AS n_not_200, coalesce(sum(bytes), 0)::DECIMAL(38, 0) AS total_bytes
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([day::TEXT, left(day::TEXT, 7), left(day::TEXT, 4), 'all']) AS period
    FROM requests
)
GROUP BY ALL
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day of week and hour of day."""
    return traffic.weekday_hour_profile(load_requests(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {REQUESTS_CTE}
SELECT (dayofweek(ts) + 1)::INT AS weekday, hour(ts)::INT AS hour, count(*) AS n_requests,
       count(DISTINCT host) AS n_hosts, count(DISTINCT day) AS n_dates, count(*) / count(DISTINCT day) AS avg_requests
FROM requests GROUP BY ALL
"""


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly request counts for the last four weeks of the log."""
    return forecast.hourly_traffic_forecast(load_requests(spark, data_dir))


def heavy_traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube by host, URL, status and month, keeping segments with at least ten requests and 0.01% of all requests."""
    return traffic.heavy_segments(load_requests(spark, data_dir))


HEAVY_TRAFFIC_SEGMENTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT *, count(*) AS n_requests, count(*) / (SELECT count(*) FROM requests) AS share
FROM (SELECT host, lower(url) AS url, status, strftime(ts, '%Y-%m') AS month FROM requests)
GROUP BY CUBE (host, url, status, month) HAVING count(*) >= 10 AND 10000 * count(*) >= (SELECT count(*) FROM requests)
"""
