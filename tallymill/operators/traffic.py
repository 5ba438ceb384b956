"""Web server traffic metrics by host, URL and response status.

``log`` holds parsed, valid requests. ``daily`` is the much smaller result of :func:`daily_requests`, which has at
most one row per host and date, so a window partitioned by host is bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_format,
    dayofweek,
    desc,
    hour,
    inline,
    lag,
    lit,
    lower,
    to_date,
    trunc,
    when,
    year,
)

from tallymill.functions.aggregates import total
from tallymill.functions.times import PERIOD_FORMATS, enclosing_periods
from tallymill.functions.web import is_named_host, url_basename, url_has_suffix
from tallymill.operators.cubes import iceberg_cube
from tallymill.operators.ranking import top_rows, top_rows_per_group
from tallymill.operators.tabular import count_rows

GIF_SUFFIX = ".gif"
OK_STATUSES = (200,)
FIRST_FAILURE_STATUS = 400
FIRST_SERVER_ERROR_STATUS = 500
# URL patterns for news images. The prefix does not require a trailing slash, nor "jpg" a leading dot.
NEWS_IMAGE_PREFIX = "/images/newspics"
NEWS_IMAGE_SUFFIXES = (".png", "jpg")


def request_table(log: DataFrame) -> DataFrame:
    """Select ``(host, status, url, ts)``, lowercasing the URL."""
    return log.select("host", "status", lower("url").alias("url"), "ts")


def is_gif() -> Column:
    """Check whether the full ``url`` ends in ``.gif``, ignoring case. ``a.gif?v=1`` does not match."""
    return url_has_suffix("url", GIF_SUFFIX)


def is_not_ok(ok: Sequence[int] = OK_STATUSES) -> Column:
    """Check whether ``status`` is not in ``ok``. By default, redirects and 2xx codes other than 200 also match."""
    return ~col("status").isin(list(ok))


def requests_with_suffix(log: DataFrame, suffix: str = GIF_SUFFIX) -> DataFrame:
    """Return the requests whose full URL ends in ``suffix``, ignoring case."""
    return _prefilter_raw_lines(log, suffix).where(url_has_suffix("url", suffix))


def named_host_requests(log: DataFrame) -> DataFrame:
    """Return the rows whose host is a hostname rather than an IP address."""
    return log.where(is_named_host("host"))


def non_ok_requests(log: DataFrame, ok: Sequence[int] = OK_STATUSES) -> DataFrame:
    """Return the requests whose status is not in ``ok``."""
    return log.where(is_not_ok(ok))


def suffix_request_count(log: DataFrame, suffix: str = GIF_SUFFIX) -> DataFrame:
    """Return the number of requests (not distinct URLs) matching ``suffix`` as ``(n)``."""
    return count_rows(requests_with_suffix(log, suffix))


def status_histogram(log: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``(status, n)`` for each non-200 status. ``weight`` names a column of pre-aggregated request counts."""
    request_count = F.sum(weight) if weight else count("*")
    return non_ok_requests(log).groupBy("status").agg(request_count.alias("n"))


def distinct_hosts(log: DataFrame) -> DataFrame:
    """Return ``(host, is_named)`` for each distinct host. Hosts are case-sensitive."""
    return log.select("host").distinct().withColumn("is_named", is_named_host("host"))


def distinct_host_count(log: DataFrame) -> DataFrame:
    """Return the exact number of distinct hosts as ``(n)``."""
    return log.agg(count_distinct("host").alias("n"))


def daily_requests(log: DataFrame) -> DataFrame:
    """Return the request count per host and date as ``(host, day, n)``."""
    return log.groupBy("host", to_date("ts").alias("day")).agg(count("*").alias("n"))


def host_totals(daily: DataFrame) -> DataFrame:
    """Aggregate daily counts into ``(host, n_requests, active_days)``."""
    return daily.groupBy("host").agg(
        F.sum("n").alias("n_requests"), count("*").alias("active_days")
    )


def avg_daily_requests(daily: DataFrame) -> DataFrame:
    """Return :func:`host_totals` plus ``avg_requests``, the daily mean excluding days without requests."""
    return host_totals(daily).withColumn(
        "avg_requests", col("n_requests") / col("active_days")
    )


def busiest_named_host(daily: DataFrame) -> DataFrame:
    """Return ``(day, host, n)`` for each date's named host with the most requests, breaking ties by ascending host."""
    top_hosts = top_rows_per_group(
        named_host_requests(daily), ["day"], 1, [desc("n"), "host"]
    )
    return top_hosts.select("day", "host", "n")


def rank_daily_top_hosts(daily: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(rank, day, host, n)`` for the ``k`` dates whose busiest named host made the fewest requests."""
    return top_rows(busiest_named_host(daily), k, ["n", "day"])


def host_traffic_spikes(
    daily: DataFrame, factor: int = 5, min_active_days: int = 4
) -> DataFrame:
    """Return ``(host, day, n, usual)`` where a host made at least ``factor`` times its mean on other active dates."""
    host_window = Window.partitionBy("host")
    other_days = col("other_days")
    other_requests = col("other_requests")
    with_baseline = daily.withColumns(
        {
            "other_days": count("*").over(host_window) - 1,
            "other_requests": F.sum("n").over(host_window) - col("n"),
        }
    )
    return with_baseline.where(
        (other_days >= max(min_active_days - 1, 1))
        & (col("n") * other_days >= other_requests * factor)
    ).select("host", "day", "n", (other_requests / other_days).alias("usual"))


def image_requests(
    log: DataFrame,
    prefix: str = NEWS_IMAGE_PREFIX,
    suffixes: Sequence[str] = NEWS_IMAGE_SUFFIXES,
) -> DataFrame:
    """Return ``(year, image)`` for each image request, regardless of method or status.

    ``image`` is the lowercased file name, so files with the same name in different directories count as one image.
    """
    url = lower("url")
    images = _prefilter_raw_lines(log, prefix).where(
        url.startswith(prefix.lower()) & url_has_suffix("url", *suffixes)
    )
    return images.select(year("ts").alias("year"), url_basename(url).alias("image"))


def image_hits(log: DataFrame) -> DataFrame:
    """Return the request count per year and news image as ``(year, image, n)``."""
    return image_requests(log).groupBy("year", "image").agg(count("*").alias("n"))


def top_images_per_year(hits: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top ``k`` :func:`image_hits` as ``(year, rank, image, n)``, with ties in name order."""
    return top_rows_per_group(hits, ["year"], k, [desc("n"), "image"])


def top_failing_urls(log: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(year, month, rank, url, n_failed, n_hosts, n_requests)`` for each month's top URLs by failure count.

    A failure is a status of 400 or above. ``n_hosts`` counts the distinct hosts that received one.
    """
    is_failure = col("status") >= FIRST_FAILURE_STATUS
    url_stats = (
        request_table(log)
        .groupBy(year("ts").alias("year"), F.month("ts").alias("month"), "url")
        .agg(
            count_if(is_failure).alias("n_failed"),
            count_distinct(when(is_failure, col("host"))).alias("n_hosts"),
            count("*").alias("n_requests"),
        )
    )
    return top_rows_per_group(
        url_stats.where("n_failed > 0"), ["year", "month"], k, [desc("n_failed"), "url"]
    )


def traffic_rollup(log: DataFrame) -> DataFrame:
    """Return ``(grain, period, n_requests, n_hosts, n_gif, n_not_200, total_bytes)`` by day, month, year and overall.

    Distinct host counts are not additive across days, so each host is counted only on its first date in a period.
    Coarser grains can then be summed exactly from one small row per date. Bytes are summed as decimals to avoid
    64-bit overflow.
    """
    measures = {
        "n_requests": count("*"),
        "n_gif": count_if(is_gif()),
        "n_not_200": count_if(is_not_ok()),
        "total_bytes": total(col("bytes").cast("decimal(38,0)")),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    host_days = (
        log.groupBy("host", to_date("ts").alias("day"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumn(
            "last_seen", lag("day").over(Window.partitionBy("host").orderBy("day"))
        )
    )
    is_new = col("last_seen").isNull()
    new_hosts_by_grain = create_map(
        *(lit("day"), count("*")),
        *(lit("month"), count_if(is_new | (col("last_seen") < trunc("day", "month")))),
        *(lit("year"), count_if(is_new | (col("last_seen") < trunc("day", "year")))),
        *(lit("all"), count_if(is_new)),
    )
    return (
        host_days.groupBy("day")
        .agg(new_hosts_by_grain.alias("new_hosts"), *sums)
        .select("*", inline(enclosing_periods("day")))
        .groupBy("grain", "period")
        .agg(F.sum(col("new_hosts")[col("grain")]).alias("n_hosts"), *sums)
        .select(
            "grain",
            "period",
            "n_requests",
            "n_hosts",
            "n_gif",
            "n_not_200",
            "total_bytes",
        )
    )


def weekday_hour_profile(log: DataFrame) -> DataFrame:
    """Aggregate traffic into ``(weekday, hour, n_requests, n_hosts, n_dates, avg_requests)``. Weekday 1 is Sunday."""
    return (
        log.groupBy(dayofweek("ts").alias("weekday"), hour("ts").alias("hour"))
        .agg(
            count("*").alias("n_requests"),
            count_distinct("host").alias("n_hosts"),
            count_distinct(to_date("ts")).alias("n_dates"),
        )
        .withColumn("avg_requests", col("n_requests") / col("n_dates"))
    )


def heavy_segments(
    log: DataFrame, min_requests: int = 10, min_share: float = 0.0001
) -> DataFrame:
    """Return ``(host, url, status, month, n_requests, share)`` for the segments that meet both thresholds.

    A segment groups by any subset of the four dimensions, from none to all; the rest are null. URLs are lowercased.
    """
    month = date_format("ts", PERIOD_FORMATS["month"])
    dimensions = request_table(log).select(
        "host", "url", "status", month.alias("month")
    )
    segments = iceberg_cube(dimensions, dimensions.columns, min_requests, min_share)
    return segments.select(*dimensions.columns, col("n").alias("n_requests"), "share")


def _prefilter_raw_lines(log: DataFrame, substring: str) -> DataFrame:
    """Prefilter on the raw ``line`` column, if present. Spark applies this before the much more expensive parsing."""
    if "line" not in log.columns:
        return log
    return log.where(col("line").isNull() | lower("line").contains(substring.lower()))
