"""Visit frequency and retention by host. All requests from one host on one date count as a single visit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between, to_date, trunc

from tallymill.functions.aggregates import count_distinct_small
from tallymill.functions.labels import format_month_key
from tallymill.functions.times import calendar_parts


def host_days(log: DataFrame) -> DataFrame:
    """Return one ``(host, day)`` row per visit."""
    return log.select("host", to_date("ts").alias("day")).distinct()


def host_weekdays(log: DataFrame) -> DataFrame:
    """Return each host's distinct active days of the week per month as ``(host, year, month, weekday)``."""
    return _with_calendar(log).select("host", "year", "month", "weekday").distinct()


def monthly_active_days(log: DataFrame) -> DataFrame:
    """Return monthly visit counts per host as ``(host, year, month, n, label)``, with labels like ``host-2022/7``."""
    return _count_distinct_per_month(
        _with_calendar(log), "day", format_month_key("host", "year", "month")
    )


def monthly_active_weekdays(weekdays: DataFrame) -> DataFrame:
    r"""Count distinct :func:`host_weekdays` per host and month, returning ``(host, year, month, n, label)``.

    Two Saturdays count once. The label uses zero-based months, so July is ``host-2022\6``.
    """
    label = format_month_key("host", "year", "month", sep="\\", zero_based=True)
    return _count_distinct_per_month(weekdays, "weekday", label)


def host_retention_cohorts(log: DataFrame) -> DataFrame:
    """Return host retention by first-seen month as ``(cohort_month, months_later, n_hosts, share)``."""
    host_months = log.select("host", trunc("ts", "month").alias("month")).distinct()
    cohorts = (
        host_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("host"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("n_hosts"))
    )
    cohort_size = F.max("n_hosts").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("share", col("n_hosts") / cohort_size)


def _with_calendar(log: DataFrame) -> DataFrame:
    return log.select("host", calendar_parts("ts").alias("calendar")).select(
        "host", "calendar.*"
    )


def _count_distinct_per_month(
    rows: DataFrame, date_part: str, label: Column
) -> DataFrame:
    monthly_counts = rows.groupBy("host", "year", "month").agg(
        count_distinct_small(date_part).alias("n")
    )
    return monthly_counts.withColumn("label", label)
