"""Hourly traffic forecasting, backtested on the last days of the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofweek,
    explode,
    hour,
    least,
    lit,
    sequence,
    timestamp_add,
    to_date,
)

from tallymill.checkpoints import snapshot


def hourly_traffic_forecast(
    log: DataFrame, test_days: int = 28, half_life_days: float = 90
) -> DataFrame:
    """Return ``(hour_start, n_requests, forecast)`` for every hour of the log's last ``test_days`` dates.

    The forecast uses only requests before the test period. It is the weekday's average traffic multiplied by the
    hour's share of traffic. The average is exponentially weighted with a half-life of ``half_life_days``, so that it
    tracks growth. Hours and dates without requests count as 0.
    """
    hourly_counts = snapshot(
        log.groupBy(to_date("ts").alias("day"), hour("ts").alias("hour")).agg(
            count("*").alias("n_requests")
        )
    ).rows
    date_range = hourly_counts.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    ).dropna()
    test_start = date_sub("last_day", test_days - 1)
    calendar = date_range.select(
        explode(sequence(least("first_day", test_start), "last_day")).alias("day"),
        test_start.alias("test_start"),
    ).select(
        "day",
        dayofweek("day").alias("weekday"),
        datediff("test_start", "day").alias("age"),
    )
    training_days = calendar.where("age > 0")

    weight = F.pow(0.5, col("age") / half_life_days)
    daily_counts = hourly_counts.groupBy("day").agg(
        F.sum("n_requests").alias("n_requests")
    )
    weekday_levels = (
        training_days.join(daily_counts, "day", "left")
        .groupBy("weekday")
        .agg((F.sum(weight * col("n_requests")) / F.sum(weight)).alias("level"))
    )
    training_hours = hourly_counts.join(training_days, "day", "left_semi")
    hour_totals = training_hours.groupBy("hour").agg(
        F.sum("n_requests").alias("in_hour")
    )
    hour_share = col("in_hour") / training_hours.agg(F.sum("n_requests")).scalar()

    return (
        calendar.where("age <= 0")
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(hourly_counts, ["day", "hour"], "left")
        .join(weekday_levels, "weekday", "left")
        .join(hour_totals, "hour", "left")
        .select(
            timestamp_add("HOUR", "hour", col("day").cast("timestamp")).alias(
                "hour_start"
            ),
            coalesce("n_requests", lit(0)).alias("n_requests"),
            coalesce(col("level") * hour_share, lit(0.0)).alias("forecast"),
        )
    )
