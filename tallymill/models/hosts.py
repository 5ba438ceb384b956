"""Host segmentation and retention prediction."""

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    exp,
    lag,
    lead,
    lit,
    log1p,
    month,
    row_number,
    stddev_pop,
    to_date,
    when,
    year,
)

from tallymill.checkpoints import snapshot
from tallymill.functions.aggregates import count_distinct_small
from tallymill.models.clustering import with_cluster
from tallymill.operators.traffic import is_gif, is_not_ok


def host_activity_features(log: DataFrame) -> DataFrame:
    """Return ``(host, n_requests, active_days, gif_share, not_200_share)`` for each host."""
    n_requests = count("*")
    return log.groupBy("host").agg(
        n_requests.alias("n_requests"),
        count_distinct(to_date("ts")).alias("active_days"),
        (count_if(is_gif()) / n_requests).alias("gif_share"),
        (count_if(is_not_ok()) / n_requests).alias("not_200_share"),
    )


def host_clusters(log: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return :func:`host_activity_features` with a zero-based k-means ``cluster``.

    The clusters separate readers, heavy users and bots. Counts are log-transformed so that a proxy does not dominate
    the other hosts. Each feature is standardized to mean 0 and variance 1, or set to 0 if it is constant.
    """
    features = [
        F.log("n_requests"),
        F.log("active_days"),
        col("gif_share"),
        col("not_200_share"),
    ]
    scaling_stats = {}
    for i, feature in enumerate(features):
        scaling_stats[f"mean_{i}"] = avg(feature)
        scaling_stats[f"scale_{i}"] = when(
            F.min(feature) < F.max(feature), 1 / stddev_pop(feature)
        ).otherwise(0)
    hosts = snapshot(host_activity_features(log), **scaling_stats)
    scaled = [
        (feature - hosts.metrics[f"mean_{i}"]) * hosts.metrics[f"scale_{i}"]
        for i, feature in enumerate(features)
    ]
    return with_cluster(hosts.rows.withColumn("point", array(*scaled)), k, seed)


def monthly_host_features(log: DataFrame) -> DataFrame:
    """Return ``(host, month_no, active_days, features, returned)`` for each month in which a host was active.

    ``features`` uses only that month and the host's earlier ones. Only the ``returned`` label uses the next month.
    """
    month_no = col("month_no")
    months = log.groupBy("host", (year("ts") * 12 + month("ts")).alias("month_no")).agg(
        count("*").alias("n_requests"),
        count_distinct_small(dayofmonth("ts")).alias("active_days"),
        F.max(dayofmonth("ts")).alias("last_day"),
    )
    host_window = Window.partitionBy("host").orderBy("month_no")
    features = array(
        F.log("active_days"),
        F.log("n_requests"),
        col("last_day") / 31,
        F.log(row_number().over(host_window)),
        F.log(F.sum("active_days").over(host_window)),
        log1p(month_no - F.min(month_no).over(host_window)),
        lag(month_no).over(host_window).eqNullSafe(month_no - 1).cast("double"),
    )
    returned = lead(month_no).over(host_window).eqNullSafe(month_no + 1)
    return months.select(
        "host",
        "month_no",
        "active_days",
        features.alias("features"),
        returned.alias("returned"),
    )


def host_return_model(log: DataFrame) -> DataFrame:
    """Return ``(host, active_days, returned, probability)`` for the hosts active in the log's second-to-last month.

    ``probability`` is the predicted probability of a request in the last month, and ``returned`` is the actual outcome.
    A logistic regression is trained on earlier pairs of months, so the last month is held out. If the training data
    does not contain both classes, the prediction falls back to a heuristic that increases with active days.
    """
    months = snapshot(
        monthly_host_features(log), last=coalesce(F.max("month_no"), lit(0))
    )
    train_df = months.rows.where(col("month_no") < months.metrics["last"] - 1)
    if train_df.select("returned").distinct().count() < 2:
        warnings.warn(
            "The earlier months do not show both outcomes, so no model was fitted.",
            stacklevel=2,
        )
        probability = col("active_days") / (col("active_days") + 1)
    else:
        probability = _fit_return_probability(train_df)
    test_df = months.rows.where(col("month_no") == months.metrics["last"] - 1)
    return test_df.select(
        "host", "active_days", "returned", probability.alias("probability")
    )


def _fit_return_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over ``features``."""
    examples = train_df.select(
        array_to_vector("features"), col("returned").cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
