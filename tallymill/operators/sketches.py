"""Approximate aggregates from bounded-size sketches, for queries whose exact result needs a large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    to_date,
    year,
)

from tallymill.functions import ColumnOrName
from tallymill.functions.times import enclosing_periods
from tallymill.operators.words import split_bigrams

# 2^15 registers take at most 32 KB and give a standard error of 0.6%.
HOST_SKETCH_BITS = 15
QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch, independent of insertion order."""
    # An unmerged sketch uses an order-dependent estimator. The self-union forces a register-only estimate.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def daily_host_sketches(
    log_df: DataFrame, lg_config_k: int = HOST_SKETCH_BITS
) -> DataFrame:
    """Return ``(day, n_requests, hosts)``: each day's exact request count and a HyperLogLog sketch of its hosts."""
    return log_df.groupBy(to_date("ts").alias("day")).agg(
        count("*").alias("n_requests"),
        hll_sketch_agg("host", lg_config_k).alias("hosts"),
    )


def approx_distinct_hosts(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into ``(grain, period, n_requests, approx_hosts)`` by day, month, year and overall."""
    return (
        sketches.select("*", inline(enclosing_periods("day")))
        .groupBy("grain", "period")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            distinct_estimate(hll_union_agg("hosts")).alias("approx_hosts"),
        )
    )


def approx_frequent_bigrams(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return ``(bigram, approx_n, total)`` for every bigram with a frequency of at least ``1 / inverse_support``.

    Counts are never underestimated, and are overestimated by less than half that threshold, so no bigram below half
    of it is reported. Each task keeps a fixed number of counters, which are merged in two stages.
    """
    # A frequent-items sketch with m slots overcounts by at most 3.5 / m of the total.
    max_items_tracked = lit(8 * inverse_support)
    partial_sketches = (
        split_bigrams(
            lines.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        )
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("bigram"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that an empty corpus returns no rows; a global merge of zero sketches would fail.
    merged = partial_sketches.groupBy(lit("corpus")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_bigrams = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return merged.select(
        inline(top_bigrams).alias("bigram", "approx_n"), "total"
    ).where(col("approx_n") * inverse_support >= col("total"))


def approx_session_quantiles(
    sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return ``(year, month, n_sessions, p50_s, p90_s, p99_s)``: session duration quantiles by start month.

    Each quantile is an observed duration, with a rank error of at most ``n_sessions / accuracy``.
    """
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    durations = percentile_approx("duration_s", list(quantiles.values()), accuracy)
    return sessions.groupBy(
        year("session_start").alias("year"), month("session_start").alias("month")
    ).agg(
        count("*").alias("n_sessions"),
        *[durations[i].alias(name) for i, name in enumerate(quantiles)],
    )
