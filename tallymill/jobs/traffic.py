"""Batch jobs for raw access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    split,
    to_date,
)

from tallymill.checkpoints import materialize, snapshot, temporary_snapshots
from tallymill.functions.aggregates import total
from tallymill.functions.labels import to_json_array
from tallymill.functions.web import is_named_host
from tallymill.jobs.parallel import run_concurrently
from tallymill.models import associations
from tallymill.operators import outages, sessions, sketches, traffic, visits
from tallymill.operators.ranking import collect_ranking, format_ranking_line
from tallymill.sources.access_log import (
    parse_access_log,
    read_requests,
    read_server_requests,
)
from tallymill.sources.sinks import (
    write_by_month,
    write_json_pairs,
    write_key_values,
    write_lines,
    write_table,
)
from tallymill.sources.text import read_key_values, read_lines


def traffic_report(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Summarize a log's hosts, daily traffic, GIF requests and status codes in a single scan.

    Writes the tables ``distinct_hosts``, ``avg_daily_requests``, ``quietest_daily_winners``,
    ``status_histogram`` and ``summary``. Returns the one-row summary.
    """
    log_df = parse_access_log(read_lines(spark, log_path))
    counts = snapshot(
        log_df.groupBy("is_valid", "host", to_date("ts").alias("day"), "status").agg(
            count("*").alias("n"), count_if(traffic.is_gif()).alias("n_gif")
        ),
        n_lines=total("n"),
        n_invalid=total("n", where=~col("is_valid")),
        n_gif_requests=total("n_gif"),
        n_named_requests=total("n", where=is_named_host("host")),
        n_not_200=total("n", where=traffic.is_not_ok()),
    )
    valid_df = counts.rows.where("is_valid")
    daily_df = valid_df.groupBy("host", "day").agg(F.sum("n").alias("n"))

    hosts_df, *_ = run_concurrently(
        spark,
        lambda: write_table(
            traffic.avg_daily_requests(daily_df), f"{output}/avg_daily_requests"
        ),
        lambda: write_table(
            traffic.distinct_hosts(valid_df), f"{output}/distinct_hosts"
        ),
        lambda: write_table(
            traffic.rank_daily_top_hosts(daily_df), f"{output}/quietest_daily_winners"
        ),
        lambda: write_table(
            traffic.status_histogram(valid_df, weight="n"), f"{output}/status_histogram"
        ),
    )

    totals = {name: lit(value).cast("long") for name, value in counts.metrics.items()}
    summary_df = (
        hosts_df.agg(
            count("*").alias("n_hosts"), total("active_days").alias("n_host_days")
        )
        .withColumns(totals)
        .select(
            "n_lines",
            "n_invalid",
            "n_hosts",
            "n_host_days",
            "n_gif_requests",
            "n_named_requests",
            "n_not_200",
        )
    )
    return write_table(summary_df, f"{output}/summary")


def estimate_distinct_hosts(
    spark: SparkSession, log_path: str, output: str
) -> DataFrame:
    """Write one sketch per date to ``host_sketches``, and estimate distinct hosts per period from the sketches."""
    sketches_df = write_table(
        sketches.daily_host_sketches(read_requests(spark, log_path)),
        f"{output}/host_sketches",
    )
    return sketches.approx_distinct_hosts(sketches_df)


def top_images_per_year(
    spark: SparkSession, log_path: str, output: str, k: int = 10
) -> DataFrame:
    """Rank each year's news images. Writes ``top_images``: lines like ``"2022"<tab>[["a.png",2],["b.jpg",1]]``."""
    ranked_df = materialize(
        traffic.top_images_per_year(
            traffic.image_hits(read_requests(spark, log_path)), k
        )
    )
    yearly_rankings_df = collect_ranking(
        ranked_df, ["year"], to_json_array("image", "n"), k
    ).orderBy("year")
    write_json_pairs(
        yearly_rankings_df, f"{output}/top_images", col("year").cast("string"), "items"
    )
    return ranked_df


def monthly_active_days(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Count each host's active dates per month. Writes ``active_days``: lines like ``"host-2022/7"<tab>3``."""
    monthly_df = materialize(visits.monthly_active_days(read_requests(spark, log_path)))
    write_json_pairs(monthly_df, f"{output}/active_days", "label", "n")
    return monthly_df


def top_hosts_by_session_time(
    spark: SparkSession,
    log_path: str,
    output: str,
    k: int = 10,
    gap_s: int = sessions.SESSION_GAP_S,
    tail: str = "drop_long",
) -> DataFrame:
    """Rank each year's hosts by session time.

    Writes ``top_hosts``: lines like ``"2022"<tab>["host","9.50 minutes"]``, in rank order.
    """
    ranked_df = materialize(
        sessions.top_hosts_by_session_time(
            read_requests(spark, log_path), k, gap_s, tail
        )
    )
    sorted_df = ranked_df.orderBy("year", "rank")
    write_json_pairs(
        sorted_df,
        f"{output}/top_hosts",
        col("year").cast("string"),
        to_json_array("host", "label"),
    )
    return ranked_df


def monthly_active_weekdays(
    spark: SparkSession, log_path: str, output: str
) -> DataFrame:
    """Count each host's distinct active days of the week per month, in two stages."""
    write_weekday_visits(spark, log_path, f"{output}/weekday_visits")
    return count_weekday_visits(spark, f"{output}/weekday_visits", output)


def write_weekday_visits(spark: SparkSession, log_path: str, visits_path: str) -> None:
    """First stage: write a line like ``2022 7 host<tab>1`` for each month, host and weekday with a request."""
    weekdays_df = visits.host_weekdays(read_requests(spark, log_path))
    write_key_values(
        weekdays_df, visits_path, concat_ws(" ", "year", "month", "host"), "weekday"
    )


def count_weekday_visits(
    spark: SparkSession, visits_path: str, output: str
) -> DataFrame:
    r"""Second stage: write ``active_weekdays``, lines like ``host-2022\6<tab>2`` partitioned by month of the year."""
    weekdays_df = _read_stage_output(
        spark, visits_path, {"year": "int", "month": "int", "host": "string"}
    )
    monthly_df = materialize(
        visits.monthly_active_weekdays(
            weekdays_df.withColumn("weekday", col("value").cast("int"))
        )
    )
    write_by_month(monthly_df, f"{output}/active_weekdays", "label", "n")
    return monthly_df


def monthly_session_time_ranking(
    spark: SparkSession,
    log_path: str,
    output: str,
    leaders: int = 100,
    gap_s: int = sessions.SESSION_GAP_S,
    tail: str = "drop",
) -> DataFrame:
    """Rank total session time per host and month of the year, in two stages."""
    write_session_totals(spark, log_path, f"{output}/session_totals", gap_s, tail)
    return rank_session_totals(spark, f"{output}/session_totals", output, leaders)


def write_session_totals(
    spark: SparkSession,
    log_path: str,
    totals_path: str,
    gap_s: int = sessions.SESSION_GAP_S,
    tail: str = "drop",
) -> None:
    """First stage: write the session minutes per month of the year and host, as lines like ``7 host<tab>12.5``."""
    totals_df = sessions.monthly_session_time(
        read_requests(spark, log_path), gap_s, tail
    )
    write_key_values(totals_df, totals_path, concat_ws(" ", "month", "host"), "minutes")


def rank_session_totals(
    spark: SparkSession, totals_path: str, output: str, leaders: int = 100
) -> DataFrame:
    """Second stage: write the full ``ranking`` in order, and its top entries as a single line to ``leaders``.

    Each entry is the space-separated host, month and minutes.
    """
    totals_df = _read_stage_output(
        spark, totals_path, {"month": "int", "host": "string"}
    )
    ranked_df = sessions.rank_session_time(
        totals_df.select("month", "host", col("value").cast("double").alias("minutes"))
    )
    entry = concat_ws(" ", "host", "month", "minutes")
    write_key_values(ranked_df, f"{output}/ranking", "rank", entry)
    write_lines(format_ranking_line(ranked_df, entry, leaders), f"{output}/leaders")
    return ranked_df


def page_association_rules(
    spark: SparkSession,
    log_path: str,
    output: str,
    min_sessions: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules for co-viewed pages. Writes the tables ``frequent_page_sets`` and ``page_rules``."""
    itemsets_df = associations.frequent_page_sets(
        read_requests(spark, log_path), min_sessions
    )
    rules_df = associations.association_rules(
        write_table(itemsets_df, f"{output}/frequent_page_sets"), min_confidence
    )
    return write_table(rules_df, f"{output}/page_rules")


def outage_impact(
    spark: SparkSession,
    log_path: str,
    output: str,
    spell_gap_s: int = outages.OUTAGE_GAP_S,
    session_gap_s: int = sessions.SESSION_GAP_S,
) -> DataFrame:
    """Find each server's outages (bursts of errors), the overlapping sessions, and the errors in those sessions.

    Text input is expected in one directory per server. Writes the tables ``impact`` (one row per outage and
    overlapping session) and ``spells`` (error and session counts per outage). Returns ``impact``.
    """
    with temporary_snapshots():
        result = outages.find_outages(
            read_server_requests(spark, log_path), spell_gap_s, session_gap_s
        )
        impact_df = write_table(result.impact, f"{output}/impact")
        write_table(
            outages.with_open_sessions(result.spells, impact_df), f"{output}/spells"
        )
    return impact_df


def heavy_traffic_segments(
    spark: SparkSession,
    log_path: str,
    output: str,
    min_requests: int = 10,
    min_share: float = 0.0001,
) -> DataFrame:
    """Find high-traffic combinations of host, URL, status and month. Writes the table ``segments``."""
    with temporary_snapshots():
        segments_df = traffic.heavy_segments(
            read_requests(spark, log_path), min_requests, min_share
        )
        return write_table(segments_df, f"{output}/segments")


def _read_stage_output(
    spark: SparkSession, path: str, key_schema: dict[str, str]
) -> DataFrame:
    # Hosts never contain spaces, so it is safe to split the key on them.
    key_columns = [
        get(split("key", " "), index).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(key_schema.items())
    ]
    return read_key_values(spark, path).select(*key_columns, "value")
