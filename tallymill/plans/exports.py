"""Queries that export a report in one of the text formats and read the output back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, month, regexp_extract

from tallymill.checkpoints import scratch_path
from tallymill.jobs import corpus, traffic
from tallymill.plans.inputs import REQUESTS_CTE
from tallymill.plans.text import REMOVE_COMMON_WORDS_SQL, WORD_COUNTS_SQL
from tallymill.plans.traffic import (
    DAILY_REQUESTS_SQL,
    TOP_IMAGES_PER_YEAR_SQL,
    daily_requests,
)
from tallymill.plans.visits import MONTHLY_ACTIVE_DAYS_SQL
from tallymill.sources.sinks import write_by_month
from tallymill.sources.tables import table_path
from tallymill.sources.text import read_key_values, read_lines, read_numbered_lines


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job and return its ``(word, count)`` output lines."""
    output = scratch_path(spark, "export")
    corpus.count_words(spark, table_path(data_dir, "corpus_lines"), output)
    return read_lines(spark, f"{output}/word_counts")


WORD_COUNT_LINES_SQL = (
    f"SELECT '(' || word || ', ' || n || ')' AS line FROM ({WORD_COUNTS_SQL})"
)


def cleaned_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus without stop words, with lines numbered consecutively across the output files."""
    output = scratch_path(spark, "export")
    corpus.clean_corpus(
        spark, table_path(data_dir, "corpus_lines"), output, stop_basis="vocabulary"
    )
    return read_numbered_lines(spark, f"{output}/cleaned_text").select(
        "line_id", "line"
    )


CLEANED_TEXT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY lines.line_id) AS line_id, cleaned AS line FROM ({REMOVE_COMMON_WORDS_SQL}) lines
"""


def weekday_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first stage of the weekday job and return its intermediate tab-separated key-value lines."""
    output = scratch_path(spark, "export")
    traffic.write_weekday_visits(spark, table_path(data_dir, "access_log"), output)
    return read_lines(spark, output)


WEEKDAY_VISIT_LINES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT DISTINCT concat_ws(' ', year(ts), month(ts), host) || chr(9) || (dayofweek(ts) + 1) AS line FROM requests
"""


def active_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly visits job and return its output as key-value pairs."""
    output = scratch_path(spark, "export")
    traffic.monthly_active_days(spark, table_path(data_dir, "access_log"), output)
    return read_key_values(spark, f"{output}/active_days")


ACTIVE_DAY_PAIRS_SQL = f"SELECT to_json(label)::TEXT AS key, n::TEXT AS value FROM ({MONTHLY_ACTIVE_DAYS_SQL})"


def daily_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily requests per host, partitioned by month of year, and return each line with its partition month."""
    output = scratch_path(spark, "export")
    daily = daily_requests(spark, data_dir).withColumn("month", month("day"))
    write_by_month(daily, output, concat_ws(" ", "day", "host"), "n")
    partition_month = regexp_extract(
        "_metadata.file_path", r"/month=(\d+)/[^/]*$", 1
    ).cast("int")
    return spark.read.text(output).select(
        col("value").alias("line"), partition_month.alias("month")
    )


DAILY_REQUEST_LINES_SQL = f"""
SELECT day || ' ' || host || chr(9) || n AS line, month(day)::INT AS month FROM ({DAILY_REQUESTS_SQL})
"""


def top_image_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top images job and return its JSON output lines, one per year."""
    output = scratch_path(spark, "export")
    traffic.top_images_per_year(spark, table_path(data_dir, "access_log"), output)
    return read_lines(spark, f"{output}/top_images")


TOP_IMAGE_LINES_SQL = f"""
SELECT to_json(year::TEXT) || chr(9) || to_json(list(json_array(image, n) ORDER BY rank)) AS line
FROM ({TOP_IMAGES_PER_YEAR_SQL}) GROUP BY year
"""
