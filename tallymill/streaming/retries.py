"""Match failed requests to their retries in the access log stream, which must arrive in ``received_at`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.joins.follow_ups import FollowUpRule
from tallymill.operators.outages import RETRY_RULE, retry_events, retry_report
from tallymill.sources.access_log import parse_requests
from tallymill.streaming.joins import FollowUpJoin
from tallymill.streaming.runner import Trigger, start_foreach_batch


def start_failure_retries(
    lines: DataFrame,
    output: str,
    trigger: Trigger = None,
    rule: FollowUpRule = RETRY_RULE,
) -> StreamingQuery:
    """Append each failed request exactly once, with its first retry if any, after its retry window closes."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        get_retry_join(batch_df.sparkSession, output, rule).apply(
            retry_events(parse_requests(batch_df)), batch_name
        )

    return start_foreach_batch(lines, output, process_batch, trigger)


def read_failure_retries(
    spark: SparkSession,
    output: str,
    include_waiting: bool = True,
    rule: FollowUpRule = RETRY_RULE,
) -> DataFrame:
    """Read the current results as ``(line_id, host, url, ts, status, retry_line_id, retry_status, wait_s)``.

    Failures from the last hour are still pending, and show their first retry among the lines received so far.
    """
    return retry_report(get_retry_join(spark, output, rule).outcomes(include_waiting))


def get_retry_join(
    spark: SparkSession, output: str, rule: FollowUpRule = RETRY_RULE
) -> FollowUpJoin:
    """Return the job's underlying join, which exposes its watermark and state."""
    return FollowUpJoin(spark, f"{output}/retries", rule)
