"""A streaming left outer join that matches each left event to its first follow-up, if any.

The stream must arrive in ``received_at`` order, and the latest arrival time so far is its *watermark*. A left event
stays pending until the watermark passes the last possible arrival time of a follow-up. Its result is then appended
exactly once. A right event is retained while a pending or future left event could still match it. The state therefore
covers ``max_lag_s`` of left events and twice that of right events, and results do not depend on batch boundaries.

Spark's built-in stream-stream join holds all state for a key in one task and emits every matching pair, so output for
a hot key grows quadratically with its event rate. Here the state is stored in Parquet, partitioned by arrival period,
and each batch is matched by :func:`first_follow_ups`. State is never rewritten: expired partitions are dropped whole.
State and results share one table, so a single commit moves an event from pending to finalized.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when

from tallymill.checkpoints import snapshot, temporary_snapshots
from tallymill.incremental.table import IncrementalTable
from tallymill.operators.joins.follow_ups import (
    MICROS_PER_SECOND,
    FollowUpRule,
    arrival_micros,
    first_follow_ups,
    is_matchable,
)

SETTLED = "settled"

# How long each side's events are retained behind the watermark, in multiples of max_lag_s.
_RETENTION_LAGS = {"left": 1, "right": 2}


class FollowUpJoin:
    """A stateful join that stores its state and results at ``path``. The ``rule`` must not change between runs.

    Events are ``(key, ts, received_at, left, right)`` rows. A row belongs to each side whose payload is non-null,
    so to join two streams, combine them with ``unionByName``.
    """

    def __init__(self, spark: SparkSession, path: str, rule: FollowUpRule):
        self._table = IncrementalTable(spark, path, col("shelf"))
        self._rule = rule
        self._lag = rule.max_lag_s * MICROS_PER_SECOND
        self._period = max(self._lag, MICROS_PER_SECOND)

    def apply(self, events: DataFrame, batch_name: str) -> None:
        """Process one batch, skipping it if it has already been applied.

        An out-of-order left event whose join window has closed is finalized immediately against the remaining state.
        So is one with a missing key or timestamp.
        """
        if self._table.has(batch_name):
            return
        with temporary_snapshots():
            batch = snapshot(
                events, latest=F.max(when(is_matchable(), arrival_micros()))
            )
            prev_watermark = self.watermark()
            watermark = max(
                {prev_watermark, batch.metrics["latest"]} - {None}, default=0
            )
            incoming = {
                side: _select_side_events(batch.rows, side) for side in _RETENTION_LAGS
            }
            combined = (
                incoming
                if prev_watermark is None
                else {
                    side: incoming[side].unionByName(self._held(side, prev_watermark))
                    for side in incoming
                }
            )

            to_finalize = combined["left"].where(~self._is_needed("left", watermark))
            changes = first_follow_ups(
                to_finalize, combined["right"], self._rule
            ).withColumn("shelf", lit(SETTLED))
            for side, df in incoming.items():
                partition = concat(
                    lit(f"{side}_"),
                    arrival_micros() - pmod(arrival_micros(), lit(self._period)),
                )
                changes = changes.unionByName(
                    df.where(self._is_needed(side, watermark)).withColumn(
                        "shelf", partition
                    )
                )
            self._table.append(batch_name, changes, replacing=self._expired(watermark))

    def outcomes(self, include_pending: bool = True) -> DataFrame:
        """Return the left events so far, each with the ``right`` payload of its first follow-up.

        Pending events are matched against the current state. Their results are final only if the stream has ended.
        """
        finalized = self._table.read([SETTLED]).drop("shelf")
        watermark = self.watermark()
        if not include_pending or watermark is None:
            return finalized
        pending = first_follow_ups(
            self._held("left", watermark), self._held("right", watermark), self._rule
        )
        return finalized.unionByName(pending)

    def state(self) -> DataFrame:
        """Return the events buffered for later batches, with one row per event and join side."""
        return self._table.read([*self._shelves("left"), *self._shelves("right")]).drop(
            "shelf"
        )

    def watermark(self) -> int | None:
        """Return the latest arrival time so far, in microseconds. The latest event is always retained in the state."""
        latest_partitions = [
            max(partitions, key=partitions.get)
            for side in _RETENTION_LAGS
            if (partitions := self._shelves(side))
        ]
        return (
            self._table.read(latest_partitions).agg(F.max(arrival_micros())).first()[0]
            if latest_partitions
            else None
        )

    def _shelves(self, side: str) -> dict[str, int]:
        """Map each of a side's state partitions to the start time of its period."""
        names = [
            name for name in self._table.partitions() if name.startswith(f"{side}_")
        ]
        return {name: int(name.removeprefix(f"{side}_")) for name in names}

    def _held(self, side: str, watermark: int) -> DataFrame:
        return (
            self._table.read(self._shelves(side))
            .where(self._is_needed(side, watermark))
            .drop("shelf")
        )

    def _needed_from(self, side: str, watermark: int) -> int:
        return watermark - _RETENTION_LAGS[side] * self._lag

    def _is_needed(self, side: str, watermark: int) -> Column:
        return is_matchable() & (arrival_micros() >= self._needed_from(side, watermark))

    def _expired(self, watermark: int) -> list[str]:
        return [
            name
            for side in _RETENTION_LAGS
            for name, start in self._shelves(side).items()
            if start + self._period <= self._needed_from(side, watermark)
        ]


def _select_side_events(events: DataFrame, side: str) -> DataFrame:
    """Select the events with a payload for ``side``, setting the other side's payload to null."""
    null_cols = {
        other: lit(None).cast(events.schema[other].dataType)
        for other in _RETENTION_LAGS
        if other != side
    }
    return (
        events.where(col(side).isNotNull())
        .withColumns(null_cols)
        .select("key", "ts", "received_at", *_RETENTION_LAGS)
    )
