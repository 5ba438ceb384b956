"""Match each event to its first follow-up, with bounds on both event time and arrival time.

An as-of join does not work here because the next event may have arrived outside the allowed lag, and a range join would
pair every event of a hot key with all later ones. Instead, one shuffle filters out the candidates outside every wait
window for their key, which in a log is nearly all of them. The remaining candidates are matched as follows:

1. An event's arrival window covers the tail of one fixed-width arrival-time *band* and the head of the next. In each
   band, a single comparison on *reach* (the signed arrival time) checks whether an arrival is inside the window.
2. Candidates are aggregated to the minimum reach per second, so an event checks at most one row per second of its
   wait window, even for a hot key. This determines the second in which its follow-up occurs.
3. Within that second, a running minimum ordered by reach selects the follow-up.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from tallymill.checkpoints import snapshot
from tallymill.operators.joins import all_not_null
from tallymill.operators.running import running_min, with_running_aggregates
from tallymill.operators.skew import (
    estimate_hot_keys,
    many_to_many_join,
    salted_join,
    prefilter_by_keys,
)

MICROS_PER_SECOND = 1_000_000

_BAND_KEY = ["key", "band", "is_head"]


@dataclass(frozen=True)
class FollowUpRule:
    """A follow-up occurs 1 to ``max_wait_s`` seconds after an event and arrives within ``max_lag_s`` of it."""

    max_wait_s: int
    max_lag_s: int

    def __post_init__(self) -> None:
        if self.max_wait_s < 1 or self.max_lag_s < 0:
            raise ValueError(
                f"max_wait_s must be at least 1 and max_lag_s at least 0: {self}"
            )


def arrival_micros() -> Column:
    """Return ``received_at`` as microseconds since the epoch."""
    return unix_micros(col("received_at").cast("timestamp"))


def is_matchable() -> Column:
    """Check that an event's key, event time and arrival time are all non-null."""
    return all_not_null("key", "ts", "received_at")


def first_follow_ups(
    events: DataFrame, candidates: DataFrame, rule: FollowUpRule
) -> DataFrame:
    """Return ``(key, ts, received_at, left, right)`` for each event, taking ``right`` from its first follow-up.

    ``events`` has ``(key, ts, received_at, left)``. ``candidates`` has ``(key, ts, received_at, right)`` and is scanned
    several times. ``ts`` is compared in whole seconds, with ties broken by the smallest ``right``.
    ``right`` is null if there is no follow-up. Rows with a null key or timestamp never match, on either side.
    """
    events_snapshot = snapshot(
        events.select(
            "key",
            "ts",
            "received_at",
            "left",
            monotonically_increasing_id().alias("id"),
        )
    )
    lag_us = rule.max_lag_s * MICROS_PER_SECOND
    second = unix_seconds("ts")
    valid_events = events_snapshot.rows.where(is_matchable()).withColumn(
        "after", second
    )
    event_bands = valid_events.select(
        "key",
        "id",
        "after",
        _explode_bands(arrival_micros() - lag_us, arrival_micros() + lag_us, lag_us),
    )
    valid_candidates = candidates.where(is_matchable()).select(
        "key", "received_at", "right", second.alias("second")
    )
    prefiltered = snapshot(
        _prefilter_candidates(valid_candidates, valid_events, rule.max_wait_s)
    )
    candidate_bands = prefiltered.rows.select(
        "key",
        "right",
        "second",
        _explode_bands(arrival_micros(), arrival_micros(), lag_us),
    )

    match_seconds = snapshot(
        _earliest_match_seconds(event_bands, candidate_bands, rule.max_wait_s)
    )
    partition_cols = [*_BAND_KEY, "second"]
    combined = snapshot(
        match_seconds.rows.unionByName(
            prefilter_by_keys(candidate_bands, match_seconds, partition_cols),
            allowMissingColumns=True,
        )
    )
    prefiltered.discard()
    match_seconds.discard()
    # Candidates have a null id, so they sort before events with the same reach.
    matches = with_running_aggregates(
        combined, partition_cols, ["reach", "id", "right"], found=running_min("right")
    ).dropna(subset="id")
    first_matches = matches.groupBy("id").agg(
        F.min(struct("second", "found"))["found"].alias("right")
    )
    return events_snapshot.rows.join(first_matches, "id", "left").drop("id")


def _slot(second: Column, max_wait_s: int) -> Column:
    return floor(second / max_wait_s)


def _explode_wait_slots(events: DataFrame, max_wait_s: int) -> DataFrame:
    """Explode each wait window into one row per ``slot`` (at most two), adding its ``first`` and ``last`` second."""
    first = col("after") + 1
    last = col("after") + max_wait_s
    slots = sequence(_slot(first, max_wait_s), _slot(last, max_wait_s))
    return events.select(
        "*", first.alias("first"), last.alias("last"), explode(slots).alias("slot")
    )


def _prefilter_candidates(
    candidates: DataFrame, events: DataFrame, max_wait_s: int
) -> DataFrame:
    """Keep candidates within the overall wait range for their key and slot. Hash collisions only add false positives."""
    events_by_cell = _explode_wait_slots(events, max_wait_s).groupBy(
        xxhash64("key", "slot").alias("cell")
    )
    wait_ranges = events_by_cell.agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    keyed_candidates = candidates.withColumn(
        "cell", xxhash64("key", _slot(col("second"), max_wait_s))
    )
    # Each range is only three numbers, so use a shuffle hash join to avoid sorting the candidates.
    joined = salted_join(
        keyed_candidates,
        wait_ranges.hint("shuffle_hash"),
        ["cell"],
        estimate_hot_keys(keyed_candidates, ["cell"]),
    )
    return joined.where(col("second").between(col("first"), col("last"))).select(
        candidates.columns
    )


def _explode_bands(earliest: Column, latest: Column, lag_us: int) -> Column:
    """Generate a tail and a head row of ``(band, is_head, reach)``. ``reach`` is the time, negated for the tail."""

    def build_band_struct(time: Column, is_head: bool) -> Column:
        band = time - pmod(time, lit(2 * lag_us + 1))
        reach = time if is_head else -time
        return struct(
            band.alias("band"), lit(is_head).alias("is_head"), reach.alias("reach")
        )

    return inline(
        array(build_band_struct(earliest, False), build_band_struct(latest, True))
    )


def _earliest_match_seconds(
    event_bands: DataFrame, candidate_bands: DataFrame, max_wait_s: int
) -> DataFrame:
    """Return ``(key, band, is_head, reach, id, second)`` with the earliest matching second per event and band."""
    second = col("second")
    min_reach_by_second = snapshot(
        candidate_bands.groupBy(*_BAND_KEY, "second").agg(
            F.min("reach").alias("least_reach")
        )
    )
    candidate_slots = min_reach_by_second.rows.withColumn(
        "slot", _slot(second, max_wait_s)
    )
    joined = many_to_many_join(
        _explode_wait_slots(event_bands, max_wait_s),
        candidate_slots,
        [*_BAND_KEY, "slot"],
    )
    matches = joined.where(
        second.between(col("first"), col("last")) & (col("least_reach") <= col("reach"))
    )
    return matches.groupBy(*_BAND_KEY, "reach", "id").agg(F.min(second).alias("second"))
