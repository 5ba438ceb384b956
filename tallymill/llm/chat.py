"""Build training texts with loss masks from chat event logs, using only built-in Spark functions.

An event log has the columns ``(conv_id, turn, message_id, seq, kind, role, text)``. ``turn`` is a message's position in
its conversation, and ``seq`` orders the events of that message. The event kinds are:

- ``message``, ``edit``, ``regenerate``: overwrite the message text.
- ``delta``: append streamed text to the message.
- ``delete``: remove the message until one of the first three kinds restores it.

Long conversations are split into parts with a fixed number of turns, so no task collects a whole conversation. The log
is shuffled once, by conversation and part, and both replay and rendering reuse that partitioning. Null or duplicate
turns can put any number of messages in one part. Such oversized parts are instead replayed per message, numbered using
range partitioning, and rendered in *pieces* with a fixed number of messages.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tallymill.checkpoints import snapshot
from tallymill.operators.running import running_sum, with_running_aggregates
from tallymill.operators.skew import broadcast_if_small

EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")

_PART_KEY = ["conv_id", "part"]
_PIECE_KEY = [*_PART_KEY, "piece"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]
_MESSAGE_SORT_COLUMNS = ["turn", "role", "text"]
# The role ends at the first unescaped newline.
_ROLE_PATTERN = r"(?s)\A([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline."""

    turn_start: str = "<turn>"
    turn_end: str = "</turn>"

    def __post_init__(self):
        start, end = self.turn_start, self.turn_end
        overlap = (
            {start[:1], end[:1]} & set(start[1:] + end[1:])
            or start.startswith(end)
            or end.startswith(start)
        )
        if min(len(start), len(end)) < 2 or set(start + end) & set("\\\n") or overlap:
            raise ValueError(
                "Markers need two characters or more, no backslash or line feed, and must not overlap."
            )

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one into each turn marker, so that text cannot inject a turn."""
        marker_patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.turn_start, self.turn_end)
        ]
        return regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            text = regexp_replace(
                substring_index(turn, self.turn_end, 1), _ROLE_PATTERN, ""
            )
            role = regexp_extract(turn, _ROLE_PATTERN, 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0),
            parse_turn,
        )

    def masked_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Concatenate and unescape the spans selected by the loss mask."""
        spans = transform(
            loss_mask,
            lambda span: substring(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(array_join(spans, ""))


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
    messages_per_piece: int = 1024,
) -> DataFrame:
    """Replay an event log and render its messages, as in :func:`replay_events` and :func:`render_messages`.

    The log's ids are scanned once up front to detect oversized parts.
    """
    known_events = _filter_known_events(events, turns_per_part)
    part_key = struct(*_PART_KEY)
    part_sizes = known_events.select(_MESSAGE_KEY).distinct().groupBy(_PART_KEY).count()
    oversized_parts = snapshot(
        part_sizes.where(col("count") > messages_per_piece).select(
            part_key.alias("crowded")
        )
    )

    def render_single_piece_parts(part_events: DataFrame) -> DataFrame:
        messages = _reduce_events(part_events.repartition(*_PART_KEY)).withColumn(
            "piece", lit(0).cast("long")
        )
        return _render_pieces(messages, template, trained_roles)

    if not oversized_parts.count:
        return render_single_piece_parts(known_events)
    oversized_keys = broadcast_if_small(oversized_parts.rows, oversized_parts.count)
    regular_df, oversized_df = (
        known_events.join(oversized_keys, part_key == col("crowded"), how)
        for how in ("left_anti", "left_semi")
    )
    return render_single_piece_parts(regular_df).union(
        render_messages(
            _reduce_events(oversized_df), template, trained_roles, messages_per_piece
        )
    )


def turn_to_part(turn_col: str, turns_per_part: int) -> Column:
    """Return the part number for a turn. Null turns map to the null part, which is treated as the last."""
    return call_function("div", col(turn_col).cast("long"), lit(turns_per_part))


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Return the final state of each message as ``(conv_id, part, turn, message_id, role, text)``.

    Events may arrive in any order. They are deduplicated, and those with a null or unknown kind are skipped.
    A null ``seq`` sorts first; ties are broken by the order of ``EVENT_KINDS`` and then by text.
    Null text is treated as empty. The role is the latest non-null one, or empty. Null is a valid id.
    Other columns are ignored. Long texts are not truncated, and an empty log returns no rows.
    """
    return _reduce_events(_filter_known_events(events, turns_per_part))


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    messages_per_piece: int = 1024,
) -> DataFrame:
    """Render the output of :func:`replay_events` as ``(conv_id, part, piece, formatted, loss_mask)``.

    Concatenating a conversation's rows in part and piece order gives its full text. Every piece except the last in its
    part has ``messages_per_piece`` messages. Messages with the same turn are sorted by role and text. The mask holds a
    zero-based ``(start, length)`` span, in code points, for the text of each message with a role in ``trained_roles``.
    """
    if messages_per_piece < 1:
        raise ValueError(
            f"messages_per_piece must be at least 1, not {messages_per_piece}"
        )
    numbered = with_running_aggregates(
        snapshot(messages),
        _PART_KEY,
        [*_MESSAGE_SORT_COLUMNS, "message_id"],
        place=running_sum(lit(1)),
    )
    return _render_pieces(
        numbered.withColumn("piece", turn_to_part("place", messages_per_piece)),
        template,
        trained_roles,
    )


def _filter_known_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Keep events with a kind in ``EVENT_KINDS``, adding ``part`` and the kind's rank as ``step``."""
    kind_rank = array_position(lit(list(EVENT_KINDS)), col("kind")).cast("int")
    known_events = events.where(col("kind").isin(*EVENT_KINDS)).withColumns(
        {"part": turn_to_part("turn", turns_per_part), "step": kind_rank}
    )
    return known_events.select(*_MESSAGE_KEY, "seq", "step", "role", "text")


def _reduce_events(events: DataFrame) -> DataFrame:
    """Reduce events to final messages. Shuffles by message key unless the input is already partitioned by part."""
    event = struct("seq", "step", coalesce("text", lit("")).alias("text"))
    message_window = Window.partitionBy(_MESSAGE_KEY)
    annotated_events = events.select(
        *_MESSAGE_KEY,
        event.alias("event"),
        F.max(when(col("step") != _event_kind_rank("delta"), event))
        .over(message_window)
        .alias("last_reset"),
        F.max(when(col("role").isNotNull(), struct("seq", "role")))
        .over(message_window)["role"]
        .alias("role"),
    )

    # Drop superseded events before aggregating, so a group is no larger than the final message.
    last_reset = col("last_reset")
    active_events = annotated_events.where(
        last_reset.isNull()
        | (
            (col("event") >= last_reset)
            & (last_reset["step"] != _event_kind_rank("delete"))
        )
    )
    return active_events.groupBy(
        *_MESSAGE_KEY, coalesce("role", lit("")).alias("role")
    ).agg(array_join(sort_array(collect_set("event"))["text"], "").alias("text"))


def _render_pieces(
    messages: DataFrame, template: ChatTemplate, trained_roles: Sequence[str]
) -> DataFrame:
    escaped_role = regexp_replace(template.escape(col("role")), "\n", "\\\\\n")
    header = concat(lit(template.turn_start), escaped_role, lit("\n"))
    footer = f"{template.turn_end}\n"
    escaped_messages = messages.withColumns(
        {"opening": header, "body": template.escape(col("text"))}
    )

    preceding_window = (
        Window.partitionBy(_PIECE_KEY)
        .orderBy(_MESSAGE_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(
        F.sum(length("opening") + length("body") + len(footer)).over(preceding_window)
    )
    turn = struct(
        struct(
            (offset + length("opening")).alias("start"), length("body").alias("length")
        ).alias("span"),
        col("role").isin(*trained_roles).alias("is_trained"),
        concat("opening", "body", lit(footer)).alias("written"),
    )
    pieces = escaped_messages.select(*_PIECE_KEY, turn.alias("turn")).groupBy(
        _PIECE_KEY
    )
    return pieces.agg(sort_array(collect_list("turn")).alias("turns")).select(
        *_PIECE_KEY,
        array_join(col("turns")["written"], "").alias("formatted"),
        F.filter("turns", lambda turn: turn["is_trained"])["span"].alias("loss_mask"),
    )


def _event_kind_rank(kind: str) -> int:
    return EVENT_KINDS.index(kind) + 1
