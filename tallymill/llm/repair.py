"""Repair conversation structure: an optional system message, followed by alternating user and assistant messages.

Edits are planned on rows without the text column, and the texts are shuffled only once, to join them to the plan. No
task holds a whole conversation in memory. Messages are numbered using range partitions and parsed in blocks (see
``repair_grammar``). If a conversation has several blocks, their cells are parsed recursively in blocks until one root
cell remains. That cell selects the nonterminal of each child block, and these choices are propagated back down. The
result is the same as parsing the whole conversation at once.
"""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_sort,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    map_contains_key,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    rtrim,
    sha2,
    struct,
    unhex,
    upper,
    when,
    zip_with,
)

from tallymill.checkpoints import Snapshot, snapshot, compute_snapshot
from tallymill.functions.aggregates import total
from tallymill.llm import repair_grammar as grammar
from tallymill.llm.repair_grammar import Cell, RepairCosts, RepairGrammar, parse_cells
from tallymill.llm.texts import WHITESPACE, map_groups, to_utf8_bytes
from tallymill.operators.running import (
    running_last,
    running_sum,
    with_running_aggregates,
)
from tallymill.operators.skew import salted_lookup

FAULT_TYPES = ("blank", "duplicate", "truncated")
SENTENCE_TERMINATORS = [".", "!", "?"]
# Pairs of role initials allowed in consecutive messages.
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]

_CELL_SCHEMA = "map<string, struct<cost: bigint, audit: string>>"
_ARROW_CELL_TYPE = pa.map_(
    pa.string(), pa.struct({"cost": pa.int64(), "audit": pa.string()})
)
_SORT_PREFIX_CHARS = 64
# Each message has one edit of its own, preceded by at most two insertions.
_STEPS_PER_MESSAGE = 3


def plan_repairs(
    messages: DataFrame, costs: RepairCosts = RepairCosts(), block_size: int = 12
) -> DataFrame:
    """Return the minimum-cost edits for the conversations in ``(conv_id, turn, role, text)``, one row per edit.

    ``(conv_id, step, edit, cost)`` list the edits in order: K keeps a message, R changes its role, D deletes it and I
    inserts an empty one. Cost ties go to the lexicographically smallest edit sequence. Only the first letter of a role
    is considered. ``(new_turn, new_role, new_text)`` hold the resulting message, numbered from 0, and are null for a
    deletion.

    ``(turn, role, fault, is_illegal, missing_turns)`` describe the input message and are null for an insertion.
    ``fault`` is the first that applies: ``blank`` (whitespace only), ``duplicate`` (same role and text as an earlier
    message) or ``truncated`` (no trailing sentence terminator). The first two are always deleted. The last two columns
    compare the message with the previous one: whether the role transition is invalid, and how many turn numbers are
    missing between them.

    Messages are ordered by turn (nulls first), role, the first 64 characters of the text, and digest. A null role or
    text is treated as empty, a repeated row is a duplicate, and all null ids form one conversation. Texts and
    conversations may be of any length. Other columns are ignored, and empty input returns no rows. ``block_size`` is
    the number of messages parsed at once and does not affect the result. The input is scanned more than once.
    """
    if block_size < 2:
        raise ValueError(f"block_size must be at least 2, not {block_size}")
    normalized = _normalize_messages(messages)
    edits = compute_snapshot(
        lambda: _compute_edits(
            _assign_positions(normalized), RepairGrammar(costs), block_size
        )
    )

    in_output = col("edit") != grammar.DELETE
    is_kept = col("edit") == grammar.KEEP
    is_speaker = in_output & ~(is_kept & col("role").startswith("s"))
    counts = {
        "n_before": running_sum(in_output.cast("long")),
        "n_speakers": running_sum(is_speaker.cast("long")),
    }
    with_counts = with_running_aggregates(edits, ["conversation"], ["step"], **counts)
    speaker_role = when(col("n_speakers") % 2 == 0, "user").otherwise("assistant")

    # Duplicates are deleted, so each text is joined at most once. Rows needing no text are keyed by step to avoid skew.
    join_key = coalesce(
        when(in_output, col("digest")), col("step").cast("string").cast("binary")
    )
    texts = normalized.groupBy("conversation", "digest").agg(
        any_value("text").alias("text")
    )
    return (
        with_counts.withColumn("digest", join_key)
        .join(texts, ["conversation", "digest"], "left")
        .select(
            "conversation.conv_id",
            *[
                "step",
                "edit",
                _edit_cost(costs).alias("cost"),
                "turn",
                "role",
                "fault",
                "is_illegal",
                "missing_turns",
            ],
            when(in_output, col("n_before")).alias("new_turn"),
            when(is_kept, col("role")).when(in_output, speaker_role).alias("new_role"),
            when(in_output, coalesce("text", lit(""))).alias("new_text"),
        )
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from :func:`plan_repairs` and return the repaired ``(conv_id, turn, role, text)`` rows."""
    output_columns = [
        col(f"new_{name}").alias(name) for name in ("turn", "role", "text")
    ]
    return edits.where(col("new_turn").isNotNull()).select("conv_id", *output_columns)


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize fault counts and repair cost as ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost)``.

    ``gaps`` counts the missing turn numbers and is null if the count overflows 64 bits.
    """
    return edits.groupBy("conv_id").agg(
        total("missing_turns").try_cast("long").alias("gaps"),
        *[count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES],
        count_if("is_illegal").alias("illegal"),
        total("cost").alias("cost"),
    )


def build_repair_audit(edits: DataFrame) -> DataFrame:
    """Return ``(conv_id, audit, repaired_sha256)``: the edit codes and a digest of the repaired ``role:text`` lines.

    Partial SHA-256 digests cannot be merged, so each conversation is streamed through one task, a message at a time.
    """

    def audit_conversation(key: tuple, steps: Iterator[tuple]) -> Iterator[tuple]:
        audit = bytearray()
        digest = hashlib.sha256()
        separator = b""
        for _, edit, line in steps:
            audit += edit.encode()
            if line:
                digest.update(separator + line)
                separator = b"\n"
        yield *key, audit.decode(), digest.hexdigest()

    lines = edits.select(
        "conv_id",
        "step",
        "edit",
        to_utf8_bytes(concat("new_role", lit(":"), "new_text")).alias("line"),
    )
    schema = (
        f"conv_id {dict(edits.dtypes)['conv_id']}, audit string, repaired_sha256 string"
    )
    return map_groups(lines, ["conv_id"], audit_conversation, schema, order_by=["step"])


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Return ``(conversation, turn, role, text, digest)``. The id is wrapped in a struct to make joins null-safe."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256))
    columns = {
        "conversation": struct("conv_id"),
        "turn": col("turn"),
        "role": role,
        "text": text,
        "digest": digest,
    }
    return messages.select(*[value.alias(name) for name, value in columns.items()])


def _with_faults(messages: DataFrame) -> Snapshot:
    """Flag each message's fault, drop its text, and append one ``is_end`` sentinel row per conversation."""
    trimmed = rtrim("text", lit(WHITESPACE.decode()))
    text_features = {
        "opening": F.left("text", lit(_SORT_PREFIX_CHARS)),
        "closing": F.right(trimmed, lit(1)),
    }
    metadata = snapshot(
        messages.withColumns(
            {**text_features, "id": monotonically_increasing_id()}
        ).drop("text")
    )

    dedup_keys = ["conversation", "digest"]
    sort_key = struct("turn", "id")
    duplicates = (
        metadata.rows.groupBy(dedup_keys)
        .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    fault = (
        when(col("closing") == "", "blank")
        .when(sort_key > col("first"), "duplicate")
        .when(~col("closing").isin(SENTENCE_TERMINATORS), "truncated")
    )
    flagged = (
        salted_lookup(metadata, duplicates, dedup_keys, "left")
        .withColumn("fault", fault)
        .drop("closing", "first", "n")
    )
    sentinels = (
        metadata.rows.select("conversation").distinct().withColumn("is_end", lit(True))
    )
    return metadata.replace_with(
        flagged.unionByName(sentinels, allowMissingColumns=True)
    )


def _assign_positions(messages: DataFrame) -> DataFrame:
    """Return ``(conversation, position, leaf, message)``. ``leaf`` is the terminal for a message or end sentinel."""
    numbered = with_running_aggregates(
        _with_faults(messages),
        ["conversation"],
        ["is_end", "turn", "role", "opening", "digest", "id"],
        position=running_sum(lit(1)),
        previous=running_last(struct("turn", "role")),
    )
    initial = F.left("role", lit(1))
    fault = col("fault")
    role = when(initial.isin("s", "u", "a"), initial).otherwise(grammar.OTHER_ROLE)
    terminal = (
        when(col("is_end"), grammar.END)
        .when(fault.isNull(), role)
        .when(fault == "truncated", upper(role))
    )
    is_illegal = coalesce(
        ~concat(F.left("previous.role", lit(1)), initial).isin(VALID_ROLE_TRANSITIONS),
        lit(False),
    )
    n_missing = greatest(
        col("turn").cast("decimal(20,0)") - col("previous.turn") - 1, lit(0)
    )
    message = struct(
        "turn",
        "role",
        "digest",
        fault,
        is_illegal.alias("is_illegal"),
        n_missing.alias("missing_turns"),
    )
    leaf = terminal.otherwise(grammar.MUST_GO)
    return numbered.select(
        "conversation", "position", leaf.alias("leaf"), message.alias("message")
    )


def _compute_edits(
    numbered: DataFrame, parser: RepairGrammar, block_size: int
) -> DataFrame:
    """Return ``(conversation, step, edit)`` plus the fields of the message that each edit applies to."""
    derivations = _with_derivations(
        numbered, parser.parse, block_size, f"({grammar.INSERT}*.)"
    )
    edit_codes = regexp_extract_all("derivation", lit(f"[^{grammar.END}]"), 0)
    steps = derivations.select(
        "conversation",
        "position",
        "message",
        posexplode(edit_codes).alias("place", "edit"),
    )
    step = col("position") * _STEPS_PER_MESSAGE + col("place")
    message = when(col("edit") != grammar.INSERT, col("message"))
    return steps.withColumn("message", message).select(
        "conversation", step.alias("step"), "edit", "message.*"
    )


def _with_derivations(
    leaves: DataFrame, parse: Callable[..., Cell], block_size: int, segment_pattern: str
) -> DataFrame:
    """Add ``derivation`` to each ``(conversation, position, leaf)``: its segment of the conversation's optimal audit.

    ``parse`` returns the cell for a block of leaves, and ``segment_pattern`` splits an audit into one segment per leaf.
    """

    def parse_blocks(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(parse(_decode_block(block)).items()) for block in batch.to_pylist()],
            _ARROW_CELL_TYPE,
        )

    members = collect_list(
        struct(*[name for name in leaves.columns if name != "conversation"])
    )
    sorted_members = array_sort(
        members, lambda left, right: (left["position"] - right["position"]).cast("int")
    )
    block_id = call_function("div", col("position"), lit(block_size)).alias("block")
    blocks = (
        leaves.groupBy("conversation", block_id)
        .agg(sorted_members)
        .toDF("conversation", "position", "members")
    )
    parsed = blocks.withColumn(
        "leaf",
        arrow_udf(parse_blocks, _CELL_SCHEMA).asNondeterministic()("members.leaf"),
    )

    is_complete = (col("position") == 0) & map_contains_key("leaf", grammar.ROOT_SYMBOL)
    checkpoint = snapshot(parsed, n_partial=count_if(~is_complete))
    resolved = checkpoint.rows.where(is_complete).withColumn(
        "derivation", lit(grammar.ROOT_SYMBOL)
    )
    if checkpoint.metrics["n_partial"]:
        partial = checkpoint.rows.where(~is_complete)
        join_keys = ["conversation", "position"]
        derivations = _with_derivations(
            partial.drop("members"), parse_cells, block_size, ".(..)"
        )
        resolved = resolved.unionByName(
            partial.join(derivations.select(*join_keys, "derivation"), join_keys)
        )

    segments = regexp_extract_all(
        col("leaf")[col("derivation")]["audit"], lit(segment_pattern)
    )
    annotated_members = zip_with(
        "members",
        segments,
        lambda member, segment: member.withField("derivation", segment),
    )
    return resolved.select("conversation", inline(annotated_members))


def _decode_block(block: list) -> str | list[Cell]:
    """Convert a block read from Arrow to the parser's input format: a string of terminals or a list of cells."""
    if isinstance(block[0], str):
        return "".join(block)
    return [
        {symbol: (entry["cost"], entry["audit"]) for symbol, entry in cell}
        for cell in block
    ]


def _edit_cost(costs: RepairCosts) -> Column:
    edit = col("edit")
    truncation_penalty = when(col("fault") == "truncated", costs.truncated).otherwise(0)
    return (
        when(edit == grammar.DELETE, costs.delete)
        .when(edit == grammar.INSERT, costs.insert)
        .when(edit == grammar.REROLE, costs.rerole + truncation_penalty)
        .otherwise(truncation_penalty)
        .cast("long")
    )
