"""Find the minimum-cost edits that make a conversation well formed, using weighted CYK parsing.

Well-formed role initials match ``(s?(ua)+)?``. The automaton for this pattern has the states defined below, and the
nonterminal ``pq`` derives any span of messages that can be edited to lead from state ``p`` to state ``q``. The grammar
is in Chomsky normal form: ``pr -> pq qr``, and ``pq ->`` one message that is kept, assigned a new role or deleted.
Insertions consume no message, so their closure under the binary rules is computed once and merged into the cell of the
message they precede.

A *cell* maps each nonterminal to its minimum ``(cost, audit)``, where the audit is a string of one-letter edit codes.
Audits with the same start state and span end with the same message, so none is a prefix of another, and the minimum
audit of a span is the concatenation of the minimum audits of its subspans.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = "01234"
ROOT_SYMBOL = START + FINISHED

# Each message maps to one terminal: its role's initial, uppercased if the message is truncated.
OTHER_ROLE, MUST_GO, END = "o", "x", "$"
KEEP, REROLE, DELETE, INSERT = "KRDI"

# Nonterminals that derive each role initial, or the end of the conversation, without an edit.
_ROLE_TRANSITIONS = {
    "s": [START + AFTER_SYSTEM],
    "u": [START + AFTER_USER, AFTER_SYSTEM + AFTER_USER, AFTER_ASSISTANT + AFTER_USER],
    "a": [AFTER_USER + AFTER_ASSISTANT],
    OTHER_ROLE: [],
    END: [START + FINISHED, AFTER_ASSISTANT + FINISHED],
}
_SPEAKER_TRANSITIONS = _ROLE_TRANSITIONS["u"] + _ROLE_TRANSITIONS["a"]
_SELF_TRANSITIONS = [
    2 * state for state in (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
]
_MAX_CACHED_SPANS = 20_000

Cell = dict[str, tuple[int, str]]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit type. Keeping a message is free, and ``truncated`` is added per retained truncated message."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                f"No cost may be negative, and an insertion must cost something: {self}"
            )


class RepairGrammar:
    """Parser for spans of terminals, and for spans of cells that summarize longer segments of a conversation."""

    def __init__(self, costs: RepairCosts):
        insertions = {symbol: (0, "") for symbol in _SELF_TRANSITIONS} | {
            symbol: (costs.insert, INSERT) for symbol in _SPEAKER_TRANSITIONS
        }
        while (closure := _combine_splits([(insertions, insertions)])) != insertions:
            insertions = closure
        roles = ["s", "u", "a", OTHER_ROLE]
        terminals = [*roles, *map(str.upper, roles), MUST_GO, END]
        self._leaves = {
            terminal: _combine_splits([(insertions, _terminal_cell(terminal, costs))])
            for terminal in terminals
        }
        # A cell depends only on its terminals and conversations tend to be similar, so they share one cached chart.
        self._chart: dict[str, Cell] = {}

    def parse(self, terminals: str) -> Cell:
        """Parse one or more terminals and return their cell."""
        if len(self._chart) > _MAX_CACHED_SPANS:
            self._chart.clear()
        return self._chart.get(terminals) or _fill_chart(
            self._chart, terminals, [self._leaves[symbol] for symbol in terminals]
        )


def parse_cells(cells: Sequence[Cell]) -> Cell:
    """Combine the cells of adjacent segments into one cell whose audits stay short regardless of segment length.

    An audit has three characters per segment: the rank of the segment's audit among those with the same start state,
    which preserves their sort order, followed by the nonterminal that derives it.
    """

    def compress_audits(cell: Cell) -> Cell:
        def rank_audit(symbol: str) -> int:
            return sum(
                other[0] == symbol[0] and audit < cell[symbol][1]
                for other, (_, audit) in cell.items()
            )

        return {
            symbol: (cost, f"{rank_audit(symbol)}{symbol}")
            for symbol, (cost, _) in cell.items()
        }

    return _fill_chart({}, range(len(cells)), list(map(compress_audits, cells)))


def _terminal_cell(terminal: str, costs: RepairCosts) -> Cell:
    if terminal == END:
        return {symbol: (0, END) for symbol in _ROLE_TRANSITIONS[END]}
    cell = {symbol: (costs.delete, DELETE) for symbol in _SELF_TRANSITIONS}
    if terminal != MUST_GO:
        truncation_penalty = costs.truncated * terminal.isupper()
        rerole_entries = [
            (symbol, (costs.rerole + truncation_penalty, REROLE))
            for symbol in _SPEAKER_TRANSITIONS
        ]
        cell.update(
            rerole_entries
            + [
                (symbol, (truncation_penalty, KEEP))
                for symbol in _ROLE_TRANSITIONS[terminal.lower()]
            ]
        )
    return cell


def _fill_chart(chart: dict, keys: Sequence, leaves: Sequence[Cell]) -> Cell:
    """Fill the CYK chart, shortest spans first, and return the full span's cell. Slices of ``keys`` identify spans."""
    for length in range(1, len(leaves) + 1):
        for start in range(len(leaves) - length + 1):
            if (span := keys[start : start + length]) not in chart:
                splits = [
                    (chart[span[:split_index]], chart[span[split_index:]])
                    for split_index in range(1, length)
                ]
                chart[span] = _combine_splits(splits) if splits else leaves[start]
    return chart[keys]


def _combine_splits(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    """Apply every rule ``pr -> pq qr`` to every split of a span."""
    cell: Cell = {}
    for left, right in splits:
        for (left_start, left_end), (left_cost, left_audit) in left.items():
            for (right_start, right_end), (right_cost, right_audit) in right.items():
                if left_end == right_start:
                    candidate = left_cost + right_cost, left_audit + right_audit
                    cell[left_start + right_end] = min(
                        candidate, cell.get(left_start + right_end, candidate)
                    )
    return cell
