"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

The pattern is a four-state automaton, and a Viterbi search tracks the best edit script ending in each state. This
*frontier* is only a few small integers after each row, so conversations of any length can be streamed. Each row's
edits are stored as *backpointers*, one byte per state, from which the best path is reconstructed at the end.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# A row's symbol is the 1-based index of its role's initial in INITIALS (0 for any other role), plus its bit flags.
INITIALS, TRUNCATED, UNUSABLE = "sua", 4, 8
# A row's edit script packs three 2-bit fields: the number of turns inserted before it, its edit, and the number after.
EDITS, SCRIPT_BITS = "DKR", 6

# The next state after inserting a turn or reassigning a row's role. Each state allows only one role for these edits.
_FILL_TRANSITIONS = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_KEEP_TRANSITIONS = {(START, "s"): AFTER_SYSTEM} | {
    (state, "ua"[state == AFTER_USER]): _FILL_TRANSITIONS[state] for state in STATES
}
_INSERTS_TO_END = (0, 2, 1, 0)

# A (state, cost relative to the best) pair for each unpruned state, sorted lexicographically by edit script.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for a ``truncated`` row that is not deleted. Keeping a row costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated row at least 0."
            )


class FrontierSearch:
    """Advances frontiers row by row. There are few distinct transitions, so they are memoized."""

    def __init__(self, costs: EditCosts):
        self._costs, self._steps = costs, {}

    def advance(self, frontier: Frontier, symbols: list[int]) -> tuple[Frontier, array]:
        """Consume row symbols and return the updated frontier and the rows' backpointers."""
        backpointers, cache = array("I"), self._steps
        for symbol in symbols:
            if (frontier, symbol) not in cache:
                cache[frontier, symbol] = self._step(frontier, symbol)
            frontier, packed = cache[frontier, symbol]
            backpointers.append(packed)
        return frontier, backpointers

    def finish(self, frontier: Frontier, backpointers: array) -> tuple[list[int], int]:
        """Run ``trace_back`` on a conversation's last rows from the best final state, adding any trailing inserts."""
        state, _ = min(
            frontier,
            key=lambda entry: entry[1] + self._costs.insert * _INSERTS_TO_END[entry[0]],
        )
        scripts, first_state = trace_back(backpointers, state)
        scripts[-1] |= _INSERTS_TO_END[state] << 4
        return scripts, first_state

    def _edits(self, state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
        """Yield (edit, cost, next state) for each edit allowed for a row in ``state``."""
        yield "D", self._costs.delete, state
        if not symbol & UNUSABLE:
            penalty = self._costs.truncated * bool(symbol & TRUNCATED)
            role_initial = f" {INITIALS}"[symbol % TRUNCATED]
            yield "R", self._costs.rerole + penalty, _FILL_TRANSITIONS[state]
            if (state, role_initial) in _KEEP_TRANSITIONS:
                yield "K", penalty, _KEEP_TRANSITIONS[state, role_initial]

    def _step(self, frontier: Frontier, symbol: int) -> tuple[Frontier, int]:
        # No script in a frontier is a prefix of another, so the previous rank and appended edits give the new order.
        best = {}
        for rank, (origin, base_cost) in enumerate(frontier):
            for n_inserts, state in enumerate(
                (
                    origin,
                    _FILL_TRANSITIONS[origin],
                    _FILL_TRANSITIONS[_FILL_TRANSITIONS[origin]],
                )
            ):
                for edit, cost, next_state in self._edits(state, symbol):
                    backpointer = (
                        origin << SCRIPT_BITS | EDITS.index(edit) << 2 | n_inserts
                    )
                    path = (
                        base_cost + n_inserts * self._costs.insert + cost,
                        rank,
                        "I" * n_inserts + edit,
                        backpointer,
                    )
                    best[next_state] = min(best.get(next_state, path), path)
        min_cost = min(best.values())[0]
        # The best state can match any other state's continuation with two inserts and one delete, so prune beyond that.
        limit = min_cost + 2 * self._costs.insert + self._costs.delete
        active = sorted(
            (path[1:3], state, path[0] - min_cost)
            for state, path in best.items()
            if path[0] <= limit
        )
        return tuple(entry[1:] for entry in active), sum(
            path[3] << 8 * state for state, path in best.items()
        )


def trace_back(backpointers: array, state: int) -> tuple[list[int], int]:
    """Return the per-row edit scripts on the best path ending in ``state``, and the state before the first row.

    Each script stores its starting state in the bits above ``SCRIPT_BITS``.
    """
    scripts = []
    for packed in reversed(backpointers):
        scripts.append(packed >> 8 * state & 0xFF)
        state = scripts[-1] >> SCRIPT_BITS
    return scripts[::-1], state
