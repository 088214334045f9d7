"""Viterbi lattice of the edits that make a conversation's roles match `(system? (user assistant)+)?`.

Each turn is encoded as its role type plus a truncation flag. Costs are computed in a backward pass, so a forward
trace can pick, at each turn, the alphabetically first move that still achieves the minimum total cost. Each step
processes one turn position, vectorised across all chunks in a batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np

from wardtally.llm.arrays import lengths_to_offsets

# The state is the role of the previous turn. START and ASSISTANT are the accepting states.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
# A role's type is the 1-based position of its initial here, which is also its target state; 0 for any other role.
ROLE_INITIALS = "sua"
# Delete, insert then keep, insert then rerole, keep, rerole. An insertion can always be deferred to the next retained
# turn, and sorts later when deferred, so no other moves are needed.
MOVES = ("D", "IK", "IR", "K", "R")
# The turns to insert to complete a conversation, indexed by its final state.
CLOSING_TURNS = ((), (USER, ASSISTANT), (ASSISTANT,), ())

INFINITE_COST = 1 << 60


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"Every edit must cost something: {self}")

    @property
    def at_the_end(self) -> list[int]:
        """The terminal cost of each state, used to initialise the backward pass."""
        return [self.insert * len(states) for states in CLOSING_TURNS]

    @cached_property
    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition costs and target states, indexed by turn code, state and move."""
        costs, targets = np.zeros(
            (2, 2 * len(STATES), len(STATES), len(MOVES)), np.int64
        )
        for role, is_truncated, state in product(STATES, (0, 1), STATES):
            transitions = [(self.delete, state)]
            for cost, source in ((self.insert, _next_state(state)), (0, state)):
                cost += self.truncated * is_truncated
                is_valid = role == _next_state(source) or (source, role) == (
                    START,
                    SYSTEM,
                )
                transitions += [
                    (cost if is_valid else INFINITE_COST, role),
                    (cost + self.rerole, _next_state(source)),
                ]
            (
                costs[2 * role + is_truncated, state],
                targets[2 * role + is_truncated, state],
            ) = zip(*transitions)
        return costs, targets


class Lattice:
    """A lattice over chunks of `codes` with the given `lengths`, solved backwards from their `terminal_costs`."""

    def __init__(
        self,
        costs: EditCosts,
        codes: np.ndarray,
        lengths: np.ndarray,
        terminal_costs: np.ndarray,
    ):
        move_costs, self._targets = costs._moves
        self._codes = codes
        self._lengths = lengths
        self._starts = lengths_to_offsets(lengths)[:-1]
        self._best = np.zeros((len(codes), len(STATES)), np.int8)
        self.heads = np.array(
            np.broadcast_to(terminal_costs, (len(lengths), len(STATES))), np.int64
        )
        for chunks, turns in self._columns(reversed(range(lengths.max()))):
            code = codes[turns]
            totals = (
                move_costs[code]
                + self.heads[chunks[:, None, None], self._targets[code]]
            )
            self._best[turns], self.heads[chunks] = totals.argmin(axis=2), totals.min(
                axis=2
            ).clip(max=INFINITE_COST)

    def trace(
        self, initial_states: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Trace the optimal paths and return each turn's move and resulting state, and each chunk's final state."""
        states = np.array(np.broadcast_to(initial_states, len(self._lengths)), np.int64)
        moves, next_states = np.zeros((2, len(self._codes)), np.int32)
        for chunks, turns in self._columns(range(self._lengths.max())):
            moves[turns] = self._best[turns, states[chunks]]
            next_states[turns] = states[chunks] = self._targets[
                self._codes[turns], states[chunks], moves[turns]
            ]
        return moves, next_states, states

    def _columns(
        self, positions: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for position in positions:
            chunks = np.flatnonzero(self._lengths > position)
            yield chunks, self._starts[chunks] + position


def _next_state(state: int) -> int:
    return ASSISTANT if state == USER else USER
