"""Detects faulty turns and plans edits that restore role alternation in a conversation chunk."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

from sheetdock.llm.audits import Transition, find_cheapest_paths

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
KEEP, REROLE, DELETE, INSERT = "KRDI"
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")

# State machine for well-formed conversations, whose role initials match (s?(ua)+)?.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
NON_TERMINAL_STATES = range(END)
_STATE_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_MISSING_TURNS_BY_STATE = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

ConversationShape = tuple[tuple[str, str | None], ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for keeping a truncated turn. All must be positive."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    in_earlier_piece: bool


def get_conversation_shape(turns: Sequence[Turn]) -> ConversationShape:
    """Return each turn's role initial and first fault, which fully determine the edits."""
    seen, shape = set(), []
    for _, role, text, in_earlier_chunk in turns:
        if not (stripped := text.rstrip(_WHITE_SPACE)):
            fault = BLANK
        elif in_earlier_chunk or (role, text) in seen:
            fault = DUPLICATE
        else:
            fault = None if stripped.endswith(_SENTENCE_ENDS) else TRUNCATED
        seen.add((role, text))
        shape.append((role[:1], fault))
    return tuple(shape)


def _expected_transition(state: int) -> tuple[str, int]:
    """Return the role required for an inserted or reassigned turn, and the next state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


class EditPlanner:
    """Finds minimum-cost edits, cached by shape since most conversations share a few shapes."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.closing = [
            Transition(state, END, n * costs.insert, n * INSERT)
            for state, n in _MISSING_TURNS_BY_STATE.items()
        ]
        self._moves = cache(lambda *turn: list(self._moves_of(*turn)))
        self.paths = lru_cache(maxsize=1024)(self._paths)

    def _moves_of(self, role_initial: str, fault: str | None) -> Iterator[Transition]:
        """Yield the possible edits for a turn, each optionally preceded by one insertion.

        Two consecutive insertions before a turn never lower the cost.
        """
        costs = self.costs
        penalty = costs.truncated if fault == TRUNCATED else 0
        for source in NON_TERMINAL_STATES:
            for state, base_cost, prefix in (source, 0, ""), (
                _expected_transition(source)[1],
                costs.insert,
                INSERT,
            ):
                yield Transition(
                    source, state, base_cost + costs.delete, prefix + DELETE
                )
                if fault not in (BLANK, DUPLICATE):
                    rerole_cost = base_cost + penalty + costs.rerole
                    yield Transition(
                        source,
                        _expected_transition(state)[1],
                        rerole_cost,
                        prefix + REROLE,
                    )
                    if (state, role_initial) in _STATE_TRANSITIONS:
                        yield Transition(
                            source,
                            _STATE_TRANSITIONS[state, role_initial],
                            base_cost + penalty,
                            prefix + KEEP,
                        )

    def _paths(
        self, shape: ConversationShape, start_state: int, is_last: bool
    ) -> dict[int, Transition]:
        layers = [self._moves(*turn) for turn in shape]
        return find_cheapest_paths(start_state, layers + [self.closing] * is_last)


def apply_edits(turns: Sequence[Turn], edits: Transition) -> Iterator[tuple[str, str]]:
    """Apply ``edits`` and yield the role and text of each resulting turn."""
    state, remaining_turns = edits.source, iter(turns)
    for op in edits.letters:
        turn = Turn(None, "", "", False) if op == INSERT else next(remaining_turns)
        if op == KEEP:
            state = _STATE_TRANSITIONS[state, turn.role[:1]]
            yield turn.role, turn.text
        elif op != DELETE:
            role, state = _expected_transition(state)
            yield role, turn.text
