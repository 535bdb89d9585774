"""Minimum-cost paths through a layered graph, with ties broken lexicographically by audit trail.

An audit trail is the string of letters along a path. Copying it at every step would take quadratic
time, so it is a persistent linked list: a node holds one letter and a link to its parent, and paths
share common prefixes. Each node stores its ancestors at distances 1, 2, 4, ... (binary lifting) and
a rolling hash, so two trails are compared by a binary search for their longest common prefix.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

# The rolling hash is a polynomial modulo a Mersenne prime.
HASH_BASE = 1_000_003
MODULUS = (1 << 61) - 1


class AuditTrail:
    """A persistent string that can be appended to without copying. ``AuditTrail()`` is empty."""

    __slots__ = ("ancestors", "hash", "length", "letter")

    def __init__(self, before: AuditTrail | None = None, letter: str = ""):
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * HASH_BASE + ord(letter)) % MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def then(self, letters: str) -> AuditTrail:
        node = self
        for letter in letters:
            node = AuditTrail(node, letter)
        return node

    def prefix(self, length: int) -> AuditTrail:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: AuditTrail) -> bool:
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                if left.ancestors[level].hash != right.ancestors[level].hash:
                    left = left.ancestors[level]
                    right = right.ancestors[level]
        # The hashes indicate that all earlier letters match. Verify this back to the nearest
        # common ancestor, which is the parent unless there was a hash collision.
        is_less = self.length < other.length
        while left is not right and left.length:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def __str__(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(letters))


class Transition(NamedTuple):
    source: int
    target: int
    cost: int
    letters: str


def find_cheapest_paths(
    start: int, layers: Iterable[Iterable[Transition]]
) -> dict[int, Transition]:
    """Return the cheapest path to each reachable end state, collapsed into a single transition.

    A path takes one transition per layer. In every layer but the last, the ``letters`` of the
    transitions leaving a given state must be prefix-free.
    """
    best = {start: (0, AuditTrail())}
    for transitions in layers:
        next_best: dict[int, tuple[int, AuditTrail]] = {}
        for source, target, cost, letters in transitions:
            if source in best:
                path_cost, audit = best[source]
                existing = next_best.get(target)
                if existing is None or path_cost + cost <= existing[0]:
                    candidate = path_cost + cost, audit.then(letters)
                    next_best[target] = (
                        candidate if existing is None else min(existing, candidate)
                    )
        best = next_best
    return {
        end: Transition(start, end, cost, str(audit))
        for end, (cost, audit) in best.items()
    }
