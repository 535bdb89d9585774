"""Reference conversation repair, by brute force or dynamic programming over full audit strings."""

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise, product


def detect_turn_faults(turns):
    messages = [turn[1:] for turn in turns]
    for i, (_, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif messages[i] in messages[:i]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def apply(turns, audit):
    """Apply the audit's edits and return (cost, repaired turns), or None if the result is invalid."""
    remaining = iter(zip(turns, detect_turn_faults(turns)))
    cost = 0
    repaired = []
    for op in audit:
        (_, role, text), fault = (
            ((None, None, ""), None) if op == "I" else next(remaining)
        )
        cost += {"K": 0, "R": 3, "D": 4, "I": 3}[op]
        if op != "D":
            if fault in ("blank", "duplicate"):
                return None
            cost += 3 * (fault == "truncated")
            expected_role = (
                "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
            )
            repaired.append((role if op == "K" else expected_role, text))
    role_initials = "".join(role[:1] or "-" for role, _ in repaired)
    return (cost, repaired) if re.fullmatch("(s?(ua)+)?", role_initials) else None


def find_best_audit_brute_force(turns):
    inserts = ["", "I", "II"]
    edits = [prefix + op for prefix in inserts for op in "KRD"]
    audits = map("".join, product(*[edits] * len(turns), inserts))
    return min(
        (result[0], audit) for audit in audits if (result := apply(turns, audit))
    )[1]


def find_best_audit(turns):
    faults = list(detect_turn_faults(turns))

    @cache
    def solve_suffix(i, last_role, n_inserted):
        expected_role = "a" if last_role == "u" else "u"
        candidates = [(0, "")] if i == len(turns) and last_role in ("", "a") else []
        transitions = (
            [(3, "I", i, expected_role, n_inserted + 1)] if n_inserted < 2 else []
        )
        if i < len(turns):
            transitions.append((4, "D", i + 1, last_role, 0))
            if faults[i] not in ("blank", "duplicate"):
                truncation_cost = 3 * (faults[i] == "truncated")
                role = turns[i][1][:1]
                transitions.append((truncation_cost + 3, "R", i + 1, expected_role, 0))
                if role == expected_role or (last_role, role) == ("", "s"):
                    transitions.append((truncation_cost, "K", i + 1, role, 0))
        for cost, op, *next_state in transitions:
            candidates.append(
                (cost + solve_suffix(*next_state)[0], op + solve_suffix(*next_state)[1])
            )
        return min(candidates, default=(float("inf"), ""))

    for i in reversed(range(len(turns))):
        solve_suffix(i, "", 0)
    return solve_suffix(0, "", 0)[1]


def group_turns_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        for conv_id, turns in grouped.items()
    }


def build_report_row(conv_id, turns):
    turn_numbers = {t[0] for t in turns} - {None}
    faults = list(detect_turn_faults(turns))
    audit = find_best_audit(turns)
    cost, repaired = apply(turns, audit)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ["blank", "duplicate", "truncated"]),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
