"""Test conversation repair against reference implementations. All chat turns are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from sheetdock.llm import audits, jobs
from sheetdock.llm.audits import AuditTrail
from sheetdock.llm.conversations import repair_conversations
from sheetdock.llm.turn_edits import (
    END,
    START,
    EditCosts,
    EditPlanner,
    Turn,
    get_conversation_shape,
)
from tests.llm import plain_repair as plain
from tests.llm.corpus import collect_row_counts, get_sample_dir, read_sample_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "User", "admin", "", None]
TURN_ENDINGS = ["."] * 5 + ["? \n", "!", "", " ", ".\x1c"]


def create_turns_df(spark, rows):
    conflicting_columns = (
        "piece",
        "turns",
        "total",
        "n_bytes",
        "conversation",
        "entry",
        "audit",
        "a.b",
    )
    return spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: F.lit(1) for name in conflicting_columns}
    )


def generate_random_turns(rng, n_turns):
    for turn_no in range(n_turns):
        text = f"é{rng.randrange(2 * n_turns)}{rng.choice(TURN_ENDINGS)}"
        text = rng.choice([text] * 12 + [None, "", " \t"])
        yield rng.choice([turn_no] * 8 + [turn_no + 1, None, -3]), rng.choice(
            ROLES
        ), text


def compute_audit(turns):
    shape = get_conversation_shape([Turn(*turn, False) for turn in turns])
    return EditPlanner(EditCosts()).paths(shape, START, True)[END].letters


@pytest.mark.parametrize("modulus", [audits.MODULUS, 3, 1])
def test_audits_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audits, "MODULUS", modulus)
    rng, nodes = random.Random(1), [AuditTrail()]
    for _ in range(150):
        nodes.append(rng.choice(nodes[-6:]).then(rng.choice(["D", "K", "KK", "DKD"])))
    node_string_pairs = [(node, str(node)) for node in nodes]
    assert all(
        (a < b) == (x < y) for (a, x), (b, y) in product(node_string_pairs, repeat=2)
    )


def test_audit_matches_brute_force_optimum():
    rng = random.Random(2)
    for n_turns in [1, 2, 3] * 25:
        [turns] = plain.group_turns_by_conversation(
            (0, *turn) for turn in generate_random_turns(rng, n_turns)
        ).values()
        assert (
            compute_audit(turns)
            == plain.find_best_audit(turns)
            == plain.find_best_audit_brute_force(turns)
        )


@pytest.mark.parametrize("piece_bytes", [1 << 20, 1500, 1])
def test_repair_is_independent_of_chunk_size(spark, piece_bytes):
    rng = random.Random(3)
    turn_counts = {
        **{conv_id: 1 + conv_id % 12 for conv_id in range(150)},
        None: 9,
        -1: 500,
    }
    rows = [
        (conv_id, *turn)
        for conv_id, n in turn_counts.items()
        for turn in generate_random_turns(rng, n)
    ]
    rows += [*rows[:20], (900, None, None, None), (901, 0, "user", "long " * 300_000)]
    repairs = repair_conversations(
        create_turns_df(spark, rows), piece_bytes=piece_bytes
    )
    conversations = plain.group_turns_by_conversation(rows)
    assert collect_row_counts(repairs.report()) == Counter(
        plain.build_report_row(*c) for c in conversations.items()
    )

    repaired = {conv_id: [] for conv_id in conversations}
    for turn in repairs.turns().orderBy("place").collect():
        repaired[turn.conv_id].append((turn.role, turn.text))
    for conv_id, turns in conversations.items():
        assert repaired[conv_id] == plain.apply(turns, plain.find_best_audit(turns))[1]
    [max_turns_per_chunk] = repairs.pieces.agg(
        F.max(F.regexp_count("audit", F.lit("[KRD]")))
    ).first()
    assert max_turns_per_chunk <= piece_bytes // 256 + 1


def test_edit_costs_determine_selected_edits(spark):
    turns_df = create_turns_df(
        spark, [(1, 0, "user", "Hi."), (1, 1, "user", "Anyone?")]
    )

    def get_audit(costs):
        return repair_conversations(turns_df, costs).report().first().audit

    assert get_audit(EditCosts()) == "KR"
    assert get_audit(EditCosts(insert=1)) == "KIKI"
    assert get_audit(EditCosts(delete=1)) == "DD"


def test_conversations_without_turns(spark):
    repairs = repair_conversations(create_turns_df(spark, []))
    assert repairs.report().isEmpty() and repairs.turns().isEmpty()
    expected_conversations_df = create_turns_df(spark, [(7, 0, "user", "Hi.")] * 2)
    assert collect_row_counts(repairs.report(expected_conversations_df)) == {
        (7, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest()): 1
    }


def test_job_matches_reference_on_sample_data(spark):
    conversations = plain.group_turns_by_conversation(read_sample_rows("conversations"))
    expected = Counter(
        plain.build_report_row(*conversation) for conversation in conversations.items()
    )
    assert (
        collect_row_counts(jobs.conversation_repair(spark, get_sample_dir()))
        == expected
    )
