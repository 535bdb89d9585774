"""Repair conversation structure with minimum-cost edits, and record the edits in an audit trail.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs; roles are identified by their first letter. A turn's fault is the first that applies of:
*blank*, *duplicate* (the same role and text appeared earlier) and *truncated* (it doesn't end in
``.!?``). Each turn is kept (K), relabelled with another role (R) or deleted (D), and empty turns
may be inserted (I). Blank and duplicate turns are always deleted. The *audit* is the string of
these edit codes, with cost ties broken lexicographically; :mod:`sheetdock.llm.audits` computes it.

No conversation has to fit in a single task. A long one is split into pieces, each piece is
summarised by its transition costs between grammar states, and the same shortest-path search over
those summaries selects the states at the piece boundaries. The result doesn't depend on the splits.

The input has ``conv_id``, ``turn``, ``role`` and ``text`` columns. A null role or text is treated
as empty, and null ids form one conversation. Turns are ordered by number, nulls first, and then by
role and text; a repeated row is a duplicate. Texts are never truncated, other columns are ignored,
and empty input gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.arrays import lengths_to_offsets
from sheetdock.llm.audits import Transition, find_cheapest_paths
from sheetdock.llm.columns import text_or_empty
from sheetdock.llm.steps import Steps, store_result
from sheetdock.llm.turn_edits import (
    END,
    FAULTS,
    VALID_ROLE_PAIRS,
    NON_TERMINAL_STATES,
    START,
    EditCosts,
    EditPlanner,
    Turn,
    apply_edits,
    get_conversation_shape,
)
from sheetdock.operators.joins import join_summary

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
# Fixed overhead added to each turn's text size when sizing pieces.
_TURN_OVERHEAD_BYTES = 256
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_MESSAGES_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_PIECE_CONTEXT_SCHEMA = (
    "piece bigint, entry bigint, exit bigint, before struct<turn: bigint, role: string>"
)


def _iter_turn_lists(batch: pa.RecordBatch) -> Iterator[list[Turn]]:
    fields = [field.to_pylist() for field in batch["turns"].flatten().flatten()]
    turns = list(map(Turn, *fields))
    for start, end in pairwise(
        lengths_to_offsets(batch["turns"].value_lengths()).tolist()
    ):
        yield turns[start:end]


def _repair_pieces(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    """Apply the cheapest edits that take each piece from its ``entry`` to its ``exit`` state."""
    planner = EditPlanner(costs)

    def repair_piece(
        turns: list[Turn], entry_state: int, exit_state: int, prev_turn: dict | None
    ) -> tuple:
        shape = get_conversation_shape(turns)
        edits = planner.paths(shape, entry_state, exit_state == END)[exit_state]
        with_prev = (
            [Turn(prev_turn["turn"], prev_turn["role"], "", False), *turns]
            if prev_turn
            else turns
        )
        turn_numbers = {turn.number for turn in with_prev} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        faults = [fault for _, fault in shape]
        illegal = sum(
            (a.role[:1], b.role[:1]) not in VALID_ROLE_PAIRS
            for a, b in pairwise(with_prev)
        )
        counts = gaps, *map(faults.count, FAULTS), illegal, edits.cost
        return *counts, edits.letters, list(apply_edits(turns, edits))

    for batch in filter(len, batches):
        context_columns = (
            batch[name].to_pylist() for name in ("entry", "exit", "before")
        )
        *report_columns, messages = zip(
            *map(repair_piece, _iter_turn_lists(batch), *context_columns)
        )
        yield pa.record_batch(
            [
                batch["conv_id"],
                batch["piece"],
                *report_columns,
                pa.array(messages, _MESSAGES_TYPE),
            ],
            ["conv_id", "piece", *COUNT_COLUMNS, "audit", "messages"],
        )


def _summarise_pieces(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    """Replace ``turns`` with ``moves``: the best (source, target, cost) triples, in audit order."""
    planner = EditPlanner(costs)

    def find_transitions(turns: list[Turn]) -> list[tuple]:
        shape = get_conversation_shape(turns)
        paths = (
            p
            for state in NON_TERMINAL_STATES
            for p in planner.paths(shape, state, False).values()
        )
        return [path[:3] for path in sorted(paths, key=lambda path: path.letters)]

    for batch in batches:
        summaries = pa.array(
            map(find_transitions, _iter_turn_lists(batch)),
            pa.list_(pa.list_(pa.int64())),
        )
        yield batch.drop_columns("turns").append_column("moves", summaries)


def _select_transitions(summaries: pa.Table, costs: EditCosts) -> pa.Table:
    """Select one transition per piece of a conversation. Each letter encodes a rank by audit."""
    summaries = summaries.sort_by("piece")
    layers = [
        [
            Transition(*transition, chr(rank))
            for rank, transition in enumerate(transitions)
        ]
        for transitions in summaries["moves"].to_pylist()
    ]
    best_path = find_cheapest_paths(START, [*layers, EditPlanner(costs).closing])[END]
    boundary_states = [
        layer[ord(letter)].target
        for layer, letter in zip(layers[:-1], best_path.letters)
    ]
    last_turns = summaries["last"].combine_chunks()
    return pa.table(
        {
            "conversation": summaries["conversation"],
            "piece": summaries["piece"],
            "entry": [START, *boundary_states],
            "exit": [*boundary_states, END],
            "before": pa.concat_arrays([pa.nulls(1, last_turns.type), last_turns[:-1]]),
        }
    )


def _merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted pieces into one row per conversation, streaming one piece at a time."""
    pieces = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
    for conv_id, group in groupby(pieces, itemgetter("conv_id")):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for [piece] in (row_batch.to_pylist() for row_batch in group):
            counts.update({name: piece[name] for name in COUNT_COLUMNS})
            audits.append(piece["audit"])
            if piece["transcript"]:
                digest.update((separator + piece["transcript"]).encode())
                separator = "\n"
        row = {
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.record_batch(
            {"conv_id": conv_id} | {name: [value] for name, value in row.items()}
        )


def _collect_sorted_turns(in_earlier_piece: Column) -> Column:
    turn = F.struct("turn", "role", "text", in_earlier_piece.alias("in_earlier_piece"))
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _split_long_conversations(
    steps: Steps, turns: DataFrame, costs: EditCosts, piece_bytes: int
) -> DataFrame:
    """Split long conversations into pieces, each with its boundary states and preceding turn."""
    numbered = steps.store_numbered(turns, "row_no")
    sort_keys = ["turn", "role", "text", "row_no"]
    assigned = steps.running_total(
        numbered, "n_bytes", sort_keys, per=["conversation"]
    ).withColumns(
        {
            "piece": F.expr(f"(total - 1) div {piece_bytes}"),
            "digest": F.unhex(F.sha2("text", 256)),
        }
    )
    assigned = steps.store(assigned)
    dedup_keys = ["conversation", "role", "digest"]
    first_occurrences = assigned.groupBy(*dedup_keys).agg(
        F.min("piece").alias("first_piece")
    )
    pieces = steps.store(
        join_summary(assigned, first_occurrences, dedup_keys)
        .groupBy("conv_id", "conversation", "piece")
        .agg(_collect_sorted_turns(F.expr("first_piece < piece")))
    )
    last_turn = F.element_at("turns", -1)
    last_turn_info = F.struct(
        last_turn.turn.alias("turn"), last_turn.role.alias("role")
    ).alias("last")
    summaries = pieces.select(
        "conversation", "piece", last_turn_info, "turns"
    ).mapInArrow(
        partial(_summarise_pieces, costs=costs),
        "conversation bigint, piece bigint, last struct<turn: bigint, role: string>,"
        " moves array<array<bigint>>",
    )
    piece_contexts = summaries.groupBy("conversation").applyInArrow(
        lambda group: _select_transitions(group, costs),
        f"conversation bigint, {_PIECE_CONTEXT_SCHEMA}",
    )
    return pieces.join(piece_contexts, ["conversation", "piece"])


@dataclass(frozen=True)
class RepairedConversations:
    """Repaired conversations as a materialized table of ``pieces``.

    Each piece has a ``conv_id``, an ascending ``piece`` number (null if the conversation wasn't
    split), its share of the ``COUNT_COLUMNS`` and ``audit``, and its repaired ``messages``.
    """

    pieces: DataFrame

    def turns(self) -> DataFrame:
        """Return each repaired turn's ``conv_id``, ``role``, ``text`` and sort key ``place``."""
        turns = self.pieces.select("conv_id", "piece", F.posexplode("messages"))
        return turns.select("conv_id", F.struct("piece", "pos").alias("place"), "col.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, plus a zero row per ``conv_id`` only in ``expected``.

        ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
        faults; and ``illegal`` counts adjacent turns with an invalid role pair. ``cost`` and
        ``audit`` describe the edits, and ``repaired_sha256`` hashes the ``role:text`` lines.
        """
        lines = F.transform("messages", lambda m: F.concat(m.role, F.lit(":"), m.text))
        report_columns = ["conv_id", *COUNT_COLUMNS, "audit"]
        transcript = F.array_join(lines, "\n")
        pieces = self.pieces.select(
            *report_columns, "piece", transcript.alias("transcript")
        )
        unsplit = pieces.where("piece IS NULL").select(
            *report_columns, F.sha2("transcript", 256).alias("repaired_sha256")
        )
        split_pieces = pieces.where("piece IS NOT NULL").repartition("conv_id")
        sorted_pieces = split_pieces.sortWithinPartitions("conv_id", "piece")
        report = unsplit.union(sorted_pieces.mapInArrow(_merge_pieces, unsplit.schema))
        if expected is not None:
            present_ids = self.pieces.select("conv_id").distinct()
            missing_ids = join_summary(
                expected.select("conv_id").distinct(), present_ids, ["conv_id"], "anti"
            )
            zeros = [F.lit(0).cast("long")] * len(COUNT_COLUMNS)
            report = report.union(
                missing_ids.select("*", *zeros, F.lit(""), F.sha2(F.lit(""), 256))
            )
        return store_result(report)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_bytes: int = 1 << 20
) -> RepairedConversations:
    """Repair every conversation, processing it in pieces of at most about ``piece_bytes``."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text_or_empty().alias("text"),
        (F.octet_length(text_or_empty()).cast("long") + _TURN_OVERHEAD_BYTES).alias(
            "n_bytes"
        ),
    )
    schema = (
        f"conv_id {dict(turns.dtypes)['conv_id']}, piece bigint, {_COUNTS_SCHEMA}, audit string,"
        " messages array<struct<role: string, text: string>>"
    )
    with Steps(turns.sparkSession) as steps:
        sizes = turns.groupBy("conv_id").agg(F.sum("n_bytes").alias("size"))
        long_convs = sizes.where(F.col("size") > piece_bytes).drop("size")
        long_convs = steps.store_numbered(long_convs, "conversation")
        has_long_convs = not long_convs.isEmpty()
        short_conv_turns = (
            join_summary(turns, long_convs, ["conv_id"], "anti")
            if has_long_convs
            else turns
        )
        pieces = (
            short_conv_turns.repartition("conv_id")
            .groupBy("conv_id")
            .agg(_collect_sorted_turns(F.lit(False)))
        )
        pieces = pieces.selectExpr(
            "*",
            "bigint(NULL) AS piece",
            f"{START}L AS entry",
            f"{END}L AS exit",
            "CAST(NULL AS struct<turn: bigint, role: string>) AS before",
        )
        if has_long_convs:
            split_pieces = _split_long_conversations(
                steps, join_summary(turns, long_convs, ["conv_id"]), costs, piece_bytes
            )
            pieces = pieces.unionByName(split_pieces.drop("conversation"))
        return RepairedConversations(
            store_result(
                pieces.mapInArrow(partial(_repair_pieces, costs=costs), schema)
            )
        )
