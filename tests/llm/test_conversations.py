"""Tests for conversation repair. All chat turns, including their faults, are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from tests.llm.support import generate_text, collect_sorted, with_conflicting_columns
from wardtally.llm import parallel_viterbi
from wardtally.llm.conversations import repair_conversations
from wardtally.llm.turn_lattice import CLOSING_TURNS, MOVES, START, EditCosts, Lattice

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
LOW_INSERT_COSTS = EditCosts(rerole=3, delete=4, insert=1, truncated=2)
WHITESPACE = " \t\n\x0b\x0c\r"


def find_optimal_repair(rows, costs):
    """Find the minimum-cost edit script for (role, text, fault) rows, breaking ties lexicographically."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, pos, last_role, turns = heapq.heappop(queue)
        if pos == len(rows) and last_role in ("", "a"):
            return cost, edit_script, turns
        if (pos, last_role) in visited:
            continue
        visited.add((pos, last_role))
        expected_role = "assistant" if last_role == "u" else "user"
        candidates = [(costs.insert, "I", 0, expected_role, "")]
        if pos < len(rows):
            role, text, fault = rows[pos]
            heapq.heappush(
                queue,
                (cost + costs.delete, edit_script + "D", pos + 1, last_role, turns),
            )
            if fault not in ("blank", "duplicate"):
                candidates.append(
                    (
                        costs.rerole + costs.truncated * bool(fault),
                        "R",
                        1,
                        expected_role,
                        text,
                    )
                )
                if role[:1] == expected_role[0] or (last_role, role[:1]) == ("", "s"):
                    candidates.append(
                        (costs.truncated * bool(fault), "K", 1, role, text)
                    )
        for edit_cost, edit, n_consumed, role, text in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    pos + n_consumed,
                    role[0],
                    (*turns, (role, text)),
                ),
            )


def brute_force_repair(rows, costs=EditCosts()):
    """Yield each conversation's combined report and transcript row, along with its repaired turns."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        seen, labelled_turns = set(), []
        for _, _, role, text in sorted(turns):
            checks = (
                not text.strip(WHITESPACE),
                (role, text) in seen,
                not text.strip(WHITESPACE).endswith(tuple(".!?")),
                True,
            )
            labelled_turns.append(
                (
                    role,
                    text,
                    ("blank", "duplicate", "truncated", None)[checks.index(True)],
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for has_number, turn, *_ in turns if has_number}
        faults = [fault for *_, fault in labelled_turns]
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in zip(labelled_turns, labelled_turns[1:])
        )
        cost, edit_script, repaired_turns = find_optimal_repair(labelled_turns, costs)
        digest = sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        yield (
            conv_id,
            n_gaps,
            *fault_counts,
            n_invalid_transitions,
            cost,
            edit_script,
            digest,
        ), repaired_turns


def collect_summaries(repair):
    transcripts = {row[0]: row[1:] for row in repair.transcripts().collect()}
    return collect_sorted(
        row + transcripts[row[0]] for row in repair.report().collect()
    )


def generate_faulty_conversations(seed, lengths):
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for turn in rng.sample(range(length + 2), length):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 4
                + ["user", "assistant", "system", "tool"]
            )
            text = rng.choice(
                [f"Turn {turn}."] * 6
                + [f"Turn {turn}? \n", f"Turn {turn}", "Again!", " \t"]
            )
            rows += [(conv_id, turn, role, text)] * rng.choice([1] * 9 + [3])
    return rows


@pytest.mark.parametrize(
    "costs", [EditCosts(), LOW_INSERT_COSTS, EditCosts(1, 1, 1, 0)]
)
def test_lattice_matches_brute_force_for_all_short_conversations(costs):
    chunks = [
        codes for length in range(1, 5) for codes in product(range(8), repeat=length)
    ]
    lengths = np.array(list(map(len, chunks)))
    lattice = Lattice(
        costs, np.concatenate(chunks), lengths, np.array(costs.at_the_end)
    )
    moves, _, exit_states = lattice.trace(START)
    for codes, entry_costs, chunk_moves, exit_state in zip(
        chunks, lattice.heads, np.split(moves, np.cumsum(lengths)), exit_states
    ):
        cost, edit_script, turns = find_optimal_repair(
            [("xsua"[code // 2], "", code % 2) for code in codes], costs
        )
        assert (
            entry_costs[START],
            "".join(MOVES[move] for move in chunk_moves)
            + "I" * len(CLOSING_TURNS[exit_state]),
        ) == (cost, edit_script)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns))


@pytest.mark.parametrize(
    ("costs", "chunk_turns"), [(EditCosts(), 16), (LOW_INSERT_COSTS, 3)]
)
def test_chunked_repair_matches_brute_force(spark, costs, chunk_turns):
    rows = generate_faulty_conversations(1, [*range(1, 9)] * 10 + [40, 300])
    repair = repair_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), costs, chunk_turns
    )
    expected = dict(brute_force_repair(rows, costs))
    assert collect_summaries(repair) == collect_sorted(expected)
    expected_turns = (
        (row[0], turn, *message)
        for row, messages in expected.items()
        for turn, message in enumerate(messages)
    )
    assert collect_sorted(repair.repaired()) == collect_sorted(expected_turns)


def test_skewed_conversation_with_non_converging_chunks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(parallel_viterbi, "_BLOCK_BITS", 4)
    rows = [
        (conv_id, turn, "user", f"{turn}.")
        for conv_id, length in enumerate([601, 12])
        for turn in range(length)
    ]
    repair = repair_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), chunk_turns=3
    )
    assert collect_summaries(repair) == collect_sorted(dict(brute_force_repair(rows)))


def test_edge_case_rows_preserve_columns(spark):
    long_text = generate_text(0, 40_000)
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", f"{long_text}."),
        (1, 5, "user", long_text),
        (2, None, None, "No role."),
        (2, None, "user", None),
        (2, 7, "assistant", "B."),
        (2, 7, "assistant", "A."),
        (3, None, None, None),
        (None, -(1 << 40), "user", "No id."),
        (None, 1 << 40, "assistant", "None either."),
    ]
    turns = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    repair = repair_conversations(turns)
    actual = collect_summaries(repair)
    assert actual == collect_sorted(dict(brute_force_repair(rows)))
    assert actual[0][:8] == (1, 2, 0, 1, 1, 3, 5, "KKDRD") and actual[2][6:] == (
        2,
        "D",
        sha256().hexdigest(),
    )
    repaired = repair.repaired()
    assert repaired.dtypes == turns.dtypes and {
        row[4:] for row in repaired.collect()
    } == {turns.first()[4:]}
    assert (
        "".join(
            row.edit * row.times
            for row in sorted(repair.audit_log().filter("conv_id = 1").collect())
        )
        == "KKDRD"
    )


def test_empty_input(spark):
    repair = repair_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    assert collect_summaries(repair) == [] and repair.repaired().count() == 0
