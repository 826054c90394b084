"""Tests for conversation repair. All conversations are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from aislewise.llm.arrays import lengths_to_offsets
from aislewise.llm.conversation_repair import repair_conversations
from aislewise.llm.grammar import Grammar
from aislewise.llm.queries import repair_digests
from aislewise.llm.turn_edits import EditCosts
from tests.llm.corpora import CONFLICTING_COLUMNS, create_documents_df

WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = ("user", "assistant")


def brute_force_repair(turns, costs=EditCosts()):
    """Compute the expected report for one conversation's ``(turn, role, text)`` rows by brute force."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        defects.append(
            "b"
            if not last_char
            else "d" if (role, text) in seen else "t" * (last_char not in ".!?")
        )
        seen.add((role, text))

    def extend_repairs(repairs, edits):
        """Extend each repair with each edit and keep the lowest-cost valid prefix per final role."""
        best_by_role = {}
        for (cost, audit, lines), (edit_cost, edit, new_lines) in product(
            repairs, edits
        ):
            repair = cost + edit_cost, audit + edit, lines + new_lines
            initials = "".join(text[0] for text in repair[2])
            if re.fullmatch("s?(ua)*u?", initials):
                best_by_role[initials[-1:]] = min(
                    repair, best_by_role.get(initials[-1:], repair)
                )
        return list(best_by_role.values())

    insertions = [
        [f"{role}:" for role in roles]
        for n in range(3)
        for roles in product(ROLES, repeat=n)
    ]
    insertions = [
        (costs.insert * len(lines), "I" * len(lines), lines) for lines in insertions
    ]
    repairs = [(0, "", [])]
    for (_, role, text), defect in zip(turns, defects):
        penalty, edits = costs.truncated * len(defect), [(costs.delete, "D", [])]
        if defect in ("", "t"):
            edits.append((penalty, "K", [f"{role}:{text}"]))
            edits += [
                (penalty + costs.rerole, "R", [f"{new_role}:{text}"])
                for new_role in ROLES
            ]
        repairs = extend_repairs(
            repairs,
            [
                [a + b for a, b in zip(insertion, edit)]
                for insertion in insertions
                for edit in edits
            ],
        )
    complete_repairs = [
        r for r in extend_repairs(repairs, insertions) if not r[2] or r[2][-1][0] == "a"
    ]
    cost, audit, lines = min(complete_repairs)

    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])
    )
    digest = sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *map(defects.count, "bdt"), invalid_transitions, cost, audit, digest)


def create_conversations_df(spark, conversations):
    rows = [
        (conv_id, text, turn, role)
        for conv_id, turns in conversations.items()
        for turn, role, text in turns
    ]
    random.Random(0).shuffle(rows)
    return create_documents_df(spark, rows, "turn long, role string").withColumnRenamed(
        "doc_id", "conv_id"
    )


def generate_malformed_conversations():
    rng = random.Random(1)
    roles = [*ROLES * 4, "system", "tool", "agent", "User", "", None]
    endings = [".", "?", "! \n", ".", ".", "", ". so"]

    def generate_turn(index):
        text = rng.choice(
            [None, " \t", *[f"{rng.randrange(99)}{ending}" for ending in endings * 2]]
        )
        return rng.choice([None, index // 2, *[3 * index] * 9]), rng.choice(roles), text

    lengths = [*range(1, 10)] * 40 + [400]
    random_cases = [[generate_turn(n) for n in range(length)] for length in lengths]
    turn_types = list(product([*ROLES, "system"], ["", "."]))
    exhaustive_cases = [
        pattern
        for length in range(1, 4)
        for pattern in product(turn_types, repeat=length)
    ]
    exhaustive_cases = [
        [(n, role, f"{n}{ending}") for n, (role, ending) in enumerate(pattern)]
        for pattern in exhaustive_cases
    ]
    return dict(enumerate(random_cases + exhaustive_cases))


@pytest.mark.parametrize(
    ("costs", "segment_rows"),
    [(EditCosts(), 4096), (EditCosts(3, delete=4, insert=1, truncated=2), 3)],
)
def test_reports_and_repaired_texts_match_brute_force(spark, costs, segment_rows):
    conversations = generate_malformed_conversations()
    result_df = repair_digests(
        create_conversations_df(spark, conversations),
        costs=costs,
        segment_rows=segment_rows,
    )
    expected = {
        conv_id: brute_force_repair(turns, costs)
        for conv_id, turns in conversations.items()
    }
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_sequences_compress_to_small_shared_grammar():
    lengths = np.arange(2, 400, 2)
    symbols = np.arange(lengths.sum()) % 2
    grammar = Grammar(np.array([[[1.0]], [[2.0]]]), np.zeros((2, 1, 1), np.int8))
    roots = grammar.compress(symbols, lengths_to_offsets(lengths))
    assert grammar.costs[roots].ravel().tolist() == (1.5 * lengths).tolist()
    assert grammar.unwind(roots, 0 * roots, 0 * roots)[0].tolist() == symbols.tolist()
    assert len(grammar.costs) < len(symbols) / 100


def test_extra_columns_are_preserved_for_edge_cases_and_null_for_inserted_turns(
    large_scale,
):
    long_text = "word " * 200_000 + "."
    conversations = {
        None: [
            (None, "system", "Be brief."),
            *[(0, "user", long_text)] * 3,
            (1, None, "Yes."),
        ],
        1: [(-(1 << 63), "user", "Hello?"), ((1 << 63) - 1, "assistant", None)],
        2: [(None, None, None)],
    }
    turns_df = create_conversations_df(large_scale, conversations).selectExpr(
        "*", "'replaced' as position"
    )
    repair = repair_conversations(turns_df, EditCosts(insert=1))
    result_rows = sorted(
        repair.turns.collect(), key=lambda row: (row.conv_id or 0, row.position)
    )
    assert [
        (r.conv_id, r.position, r.edit, r.turn, r.role, r.text) for r in result_rows
    ] == [
        (None, 0, "K", None, "system", "Be brief."),
        (None, 1, "K", 0, "user", long_text),
        (None, 2, "R", 1, "assistant", "Yes."),
        (1, 0, "K", -(1 << 63), "user", "Hello?"),
        (1, 1, "I", None, "assistant", ""),
    ]
    assert all(
        r[name] == (None if r.edit == "I" else name)
        for r in result_rows
        for name in CONFLICTING_COLUMNS
    )
    reports = {row.conv_id: (row.gaps, row.audit) for row in repair.report.collect()}
    assert reports == {None: (0, "KKDDR"), 1: (None, "KDI"), 2: (0, "D")}


def test_empty_input_returns_no_rows(spark):
    assert repair_digests(create_conversations_df(spark, {})).collect() == []
