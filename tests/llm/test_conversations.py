"""All chat turns in this file are synthetic, and most are deliberately malformed."""

import hashlib
import random
import re
from itertools import groupby, pairwise, product

import pytest

from tests.support import make_df
from zonelevy.llm import conversations
from zonelevy.llm.conversations import apply_edits, audit_edits, find_edits
from zonelevy.llm.turn_search import (
    EDITS,
    INITIAL_FRONTIER,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    FrontierSearch,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "place",
    "step",
    "edit",
    "cost",
    "fault",
    "symbol",
    "size",
    "key",
    "portion",
    "a.b",
)
SPEAKERS = ("user", "assistant")
CUSTOM_COSTS = EditCosts(rerole=5, delete=3, insert=1, truncated=1)


def brute_force_repair(
    rows: list[tuple], costs: EditCosts, merge: bool = True
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and turns of the optimal repair of (role, text, fault) rows.

    Enumerates all edit scripts, validating roles with a regex. With ``merge``, keeps only the best per last role.
    """

    def prune(scripts: list[tuple]) -> list[tuple]:
        valid = [script for script in scripts if re.fullmatch("s?(ua)*u?", script[3])]
        return (
            list(
                {
                    script[3][-1:]: script for script in sorted(valid, reverse=True)
                }.values()
            )
            if merge
            else valid
        )

    def extend(scripts: list[tuple], options: list[tuple]) -> list[tuple]:
        return [
            (
                total + cost,
                edits + edit,
                turns + added,
                initials + "".join(role[:1] or "?" for role, _ in added),
            )
            for total, edits, turns, initials in scripts
            for edit, cost, added in options
        ]

    def with_inserts(scripts: list[tuple]) -> list[tuple]:
        inserts = [("I", costs.insert, ((role, ""),)) for role in SPEAKERS]
        return scripts + extend(scripts + extend(scripts, inserts), inserts)

    scripts = [(0, "", (), "")]
    for role, text, fault in rows:
        penalty, options = costs.truncated * (fault == "truncated"), [
            ("D", costs.delete, ())
        ]
        if fault in (None, "truncated"):
            options += [
                ("K", penalty, ((role, text),)),
                *(("R", costs.rerole + penalty, ((r, text),)) for r in SPEAKERS),
            ]
        scripts = prune(extend(with_inserts(scripts), options))
    return min(
        script[:3]
        for script in with_inserts(scripts)
        if re.fullmatch("(s?(ua)+)?", script[3])
    )


def reference_audit(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[tuple, tuple]:
    """Return the expected audit record and repaired turns for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_turn, turn, _, _ in rows if has_turn}
    seen = set()
    classified = []
    for *_, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            None: True,
        }
        classified.append(
            (role, text, next(fault for fault, applies in faults.items() if applies))
        )
        seen.add((role, text))
    cost, edits, turns = brute_force_repair(classified, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(row[2] == fault for row in classified)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(
            (a[0][:1], b[0][:1]) not in map(tuple, ("su", "ua", "au"))
            for a, b in pairwise(classified)
        ),
        cost,
        edits,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    ), turns


def random_conversation(conv_id: int | None, n_rows: int) -> list[tuple]:
    rng, rows = random.Random(str(conv_id)), []
    for turn in range(n_rows):
        role = rng.choice(
            [SPEAKERS[turn % 2]] * 9
            + [*SPEAKERS, "system", "system", "agent", "tool", "User", None]
        )
        text = rng.choice(
            [f"Line {turn}.", f"¿Línea {turn}? \v\n"] * 4
            + ["Yes!", "cut", " \t\f", None, "\xa0"]
        )
        rows.append(
            (
                conv_id,
                rng.choice([turn] * 12 + [turn + 1, None, 2**60 + turn]),
                role,
                text,
            )
        )
    return rows


def assert_matches_reference(
    spark, rows: list[tuple], costs: EditCosts, **options
) -> None:
    turns_df = (
        make_df(spark, TURNS_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", *(f"0 AS `{name}`" for name in CONFLICTING_COLUMNS))
    )
    edits_df = find_edits(turns_df, costs, **options)
    grouped = groupby(sorted(rows, key=lambda row: str(row[0])), lambda row: row[0])
    expected = {
        conv_id: reference_audit([row[1:] for row in conv_rows], costs)
        for conv_id, conv_rows in grouped
    }
    assert {row[0]: row[1:] for row in audit_edits(edits_df).collect()} == {
        key: result[0] for key, result in expected.items()
    }
    expected_turns = {
        (key, index, *turn)
        for key, (_, turns) in expected.items()
        for index, turn in enumerate(turns)
    }
    assert set(map(tuple, apply_edits(edits_df).collect())) == expected_turns


@pytest.mark.parametrize("costs", [EditCosts(), CUSTOM_COSTS])
def test_search_finds_lexicographically_first_min_cost_script(costs):
    turn_types = [(role, fault) for role in "xsua" for fault in (None, "truncated")] + [
        ("u", "blank")
    ]
    flags = {None: 0, "truncated": TRUNCATED, "blank": UNUSABLE}
    search = FrontierSearch(costs)
    for rows in (
        rows for length in (1, 2, 3) for rows in product(turn_types, repeat=length)
    ):
        symbols = ["xsua".index(role) + flags[fault] for role, fault in rows]
        scripts, _ = search.finish(*search.advance(INITIAL_FRONTIER, symbols))
        edits = "".join(
            "I" * (script & 3) + EDITS[script >> 2 & 3] + "I" * (script >> 4 & 3)
            for script in scripts
        )
        assert (
            edits
            == brute_force_repair(
                [(role, "", fault) for role, fault in rows], costs, merge=False
            )[1]
        )


def test_repairs_example_conversation_with_string_id(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Anyone?"),
        ("assistant", "I am he"),
    ]
    rows = [
        ("chat", turn, *message) for turn, message in zip([0, 1, 1, 4, 5], messages)
    ]
    edits_df = find_edits(
        make_df(spark, TURNS_SCHEMA.replace("conv_id long", "conv_id string"), rows)
    )
    assert edits_df.orderBy("step").select(
        "edit", "cost", "fault", "new_role"
    ).collect() == [
        ("K", 0, None, "system"),
        ("K", 0, None, "user"),
        ("D", 4, "duplicate", None),
        ("I", 3, None, "assistant"),
        ("K", 0, None, "user"),
        ("K", 3, "truncated", "assistant"),
    ]
    digest = hashlib.sha256(
        b"system:Be brief.\nuser:Hi!\nassistant:\nuser:Anyone?\nassistant:I am he"
    ).hexdigest()
    assert audit_edits(edits_df).collect() == [
        ("chat", 2, 0, 1, 1, 2, 10, "KKDIKK", digest)
    ]


def test_edge_case_conversations_match_reference(spark):
    rows = [
        row
        for conv_id in (*range(400), None, 2**62 + 1)
        for row in random_conversation(conv_id, 1 + (conv_id or 7) % 12)
    ]
    rows += [*rows[:40], (500, 0, "user", "Long. " * 500_000), (501, None, None, None)]
    assert_matches_reference(spark, rows, EditCosts())


@pytest.mark.parametrize("costs", [EditCosts(), CUSTOM_COSTS])
def test_large_conversations_spill_and_match_reference(cluster, monkeypatch, costs):
    materialized = []
    materialize = conversations.materialize_and_release
    monkeypatch.setattr(
        conversations,
        "materialize_and_release",
        lambda df: materialized.append(materialize(df)) or materialized[0],
    )
    cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    # With the default costs, whether the first row is deleted stays ambiguous until the last row.
    ambiguous_rows = [
        (3, turn, "assistant" if turn == 300 else "tool", f"Step {turn}.")
        for turn in range(301)
    ]
    rows = (
        random_conversation(None, 200)
        + random_conversation(1, 500)
        + ambiguous_rows
        + [row for n in range(10, 90) for row in random_conversation(n, n % 15)]
    )
    assert_matches_reference(cluster, rows, costs, most_held_bytes=2000)
    chunks = (
        materialized[0]
        .where("portion >= 0 AND place IS NOT NULL")
        .groupBy("conv_id", "portion")
        .count()
        .collect()
    )
    assert (
        len(chunks) > 50 and max(chunk["count"] for chunk in chunks) <= 2000 // 200 + 7
    )


def test_large_conversation_is_renumbered_across_partitions(cluster):
    rows = [
        (7, 2 * turn, SPEAKERS[turn % 2], f"Line {turn}.") for turn in range(20_000)
    ]
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repaired = (
        apply_edits(find_edits(make_df(cluster, TURNS_SCHEMA, rows)))
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:4] for row in repaired) == [
        (7, turn // 2, role, text) for _, turn, role, text in rows
    ]
    assert len({row[4] for row in repaired}) > 1


def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    edits_df = find_edits(make_df(spark, TURNS_SCHEMA, []))
    assert audit_edits(edits_df).collect() == apply_edits(edits_df).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
