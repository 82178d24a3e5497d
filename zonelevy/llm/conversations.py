"""Repair conversation structure so that user and assistant turns alternate after an optional system turn.

Rows are partitioned by conversation and sorted by turn, and ``mapInPandas`` streams them through a minimum-cost edit
search. A typical conversation is backtracked as soon as it ends. An oversized one is never fully buffered: the search
carries its frontier across batches and spills each chunk's backpointers (four bytes per row) to the task's
materialized output. When the conversation ends, one small row per chunk identifies which backpointers apply.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonelevy.llm.frames import materialize_and_release, with_row_number
from zonelevy.llm.ragged import Ragged
from zonelevy.llm.turn_search import (
    AFTER_USER,
    EDITS,
    INITIALS,
    INITIAL_FRONTIER,
    SCRIPT_BITS,
    STATES,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    FrontierSearch,
    trace_back,
)
from zonelevy.operators.relational import aggregate, skew_join

FAULTS = ("blank", "duplicate", "truncated")
# Maximum bytes of an unfinished conversation that a task buffers for the next batch before spilling.
MAX_BUFFER_BYTES = 2**23
_BYTES_PER_ROW = 200
_DIGESTS_PER_BATCH = 1000

_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"
_ALLOWED_TRANSITIONS = np.array(
    [[a + b in ("su", "ua", "au") for b in f" {INITIALS}"] for a in f" {INITIALS}"]
)
_PASSTHROUGH_COLUMNS = ["conv_id", "turn", "role", "text", "fault"]
# Ids and turns pass through pandas as strings, because nulls would coerce integer columns to float.
_SEARCH_RESULT_SCHEMA = """conv_id string, turn string, role string, text binary, fault string,
    place long, is_illegal boolean, portion long, scripts long, last_state int"""


def _sort_and_classify_turns(turns: DataFrame) -> DataFrame:
    """Sort turns and add their ``fault`` and search ``symbol``, using one shuffle and two within-partition sorts."""
    partitioned_df = turns.selectExpr(
        "string(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "coalesce(text, '') AS text",
    ).repartition("conv_id")
    fault_expr = """CASE WHEN ending = '' THEN 'blank'
                    WHEN row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    role_cases = " ".join(
        f"WHEN '{letter}' THEN {code}" for code, letter in enumerate(INITIALS, 1)
    )
    flags_expr = f"CASE WHEN fault IS NULL THEN 0 WHEN fault = 'truncated' THEN {TRUNCATED} ELSE {UNUSABLE} END"
    symbol_expr = f"CASE left(role, 1) {role_cases} ELSE 0 END + {flags_expr} AS symbol"
    return (
        partitioned_df.selectExpr(
            "*", f"right(trim(TRAILING {_WHITE_SPACE} FROM text), 1) AS ending"
        )
        .selectExpr(
            "* EXCEPT (ending)",
            fault_expr,
            f"octet_length(text) + {_BYTES_PER_ROW}L AS size",
        )
        .selectExpr("*", symbol_expr)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "symbol")
        .selectExpr(
            "conv_id",
            "string(turn) AS turn",
            "role",
            "binary(text) AS text",
            "fault",
            "symbol",
            "size",
        )
    )


def _conversation_offsets(pdf: pd.DataFrame) -> list[int]:
    """Return the start offset of each conversation, followed by the end offset of the last."""
    return np.flatnonzero(
        np.diff(pd.factorize(pdf["conv_id"])[0], prepend=-2, append=-2)
    ).tolist()


def _chunk_conversations(
    batches: Iterator[pd.DataFrame], most_held_bytes: int
) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Yield chunks split at conversation boundaries where memory allows, flagging those that end mid-conversation."""
    buffer = None
    for batch in batches:
        pdf = pd.concat([buffer, batch], ignore_index=True)
        last_start = _conversation_offsets(pdf)[-2]
        split_at = (
            last_start
            if pdf["size"].to_numpy()[last_start:].sum() <= most_held_bytes
            else len(pdf) - 1
        )
        if split_at:
            yield pdf[:split_at], split_at > last_start
        buffer = pdf[split_at:]
    if buffer is not None:
        yield buffer, False


def _search_stream(
    costs: EditCosts, most_held_bytes: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Run the edit search and yield the rows with their edit scripts, matching ``_SEARCH_RESULT_SCHEMA``.

    A spilled row has one script for each possible end state of its chunk (``portion``). A later row with a null
    ``place`` gives the actual end state as ``last_state``.
    """
    search = FrontierSearch(costs)
    frontier = INITIAL_FRONTIER
    offset = 0
    prev_role = 0
    spilled = []
    for chunk, is_partial in _chunk_conversations(batches, most_held_bytes):
        symbols = chunk["symbol"].tolist()
        roles = chunk["symbol"].to_numpy() % TRUNCATED
        positions, chunk_ids, scripts = np.full((3, len(chunk)), -1)
        for start, end in pairwise(_conversation_offsets(chunk)):
            frontier, backpointers = search.advance(frontier, symbols[start:end])
            positions[start:end] = range(offset, offset + end - start)
            if is_partial and end == len(chunk):
                candidates, start_states = zip(
                    *(trace_back(backpointers, state) for state in STATES)
                )
                scripts[start:end] = sum(
                    np.array(candidates[state]) << 8 * state for state in STATES
                )
                chunk_ids[start:end] = offset
                spilled.append((offset, start_states))
                offset += end - start
                continue
            scripts[start:end], state = search.finish(frontier, backpointers)
            if spilled:
                yield _settled(chunk["conv_id"].iloc[start], spilled, state)
            frontier = INITIAL_FRONTIER
            offset = 0
            spilled = []
        is_illegal = (positions > 0) & ~_ALLOWED_TRANSITIONS[
            np.append(prev_role, roles[:-1]), roles
        ]
        prev_role = roles[-1]
        cols = {
            "place": positions,
            "is_illegal": is_illegal,
            "portion": chunk_ids,
            "scripts": scripts,
            "last_state": 0,
        }
        yield chunk[_PASSTHROUGH_COLUMNS].assign(**cols)


def _settled(conv_id: str | None, spilled: list[tuple], state: int) -> pd.DataFrame:
    """Resolve the end state of each spilled chunk of a conversation by backtracking from the last chunk's."""
    end_states = []
    for chunk_id, start_states in reversed(spilled):
        end_states.append((conv_id, chunk_id, state))
        state = start_states[state]
    null_cols = dict.fromkeys(
        [*_PASSTHROUGH_COLUMNS[1:], "place", "is_illegal", "scripts"]
    )
    return pd.DataFrame(
        end_states, columns=["conv_id", "portion", "last_state"]
    ).assign(**null_cols)


def find_edits(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    most_held_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Return the minimum-cost edits that repair each conversation, with one row per input row or inserted turn.

    ``turns`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``. The result adds ``step`` (the edit order
    within a conversation), ``edit`` (K keep, R reassign role, D delete, I insert an empty turn), ``cost``,
    ``new_role`` (null if deleted), the row's first ``fault``, and ``is_illegal`` (whether the role transition from the
    previous row is invalid). Ties are broken by choosing the lexicographically smallest edit sequence.

    A ``blank`` row contains only whitespace, and a ``duplicate`` repeats the role and text of an earlier row; both are
    always deleted. A ``truncated`` row does not end in ``.``, ``!`` or ``?``. Roles are identified by first letter.

    Null roles and texts are treated as empty, null turns sort first, and null ids form one conversation. Rows with the
    same turn are ordered by role and text, and repeated rows count as duplicates. Texts and conversations of any
    length are processed in full. All other columns are dropped, regardless of name. Empty input yields empty output.
    """
    search_func = partial(_search_stream, costs, most_held_bytes)
    search_df = materialize_and_release(
        _sort_and_classify_turns(turns).mapInPandas(search_func, _SEARCH_RESULT_SCHEMA)
    )
    keyed_df = search_df.where("portion >= 0").selectExpr(
        "*", "struct(conv_id, portion) AS key"
    )
    end_states_df = keyed_df.where("place IS NULL").select("key", "last_state")
    spilled_df = skew_join(
        keyed_df.where("place IS NOT NULL").drop("last_state"), end_states_df, "key"
    ).drop("key")

    row_edit = f"substr('{EDITS}', 1 + int(script >> 2 & 3), 1)"
    # Speakers alternate from the script's start state, but deleted rows and system rows do not count as turns.
    is_non_turn = f"{row_edit} = 'D' OR {row_edit} = 'K' AND startswith(role, 's')"
    n_turns = f"int(script >> {SCRIPT_BITS} = {AFTER_USER}) + part - int(part > own_part AND ({is_non_turn}))"
    steps_df = (
        search_df.where("portion < 0")
        .unionByName(spilled_df)
        .selectExpr("*", "int(shiftright(scripts, 8 * last_state) & 255) AS script")
        .selectExpr(
            "*",
            "script & 3 AS own_part",
            "explode(sequence(0, (script & 3) + (script >> 4 & 3))) AS part",
        )
        .selectExpr(
            "*",
            f"if(part = own_part, {row_edit}, 'I') AS edit",
            f"({n_turns}) % 2 = 1 AS is_answer",
        )
    )
    cost_expr = f"decode(edit, 'R', {costs.rerole}, 'D', {costs.delete}, 'I', {costs.insert}, 0)"
    return steps_df.selectExpr(
        f"CAST(conv_id AS {turns.select('conv_id').dtypes[0][1]}) AS conv_id",
        "8 * place + part AS step",
        "edit",
        f"{cost_expr} + if(edit IN ('K', 'R') AND fault = 'truncated', {costs.truncated}, 0) AS cost",
        *(f"if(edit = 'I', NULL, {name}) AS {name}" for name in ("role", "fault")),
        "if(edit = 'I', NULL, bigint(turn)) AS turn",
        "CASE edit WHEN 'D' THEN NULL WHEN 'K' THEN role ELSE if(is_answer, 'assistant', 'user') END AS new_role",
        "if(edit = 'I', '', string(text)) AS text",
        "edit <> 'I' AND is_illegal AS is_illegal",
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Apply the output of ``find_edits``, returning ``conv_id``, a zero-based ``turn``, ``role`` and ``text``.

    Turns of an oversized conversation are numbered in parallel across tasks.
    """
    # Wrap the id in a struct for null-safe equality.
    retained_df = edits.where("edit <> 'D'").selectExpr(
        "struct(conv_id) AS key", "step", "new_role AS role", "text"
    )
    return with_row_number(retained_df, ["key"], ["step"], "turn").select(
        "key.conv_id", "turn", "role", "text"
    )


def _concat_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes, bytes]]:
    """For each batch, yield every ``key`` with its concatenated ``edit`` codes and concatenated ``line`` values."""
    for batch in batches:
        runs = pc.run_end_encode(batch["key"])
        offsets = np.append(0, runs.run_ends)
        edit_codes, lines = (
            Ragged.of_bytes(batch[name]).joined(offsets).to_binary()
            for name in ("edit", "line")
        )
        yield from zip(
            runs.values.to_pylist(), edit_codes.to_pylist(), lines.to_pylist()
        )


def _compute_digest(
    key: str, runs: Iterator[tuple[str, bytes, bytes]]
) -> dict[str, str]:
    audit = bytearray()
    digest = hashlib.sha256()
    skip_bytes = 1
    for _, edit_codes, lines in runs:
        audit += edit_codes
        # Every line is prefixed with a newline; skip it on the first line.
        digest.update(lines[skip_bytes:])
        skip_bytes = 0 if lines else skip_bytes
    return {"key": key, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def _digest_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests = starmap(
        _compute_digest, groupby(_concat_by_key(batches), lambda run: run[0])
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def audit_edits(edits: DataFrame) -> DataFrame:
    """Summarize the faults and repairs from ``find_edits``, with one row per conversation.

    ``gaps`` counts missing turn numbers between the first and last turn. The result also has counts of each fault and
    of ``illegal`` role transitions, the total ``cost``, the edit codes as ``audit``, and ``repaired_sha256`` over one
    ``role:text`` line per repaired turn. Hashing is incremental, so only the one-letter code per row must fit in memory.
    """
    # Serialize the id as JSON to get a null-safe join key for any id type.
    keyed_df = edits.selectExpr("*", "to_json(array(conv_id)) AS key")
    counts_df = aggregate(
        keyed_df,
        ["key", "conv_id"],
        "if(count(turn) = 0, 0, try_subtract(max(turn), min(turn)) - (count(DISTINCT turn) - 1)) AS gaps",
        *(f"count_if(fault = '{fault}') AS {fault}" for fault in FAULTS),
        "count_if(is_illegal) AS illegal",
        "sum(cost) AS cost",
    )
    lines_df = keyed_df.selectExpr(
        "key", "step", "edit", r"binary('\n' || new_role || ':' || text) AS line"
    )
    sorted_df = lines_df.repartition("key").sortWithinPartitions("key", "step")
    digests_df = sorted_df.mapInArrow(
        _digest_stream, "key string, audit string, repaired_sha256 string"
    )
    return counts_df.join(digests_df.hint("merge"), "key").drop("key")
