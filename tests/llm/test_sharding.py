import heapq
import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_output
from zonelevy.llm.sharding import assign_shards, assign_to_least_loaded


def reference_greedy_assignment(loads: list[tuple[int, int]], sizes) -> Counter:
    groups_per_shard = Counter()
    for size in sizes:
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        groups_per_shard[shard] += 1
    return groups_per_shard


@given(
    st.lists(st.integers(0, 500), min_size=1, max_size=5),
    st.integers(0, 20),
    st.integers(1, 300),
)
def test_bulk_assignment_matches_sequential_greedy_assignment(
    initial_loads, size, count
):
    actual_loads = sorted((load, shard) for shard, load in enumerate(initial_loads))
    expected_loads = list(actual_loads)
    assert assign_to_least_loaded(
        actual_loads, size, count
    ) == reference_greedy_assignment(expected_loads, [size] * count)
    assert sorted(actual_loads) == sorted(expected_loads)


def test_shard_loads_match_sequential_greedy_assignment(spark):
    rng = random.Random(1)
    texts = [rng.choice("abcdefgh") * rng.randrange(1, 40) for _ in range(600)] + [
        "hot"
    ] * 300
    rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate(texts + [f"{n:07}" for n in range(200)])
    ] + EDGE_CASE_ROWS
    actual = collect_output(
        assign_shards(documents(spark, rows), 7, length("text"), col("text")), "place"
    )
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)

    group_sizes = Counter()
    loads = Counter()
    slots = defaultdict(list)
    positions_by_text = defaultdict(list)
    for _, text, assignment in actual:
        group_sizes[text] += len(text or "")
        loads[assignment["shard"]] += len(text or "")
        slots[assignment["shard"]].append(assignment["slot"])
        positions_by_text[text].append((assignment["shard"], assignment["slot"]))
    expected = [(0, shard) for shard in range(7)]
    reference_greedy_assignment(expected, sorted(group_sizes.values(), reverse=True))
    assert loads == {shard: load for load, shard in expected}
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        max(positions) == (min(positions)[0], min(positions)[1] + len(positions) - 1)
        for positions in positions_by_text.values()
    )
