"""Exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., "FS-Join", 2017).

Shingles are ordered globally by ascending frequency. This order is partitioned into evenly weighted fragments, which
split each document's shingle set into segments. The overlap between two documents is computed separately in each
fragment where both have a segment, and the partial counts are summed per pair.

Prefix and positional filtering (Xiao et al., "PPJoin", 2008) restrict candidates to pairs that share a rare shingle
early enough in the order to still reach the threshold. Identical sets are deduplicated before the join. Since the
output is connected components, already connected pairs are skipped. This keeps the cost linear for large
near-duplicate clusters without changing the result.

Texts generated from the same template share even their rarest shingles, so these filters prune none of their pairs.
Instead of enumerating those pairs, the sets are hash-partitioned into blocks. Each block pair computes its overlaps in
bulk, one fragment at a time, pruning a candidate as soon as the remaining fragments cannot supply the required overlap.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from zonelevy.functions.components import make_link_contractor
from zonelevy.llm.blocks import BLOCK_BYTES, DocumentBlocks
from zonelevy.llm.count_min import CountMinSketch
from zonelevy.llm.frames import (
    ROW_KEY_TYPE,
    Columns,
    join_results,
    deterministic_uniform,
    materialize_and_release,
    row_key,
    unique_column_name,
)
from zonelevy.llm.ragged import Ragged, offsets_from_lengths
from zonelevy.llm.words import Words, hash_windows, mix64
from zonelevy.operators.graph import connected_components
from zonelevy.operators.relational import aggregate, skew_join
from zonelevy.session import materialize

FRAGMENTS = 8
_SETS_SCHEMA = f"key {ROW_KEY_TYPE}, node long, size int, digest struct<high: long, low: long>, shared array<long>"
# Candidate pair budget per posting list member, shared by the list's unconnected sets. The rest is compared in blocks.
_EFFORT = 16
# Target shingles per block, maximum sets per block, and shingles per batch when computing overlaps.
SHINGLES_PER_BLOCK = 2**19
SETS_PER_BLOCK = 1024
_SHINGLES_AT_ONCE = 4096
# Broadcast the candidate IDs for up to this many pairs, to avoid segmenting and shuffling unrelated sets.
MOST_BROADCAST_IDS = 2_000_000


def _shingle_sets(texts: pa.Array, length: int) -> Ragged:
    """Return each text's distinct 64-bit shingle hashes. A text shorter than ``length`` words forms one shingle."""
    words = Words.between_spaces(texts, fold_ascii=True).hashes()
    shingles, is_complete = hash_windows(words, range(length))
    short_rows = np.flatnonzero((words.lengths > 0) & (words.lengths < length))
    padded = words.take(short_rows).padded(0, 0, length)
    shingles[words.bounds[short_rows]] = hash_windows(padded, range(length))[0][
        padded.bounds[:-1]
    ]
    is_complete[words.bounds[short_rows]] = True
    sets = _sorted_rows(words.holding(shingles).where(is_complete))
    is_first = np.ones(len(sets.values) + 1, bool)
    is_first[1:-1] = sets.values[1:] != sets.values[:-1]
    is_first[sets.bounds] = True
    return sets.where(is_first[:-1])


def _sorted_rows(rows: Ragged) -> Ragged:
    for row in np.split(rows.values, rows.bounds[1:-1]):
        row.sort()
    return rows


def _ordered_sets(
    docs: DataFrame, length: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return each document's unique ``node`` ID, set ``size`` and ``digest``, and ``shared`` shingles in global order.

    The high bits of a shingle ID encode its estimated frequency, so sorting by ID gives the global order. Shingles that
    the sketch proves unique to one document sort first and cannot overlap, so they are counted but not stored. A
    document with too many unique shingles cannot reach the threshold and gets an empty ``shared`` array.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    sketch = CountMinSketch(blocks, ceiling=2**31)

    def build_sets(block_id: int, block_docs: Columns, counters: pa.Table) -> Columns:
        sets = _shingle_sets(block_docs["text"], length)
        frequencies = sketch.estimate(sets.values, counters)
        can_link = 100 * sets.holding(frequencies > 1).sums() >= percent * sets.lengths
        keep_mask = (frequencies > 1) & np.repeat(can_link, sets.lengths)
        shared = sets.where(keep_mask)
        freq_bucket = (2 * np.log2(frequencies[keep_mask])).astype(np.int64)
        digest = [
            sets.holding(hashes).sums().view(np.int64)
            for hashes in (sets.values, mix64(sets.values))
        ]
        return {
            "key": block_docs["key"],
            "node": (block_id << 32) + np.arange(len(sets)),
            "size": sets.lengths,
            "digest": pa.StructArray.from_arrays(digest, ["high", "low"]),
            "shared": _sorted_rows(
                shared.holding(freq_bucket << 57 | (shared.values >> 7).view(np.int64))
            ).to_lists(),
        }

    counters = sketch.count(
        blocks, lambda block_docs: _shingle_sets(block_docs["text"], length).values
    )
    return materialize_and_release(blocks.read(build_sets, _SETS_SCHEMA, counters))


def _fragment_boundaries(sets: DataFrame, n_fragments: int) -> list[int]:
    """Compute fragment boundaries in the global order. They only affect load balancing, so estimates suffice."""
    sampled_shingles = sets.selectExpr(
        "shared[pmod(hash(node), size(shared))] AS shingle"
    )
    quantiles = sampled_shingles.approxQuantile(
        "shingle", [i / n_fragments for i in range(n_fragments)], 0.01
    )
    return [0, *sorted({int(quantile) for quantile in quantiles[1:]}), 2**63 - 1]


def _links_among(
    pairs: DataFrame, sets: DataFrame, cuts: list[int], percent: int
) -> DataFrame:
    """Filter materialized pairs ``a, b`` by the Jaccard threshold. ``sizes`` is the sum of a pair's set sizes."""
    can_broadcast = pairs.count() <= MOST_BROADCAST_IDS
    segment_exprs = ", ".join(
        f"filter(shared, s -> s >= {low}L AND s < {high}L)"
        for low, high in zip(cuts, cuts[1:])
    )

    def explode_segments(side: str) -> DataFrame:
        side_sets = sets.selectExpr(f"node AS {side}", "shared")
        candidate_sets = (
            side_sets.join(broadcast(pairs.select(side)), side, "semi")
            if can_broadcast
            else side_sets
        )
        segments = candidate_sets.selectExpr(
            side, f"posexplode(array({segment_exprs})) AS (fragment, of_{side})"
        )
        return segments.where(f"size(of_{side}) > 0")

    segment_pairs = pairs.join(explode_segments("a"), "a").join(
        explode_segments("b"), ["b", "fragment"]
    )
    partial_overlaps = segment_pairs.selectExpr(
        "a", "b", "sizes", "size(array_intersect(of_a, of_b)) AS overlap"
    )
    total_overlaps = aggregate(
        partial_overlaps, ["a", "b", "sizes"], "sum(overlap) AS overlap"
    )
    return materialize(
        total_overlaps.where(f"100 * overlap >= {percent} * (sizes - overlap)").select(
            "a", "b"
        )
    )


def _partial_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every pair of left and right rows by multiplying indicator matrices."""
    common = np.intersect1d(left.values, right.values)
    counts = np.zeros((len(left), len(right)), np.int64)
    sides = (side.where(np.isin(side.values, common)) for side in (left, right))
    sides = [side.holding(np.searchsorted(common, side.values)) for side in sides]
    for start in range(0, len(common), _SHINGLES_AT_ONCE):
        indicators = [
            np.zeros(
                (len(side), min(_SHINGLES_AT_ONCE, len(common) - start)), np.float32
            )
            for side in sides
        ]
        for matrix, side in zip(indicators, sides):
            chunk = side.where(
                (side.values >= start) & (side.values < start + _SHINGLES_AT_ONCE)
            )
            matrix[chunk.owners, chunk.values - start] = 1
        counts += (indicators[0] @ indicators[1].T).astype(np.int64)
    return counts


def _link_blocks(rows: pa.Table, cuts: list[int], percent: int) -> pa.Table:
    """Return links ``a, b`` that preserve the connectivity of the matches between two blocks, or within one block."""
    blocks = [
        rows.filter(rows["block"].to_numpy() == rows[name][0].as_py())
        for name in ("one", "other")
    ]
    nodes, sizes, components = (
        [block[name].to_numpy() for block in blocks]
        for name in ("node", "size", "component")
    )
    shingle_lists = (block["shared"].combine_chunks() for block in blocks)
    sets = [
        Ragged(side.flatten().to_numpy(), offsets_from_lengths(side.value_lengths()))
        for side in shingle_lists
    ]

    overlap_needed = -(
        -percent * np.add.outer(*sizes, dtype=np.int64) // (100 + percent)
    )
    is_candidate, remaining = np.not_equal.outer(*components), [
        side.lengths for side in sets
    ]
    for low, high in pairwise(cuts):
        is_candidate &= overlap_needed <= np.minimum.outer(*remaining)
        if not is_candidate.any():
            break
        segments = [
            side.where((side.values >= low) & (side.values < high)) for side in sets
        ]
        active_rows = [np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0)]
        overlap_needed[np.ix_(*active_rows)] -= _partial_overlaps(
            *map(Ragged.take, segments, active_rows)
        )
        remaining = [
            counts - segment.lengths for counts, segment in zip(remaining, segments)
        ]
    links = pa.record_batch(
        list(map(np.take, nodes, np.nonzero(is_candidate & (overlap_needed <= 0)))),
        ["a", "b"],
    )
    return pa.Table.from_batches(
        make_link_contractor(0)([links]) if len(links) else [links]
    ).rename_columns(["a", "b"])


def _links_in_blocks(
    members: DataFrame, sets: DataFrame, cuts: list[int], percent: int
) -> DataFrame:
    """Find links ``a, b`` among all pairs in a posting list that involve a set outside its main component.

    Each set is shuffled once for every block that its own block is paired with.
    """
    # Group each set by the main component of its longest posting list, and by whether it belongs to that component.
    groups = aggregate(
        members, ["node", "size", "component"], "max((n, main)).main AS main"
    )
    groups = groups.selectExpr("*", "struct(main, component = main AS is_main) AS home")
    n_blocks = f"ceil(greatest(sum(size) / {SHINGLES_PER_BLOCK}, count(*) / {SETS_PER_BLOCK})) AS n_blocks"
    block = "xxhash64(home, pmod(xxhash64(node), n_blocks)) AS block"
    assigned = skew_join(
        groups, aggregate(groups, ["home"], n_blocks), "home"
    ).selectExpr("node", "component", block)
    assigned = materialize(assigned)

    postings = members.join(assigned.drop("component"), "node")
    postings = aggregate(
        postings, ["shingle", "block"], "bool_or(component <> main) AS has_outsider"
    )
    joined = skew_join(
        postings.where("has_outsider").selectExpr("shingle", "block AS partner"),
        postings,
        "shingle",
    )
    block_pairs = joined.selectExpr(
        "least(block, partner) AS one", "greatest(block, partner) AS other"
    ).distinct()
    exploded_pairs = block_pairs.selectExpr(
        "*", "explode(array_distinct(array(one, other))) AS block"
    )
    df = skew_join(
        sets.select("node", "size", "shared").join(assigned, "node"),
        exploded_pairs,
        "block",
    )
    links = df.groupBy("one", "other").applyInArrow(
        lambda group: _link_blocks(group, cuts, percent), "a long, b long"
    )
    return materialize(links)


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of posting lists that have ``outsiders``: sets not in the largest (``main``) component."""
    assigned = members.select("shingle", "node", "size", "rest").join(
        components, "node", "left"
    )
    assigned = assigned.withColumn("component", coalesce("component", "node"))
    counts = aggregate(assigned, ["shingle", "component"], "count(*) AS n")
    totals = (
        "sum(n) AS n",
        "sum(n) - max(n) AS outsiders",
        "max((n, component)).component AS main",
    )
    return materialize(
        skew_join(
            assigned,
            aggregate(counts, ["shingle"], *totals).where("outsiders > 0"),
            "shingle",
        )
    )


def _merge_components(components: DataFrame, new_links: DataFrame) -> DataFrame:
    if new_links.isEmpty():
        return components
    links = components.toDF("a", "b").union(new_links)
    return materialize(connected_components(links, links.count()))


def _find_components(
    sets: DataFrame, distinct_nodes: DataFrame, percent: int, n_fragments: int
) -> DataFrame:
    """Return the ``component`` of each linked ``node`` among the distinct sets."""

    def may_link(remaining: str, other_size: str) -> str:
        return f"{100 + percent}L * {remaining} >= {percent}L * (size + {other_size})"

    def select_pairs(other_col: str, df: DataFrame) -> DataFrame:
        endpoints = (
            f"least(node, {other_col}.node) AS a",
            f"greatest(node, {other_col}.node) AS b",
        )
        return df.selectExpr(*endpoints, f"size + {other_col}.size AS sizes").distinct()

    cuts = _fragment_boundaries(sets, n_fragments)
    prefix_expr = (
        f"slice(shared, 1, size(shared) + 1 - int(({percent}L * size + 99) DIV 100))"
    )
    prefixes = sets.selectExpr(
        "node", "size", "size(shared) AS n_shared", f"{prefix_expr} AS prefix"
    )
    postings = (
        prefixes.join(distinct_nodes, "node", "semi")
        .selectExpr(
            "node", "size", "n_shared", "posexplode(prefix) AS (place, shingle)"
        )
        .selectExpr("shingle", "node", "size", "n_shared - place AS rest")
    )

    # A shingle's posting list holds the sets whose prefix contains it. The anchor is the set where it occurs earliest.
    anchor_expr = "min(struct(size - rest AS rarer, size, node, rest)) AS anchor"
    list_stats = aggregate(
        postings, ["shingle"], anchor_expr, "min(size) AS smallest", "count(*) AS n"
    ).where("n > 1")
    members = materialize(
        skew_join(postings, list_stats, "shingle").where(may_link("rest", "smallest"))
    )

    # First, compare each set with the anchor of its longest posting list. This connects most near-duplicates.
    anchor_candidates = members.where(
        f"node <> anchor.node AND {may_link('least(rest, anchor.rest)', 'anchor.size')}"
    )
    anchors = aggregate(
        anchor_candidates,
        ["node", "size"],
        "max(struct(n, anchor.node, anchor.size)) AS anchor",
    )
    anchor_pairs = materialize(select_pairs("anchor", anchors))
    links = _links_among(anchor_pairs, sets, cuts, percent)
    components = materialize(connected_components(links, links.count()))

    # Next, compare sets outside a list's main component with all its members, or a sample if there are many such sets.
    if (members := _unresolved_members(members, components)).isEmpty():
        return components
    sampled_members = members.where(
        deterministic_uniform("node") * col("outsiders") < _EFFORT
    )
    candidates = (
        members.where("component <> main")
        .join(
            sampled_members.selectExpr(
                "shingle", "struct(node, size, rest, component) AS other"
            ),
            "shingle",
        )
        .where(
            f"component <> other.component AND {may_link('least(rest, other.rest)', 'other.size')}"
        )
    )
    pairs = materialize(
        select_pairs("other", candidates).join(
            anchor_pairs, anchor_pairs.columns, "anti"
        )
    )
    components = _merge_components(components, _links_among(pairs, sets, cuts, percent))

    over_budget = members.where(f"outsiders > {_EFFORT}")
    if (
        over_budget.isEmpty()
        or (members := _unresolved_members(over_budget, components)).isEmpty()
    ):
        return components
    return _merge_components(components, _links_in_blocks(members, sets, cuts, percent))


def _compute_duplicate_groups(
    docs: DataFrame, shingle_size: int, percent: int, n_fragments: int, block_bytes: int
) -> DataFrame:
    """Return one row per distinct ``key``, with ``n_shingles``, ``component_id`` and ``is_first``."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be a percentage above 0.")
    sets = _ordered_sets(docs, shingle_size, percent, block_bytes)
    candidate_sets = sets.where("size(shared) > 0")
    unique_sets = materialize(
        aggregate(candidate_sets, ["digest"], "min(node) AS node")
    )
    components = _find_components(
        candidate_sets, unique_sets.select("node"), percent, n_fragments
    )

    by_digest = unique_sets.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = skew_join(
        candidate_sets.select("key", "digest").distinct(), by_digest, "digest"
    )
    canonical_keys = aggregate(
        members,
        ["component"],
        "min(struct(key.doc_id IS NULL AS nameless, key)).key AS first",
    )
    key_mapping = skew_join(members, canonical_keys, "component").select("key", "first")
    return (
        sets.selectExpr("key", "bigint(size) AS n_shingles")
        .distinct()
        .join(key_mapping, "key", "left")
        .withColumn("first", coalesce("first", "key"))
        .selectExpr(
            "key",
            "n_shingles",
            "first.doc_id AS component_id",
            "first = key AS is_first",
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    output: str = "group",
    n_fragments: int = FRAGMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``output.n_shingles``, ``output.component_id`` and ``output.is_first`` to every row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``percent``. Each component is identified by its smallest ``doc_id``,
    and that document is marked ``is_first``. Ties between different texts with that ID are broken by hash.

    A text shorter than ``shingle_size`` words forms one shingle. Null texts and texts without words have no shingles
    or links. Long texts are not truncated, and a task needs about 30 times the text's size in memory. Null IDs sort
    last, so a component ID is null only if all IDs in the component are null. Duplicate rows get the same result, and
    empty input produces empty output. ``n_fragments`` and ``block_bytes`` only affect how the work is partitioned.
    """
    return join_results(
        docs,
        row_key(),
        _compute_duplicate_groups(
            docs, shingle_size, percent, n_fragments, block_bytes
        ),
        output,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Return the first document of each component unchanged, deduplicating rows with the same ID and text."""
    key = unique_column_name(docs, "key")
    canonical_keys = (
        _compute_duplicate_groups(docs, shingle_size, percent, FRAGMENTS, BLOCK_BYTES)
        .where("is_first")
        .select("key")
        .toDF(key)
    )
    return (
        docs.withColumn(key, row_key())
        .join(canonical_keys, key, "semi")
        .dropDuplicates([key])
        .drop(key)
    )
