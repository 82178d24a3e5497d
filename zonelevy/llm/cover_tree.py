"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, 2006), with dual-tree traversal.

Each node is a ball centred on one of its vectors. Its children cover it with balls of half the radius, whose centres
are further apart than that radius, and the first child shares the parent's centre. A node pair is pruned if the gap
between the balls exceeds the distance threshold, and accepted if they lie entirely within that distance of each other.
Only the remaining pairs are expanded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from zonelevy.llm.ragged import offsets_from_lengths, concat_ranges

# Dot-product distances are accurate to about 1e-8. Bounds are padded so that only cosines decide borderline cases.
DISTANCE_TOLERANCE = 1e-6
# Nodes up to this size have their vectors as direct children, since one matrix product tests them all.
_LEAF_SIZE = 16
_NODES_PER_BATCH = 128


def cosine_to_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """Node ``i`` covers ``count[i]`` vectors in ``order`` starting at ``start[i]``; the first is its centre.

    Its children are the ``n_children[i]`` nodes starting at ``child[i]``. A leaf is its own child. Node 0 is the root.
    """

    order: np.ndarray
    start: np.ndarray
    count: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    n_children: np.ndarray


def _assign_centres(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each vector to the first centre within ``radius``, or make it a new centre if there is none."""
    centres = np.full(len(vectors), -1)
    while len(uncovered := np.flatnonzero(centres < 0)):
        within_radius = (
            vectors[uncovered[:_NODES_PER_BATCH]] @ vectors[uncovered].T
            >= 1 - radius**2 / 2
        )
        for candidate, is_neighbour in zip(uncovered, within_radius):
            if centres[candidate] < 0:
                neighbours = uncovered[is_neighbour]
                centres[neighbours[centres[neighbours] < 0]] = centres[candidate] = (
                    candidate
                )
    return centres


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    """Build a cover tree from one or more unit vectors."""
    order = np.arange(len(vectors))
    spans = [(0, len(vectors))]
    nodes = []
    for node, (start, count) in enumerate(spans):
        if count == 1:
            nodes.append((start, count, 0.0, node, 1))
            continue
        members = order[start : start + count]
        radius = cosine_to_distance((vectors[members] @ vectors[members[0]]).min())
        centres = np.arange(count)
        if count > _LEAF_SIZE and radius > DISTANCE_TOLERANCE:
            # Skip levels at which the node would not split.
            centres = _assign_centres(
                vectors[members],
                2 ** np.floor(np.log2(radius - DISTANCE_TOLERANCE / 2)),
            )
        members[:] = members[np.argsort(centres, kind="stable")]
        sizes = np.unique(centres, return_counts=True)[1]
        nodes.append(
            (start, count, radius + DISTANCE_TOLERANCE, len(spans), len(sizes))
        )
        spans += zip((start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist())
    return CoverTree(order, *map(np.array, zip(*nodes)))


def _get_children(tree: CoverTree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the children of ``nodes`` and the index of each child's parent within ``nodes``."""
    return concat_ranges(tree.child[nodes], tree.n_children[nodes]), np.repeat(
        np.arange(len(nodes)), tree.n_children[nodes]
    )


def find_linked_node_pairs(
    left: CoverTree,
    left_vectors: np.ndarray,
    right: CoverTree,
    right_vectors: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs covering exactly the vector pairs with cosine >= ``threshold``, each once."""
    max_dist = cosine_to_distance(threshold)
    l_centres = left_vectors[left.order[left.start]]
    r_centres = right_vectors[right.order[right.start]]
    # Augment the centres so that a dot product is negative exactly when the gap between two balls exceeds max_dist.
    a = left.radius + max_dist / 2 + DISTANCE_TOLERANCE
    b = right.radius + max_dist / 2 + DISTANCE_TOLERANCE
    l_balls = np.column_stack([l_centres, a, (a * a - 1) / 2, np.ones(len(a))])
    r_balls = np.column_stack([r_centres, b, np.ones(len(b)), (b * b - 1) / 2])

    stack = [(np.zeros(1, int), np.zeros(1, int), np.ones((1, 1), bool))]
    while stack:
        l_parents, r_parents, expand_mask = stack.pop()
        children, parents = _get_children(left, l_parents)
        # Balls of similar radius have similar candidates, so batching by radius keeps the next level's matrices small.
        by_radius = np.argsort(left.radius[children], kind="stable")
        for batch in np.split(
            by_radius, range(_NODES_PER_BATCH, len(children), _NODES_PER_BATCH)
        ):
            rows, candidate_mask = children[batch], expand_mask[parents[batch]]
            active_parents = np.flatnonzero(candidate_mask.any(axis=0))
            cols, col_parents = _get_children(right, r_parents[active_parents])
            margins = l_balls[rows] @ r_balls[cols].T
            i, j = np.divmod(np.flatnonzero(margins >= 0), len(cols))
            is_candidate = candidate_mask[i, active_parents[col_parents[j]]]
            (rows, i), (cols, j) = (
                np.unique(nodes[idx[is_candidate]], return_inverse=True)
                for nodes, idx in ((rows, i), (cols, j))
            )
            cosines = (l_centres[rows] @ r_centres[cols].T)[i, j]
            radii = left.radius[rows[i]] + right.radius[cols[j]]
            linked = np.where(
                radii > 0,
                cosine_to_distance(cosines) + radii + DISTANCE_TOLERANCE < max_dist,
                cosines >= threshold,
            )
            if linked.any():
                yield rows[i[linked]], cols[j[linked]]
            unresolved = np.zeros((len(rows), len(cols)), bool)
            unresolved[i, j] = ~linked & (radii > 0)
            if (rows_to_expand := unresolved.any(axis=1)).any():
                stack.append((rows[rows_to_expand], cols, unresolved[rows_to_expand]))


class LinkCounter:
    """Aggregates links between ranges of weighted points, such as nodes in tree order, without enumerating pairs."""

    def __init__(self, weights: np.ndarray):
        self._weight_before = offsets_from_lengths(weights)
        self._leaders = np.arange(len(weights))
        # Difference arrays: adding at the start of a range and subtracting at its end updates every point in it.
        self._credit_steps, self._chain_steps = np.zeros(
            (2, len(weights) + 1), np.int64
        )

    def add(
        self,
        starts: np.ndarray,
        counts: np.ndarray,
        other_starts: np.ndarray,
        other_counts: np.ndarray,
    ) -> None:
        """Link all points in each range to all points in the other range, accumulating weight only for the former."""
        weights = (
            self._weight_before[other_starts + other_counts]
            - self._weight_before[other_starts]
        )
        for deltas, first, amount in (
            (self._credit_steps, starts, weights),
            (self._chain_steps, starts + 1, 1),
        ):
            np.add.at(deltas, first, amount)
            np.subtract.at(deltas, starts + counts, amount)
        self._unite(starts, other_starts)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's total neighbour weight and the lowest index in its connected component."""
        linked_to_prev = np.flatnonzero(np.cumsum(self._chain_steps))
        self._unite(linked_to_prev - 1, linked_to_prev)
        return np.cumsum(self._credit_steps[:-1]), self._leaders

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        roots = self._leaders
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]
