"""Tests for finding candidate pairs of nearby segments."""

import numpy as np
import pytest

from zonelevy.functions import segments


def random_segments(n: int) -> np.ndarray:
    """Generate short segments with integer endpoints and non-negative dx and dy, at a density independent of ``n``."""
    rng = np.random.default_rng(n)
    starts = rng.integers(-3 * int(n**0.5), 3 * int(n**0.5), (2, n))
    return np.vstack([starts, starts + rng.integers(0, 4, (2, n))]).astype(float)


@pytest.mark.parametrize("margin", [0.0, 1.0])
def test_each_candidate_pair_in_large_shape_is_found_once(margin):
    lines = random_segments(3000)
    row_ids = np.repeat([0, 1, 3], [1400, 100, 1500])
    lines[3, ::100] += 150
    bbox_min = np.minimum(lines[:2], lines[2:])
    bbox_max = np.maximum(lines[:2], lines[2:]) + margin
    starts_before_end = (bbox_min[:, :, None] <= bbox_max[:, None, :]).all(axis=0)
    expected = np.argwhere(
        np.triu(
            starts_before_end & starts_before_end.T & (row_ids[:, None] == row_ids), 1
        )
    )
    actual = np.sort(
        np.hstack(list(segments.find_candidate_pairs(row_ids, lines, margin))), axis=0
    )
    assert sorted(actual.T.tolist()) == expected.tolist()


def test_large_shape_needs_few_comparisons_per_segment(monkeypatch):
    pair_counts, original_chunks = [], segments.chunks
    monkeypatch.setattr(
        segments,
        "chunks",
        lambda pairs, limit: pair_counts.append(pairs.sum())
        or original_chunks(pairs, limit),
    )
    list(
        segments.find_candidate_pairs(
            np.zeros(40_000, np.int64), random_segments(40_000)
        )
    )
    assert sum(pair_counts) < 5 * 40_000
