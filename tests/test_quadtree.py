"""Tests that spatial joins stay correct and limit candidate pairs on skewed data (a dense town among large farms)."""

import random
from collections import Counter
from datetime import date

import pytest

from tests.support import to_multiset, box, make_df, write_inputs, make_zone
from zonelevy.config import CURRENT_SEASON
from zonelevy.operators import predicates, proximity, regions
from zonelevy.operators.quadtree import CELL_KEY, CROWDED, EMPTY_QUADTREE, Quadtree
from zonelevy.plans import quality

BOXES_SCHEMA = "id int, tile_x bigint, tile_y bigint, xmin double, ymin double, xmax double, ymax double"
ONE_LAYER = CURRENT_SEASON.with_layers("bid")
# (xmin, ymin, side length) of 900 town lots and the 4,095 farms around them.
DENSE_LOTS = [(32_000 + n % 30 * 2, 32_000 + n // 30 * 2, 2) for n in range(900)]
SPARSE_LOTS = [
    (n % 64 * 1000, n // 64 * 1000, 1000) for n in range(4096) if n != 32 * 64 + 32
]
ALL_LOTS = list(enumerate(DENSE_LOTS + SPARSE_LOTS))
MAX_PAIRS_PER_KEY = (2 * CROWDED) ** 2


def pairs_per_key(left_df, right_df, quadtree: Quadtree) -> list[int]:
    left_counts, right_counts = (
        to_multiset(quadtree.place(df), *CELL_KEY) for df in (left_df, right_df)
    )
    return [n * right_counts[key] for key, n in left_counts.items()]


@pytest.fixture
def busiest_key(monkeypatch):
    """Spy on tile joins and return a function that reports the maximum candidate pairs per join key.

    It returns the maximum across all recorded joins, and the maximum for the first join without quadtree splitting.
    """
    original_join, calls = regions.join_on_tile, []

    def record_join(
        left, right, condition="true", how="inner", cells=EMPTY_QUADTREE, **kwargs
    ):
        calls.append((left, right, cells))
        return original_join(left, right, condition, how, cells, **kwargs)

    def get_max_pairs() -> tuple[int, int]:
        max_per_join = (
            max(pairs_per_key(left, right, quadtree)) for left, right, quadtree in calls
        )
        return max(max_per_join), max(pairs_per_key(*calls[0][:2], EMPTY_QUADTREE))

    for module in (regions, predicates, proximity):
        monkeypatch.setattr(module, "join_on_tile", record_join)
    return get_max_pairs


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    """Write inputs in which every lot and farm has an account, an account point inside it and a centred zone."""
    return write_inputs(
        tmp_path_factory.mktemp("country"),
        parcels=[
            (n, str(n), box(x, y, x + side, y + side)) for n, (x, y, side) in ALL_LOTS
        ],
        zones=[
            make_zone(
                n,
                "bid",
                "B000",
                box(x + side / 8, y + side / 8, x + side * 7 / 8, y + side * 7 / 8),
            )
            for n, (x, y, side) in ALL_LOTS
        ],
        accounts=[(str(n), f"a{n}") for n, _ in ALL_LOTS],
        account_points=[
            (n, f"a{n}", x + side / 8, y + side / 2) for n, (x, y, side) in ALL_LOTS
        ],
    )


def assert_hot_key_is_split(get_max_pairs):
    split_pairs, unsplit_pairs = get_max_pairs()
    assert split_pairs <= MAX_PAIRS_PER_KEY < len(DENSE_LOTS) ** 2 <= unsplit_pairs


def test_point_in_parcel_join_splits_hot_key(spark, country, busiest_key):
    audit_df = quality.point_parcel_audit(spark, country)
    assert to_multiset(audit_df, "point_id", "status", "object_id") == {
        (n, "ON_OWN", n): 1 for n, _ in ALL_LOTS
    }
    assert_hot_key_is_split(busiest_key)


def test_nearby_segments_join_splits_hot_key(spark, busiest_key):
    points_df = make_df(
        spark,
        "id int, x double, y double",
        [(n, x + side / 2, y + 0.25) for n, (x, y, side) in ALL_LOTS],
    )
    streets_df = make_df(
        spark, "streets", [(n, 0, 0, x, y, x + side, y) for n, (x, y, side) in ALL_LOTS]
    )
    result_df = proximity.join_nearby_segments(points_df, streets_df, 0.25)
    assert to_multiset(result_df, "id", "street_id", "distance") == {
        (n, n, 0.25): 1 for n, _ in ALL_LOTS
    }
    assert_hot_key_is_split(busiest_key)


def test_intersecting_boxes_of_any_size_are_joined_exactly_once(spark):
    rng = random.Random(8)

    def make_boxes(first_id: int) -> list[tuple]:
        corners = [(rng.randrange(100), rng.randrange(100)) for _ in range(400)] + [
            (50, 50)
        ] * 200
        bounds = [
            (x, y, x + rng.choice([0, 1, 3]), y + rng.choice([0, 1, 3]))
            for x, y in corners
        ]
        bounds += [(-1e12, -1e12, 1e12, 1e12), (0, 40, 100, 40)]
        return [(first_id + n, 0, 0, *bbox) for n, bbox in enumerate(bounds)]

    left, right = make_boxes(0), make_boxes(1000)
    expected = Counter(
        (a[0], b[0])
        for a in left
        for b in right
        if a[3] <= b[5] and b[3] <= a[5] and a[4] <= b[6] and b[4] <= a[6]
    )
    input_dfs = make_df(spark, BOXES_SCHEMA, left), make_df(spark, BOXES_SCHEMA, right)
    quadtree = Quadtree.fit(*input_dfs)
    join_condition = "a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax"
    assert len(quadtree.levels) > 1
    assert (
        to_multiset(
            regions.join_on_tile(*input_dfs, join_condition, cells=quadtree).select(
                "a.id", "b.id"
            )
        )
        == expected
    )


def test_mutually_overlapping_boxes_are_not_replicated(spark):
    boxes_df = make_df(
        spark, BOXES_SCHEMA, [(n, 0, 0, n / 1000, n / 1000, 5, 5) for n in range(500)]
    )
    assert pairs_per_key(boxes_df, boxes_df, Quadtree.fit(boxes_df, boxes_df)) == [
        500**2
    ]
