"""Tests for decoding well-known binary (WKB). The corrupt values are synthetic."""

import struct
from math import inf

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import box, box_ring, polygon, encode_wkb
from zonelevy.functions.wkb import read_shapes

SQUARE = box(0, 0, 1, 1)
MULTIPOLYGON_WITH_HOLE = [
    [box_ring(0, 0, 10, 10), box_ring(2, 2, 4, 4)],
    [box_ring(20, 0, 21, 1)],
]


def read_shape(data):
    """Decode one WKB value and assert that it does not affect adjacent values in the batch."""
    before, shape, after = read_shapes(
        pa.array([b"", encode_wkb(SQUARE), data, encode_wkb(SQUARE, ">")])[1:]
    ).to_pylist()
    assert before == after and len(before[0][0]) == 5
    assert read_shapes(pa.array([data], pa.binary())).to_pylist() == [shape]
    return shape


def decoded(data):
    shape = read_shape(data)
    return shape and [
        [[(point["x"], point["y"]) for point in ring] for ring in rings]
        for rings in shape
    ]


@pytest.mark.parametrize("shape", [SQUARE, MULTIPOLYGON_WITH_HOLE, [], [[]], [[[]]]])
@pytest.mark.parametrize("order", "<>")
def test_shapes_round_trip_through_wkb(shape, order):
    assert (
        decoded(encode_wkb(shape, order))
        == decoded(encode_wkb(shape, order, multi=True))
        == shape
    )


def test_multipolygon_supports_mixed_byte_orders():
    assert (
        decoded(
            struct.pack("<BII", 1, 6, 2)
            + encode_wkb(SQUARE, ">")
            + encode_wkb(SQUARE, "<")
        )
        == SQUARE + SQUARE
    )


@pytest.mark.parametrize(
    "data",
    [
        None,
        encode_wkb(SQUARE) + b"\0",
        b"\2" + encode_wkb(SQUARE)[1:],
        struct.pack("<BIdd", 1, 1, 0, 0),
        struct.pack("<BII", 1, 1003, 0),
        struct.pack("<BII", 1, 6, 1) + encode_wkb(SQUARE, multi=True),
        struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1),
        encode_wkb(polygon((0, 0), (inf, 0), (1, 1))),
    ],
)
def test_invalid_or_unsupported_wkb_decodes_to_null(data):
    assert read_shape(data) is None


def test_truncated_wkb_decodes_to_null():
    wkb = encode_wkb(MULTIPOLYGON_WITH_HOLE)
    assert all(read_shape(wkb[:length]) is None for length in range(len(wkb)))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.integers(0, 60), st.binary(min_size=1, max_size=8))
def test_corrupt_wkb_never_raises(offset, random_bytes):
    wkb = encode_wkb(MULTIPOLYGON_WITH_HOLE)
    read_shape(wkb[:offset] + random_bytes + wkb[offset + len(random_bytes) :])
