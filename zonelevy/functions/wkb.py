"""Decode well-known binary (WKB) into shapes, vectorized over Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from zonelevy.functions.segments import expand_counts, to_list_array
from zonelevy.functions.shapes import SHAPE_DDL

# WKB byte order flags, 2D polygon type codes, and field sizes in bytes.
BIG_ENDIAN, LITTLE_ENDIAN = 0, 1
POLYGON, MULTIPOLYGON = 3, 6
_HEADER, _COUNT, _POINT = 9, 4, 16


def _read_numbers(
    data: np.ndarray, offsets: np.ndarray, endian: np.ndarray, dtype: str
) -> np.ndarray:
    """Read one number at each byte offset, using the corresponding byte order."""
    values = np.ndarray(len(data) - 7, f"<{dtype}", data, strides=(1,))[offsets]
    return np.where(endian == BIG_ENDIAN, values.byteswap(), values)


def _parse_structure(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Parse all values in lockstep, reading one polygon header or ring per iteration.

    Returns a mask of well-formed values, and each record's row index, offset, byte order, count and ring flag.
    """
    endian = data[starts]
    is_multi = (endian <= LITTLE_ENDIAN) & (
        _read_numbers(data, starts + 1, endian, "u4") == MULTIPOLYGON
    )
    polygons_left = np.where(
        is_multi, _read_numbers(data, starts + 5, endian, "u4"), 1
    ).astype(np.int64)
    rings_left = np.zeros(len(starts), np.int64)
    cursor = starts + _HEADER * is_multi
    is_valid = cursor <= ends
    records = [np.empty((5, 0), np.int64)]
    rows = np.flatnonzero(is_valid & (polygons_left > 0))
    while len(rows):
        pos, is_ring = cursor[rows], rings_left[rows] > 0
        row_endian = endian[rows] = np.where(is_ring, endian[rows], data[pos])
        count = _read_numbers(
            data, np.where(is_ring, pos, pos + 5), row_endian, "u4"
        ).astype(np.int64)
        is_polygon = (row_endian <= LITTLE_ENDIAN) & (
            _read_numbers(data, pos + 1, row_endian, "u4") == POLYGON
        )
        cursor[rows] += np.where(is_ring, _COUNT + _POINT * count, _HEADER)
        is_valid[rows] = (is_ring | is_polygon) & (cursor[rows] <= ends[rows])
        rings_left[rows] = np.where(is_ring, rings_left[rows] - 1, count)
        polygons_left[rows] -= ~is_ring
        records.append([rows, pos, row_endian, count, is_ring])
        rows = rows[is_valid[rows] & (polygons_left[rows] + rings_left[rows] > 0)]
    return is_valid & (cursor == ends), np.hstack(records)


def read_shapes(values: pa.Array) -> pa.Array:
    """Decode each WKB value, returning null unless it is exactly one Polygon or MultiPolygon with finite points."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.append(
        np.frombuffer(data or b"", np.uint8), np.zeros(2 * _HEADER, np.uint8)
    )
    is_valid, records = _parse_structure(data, bounds[:-1], bounds[1:])

    records = records[:, is_valid[records[0]]]
    row, pos, endian, count, is_ring = records[:, np.argsort(records[1])]
    rings = np.flatnonzero(is_ring)
    polygons = np.flatnonzero(is_ring == 0)
    ring, point = expand_counts(count[rings])
    ring = rings[ring]
    x, y = (
        _read_numbers(
            data, pos[ring] + _COUNT + _POINT * point + offset, endian[ring], "f8"
        )
        for offset in (0, 8)
    )
    is_valid[row[ring[~(np.isfinite(x) & np.isfinite(y))]]] = False

    nested = to_list_array(
        count[polygons],
        to_list_array(count[rings], pa.StructArray.from_arrays([x, y], ("x", "y"))),
    )
    shapes = to_list_array(np.bincount(row[polygons], minlength=len(values)), nested)
    return shapes.take(pa.array(np.arange(len(values)), mask=~is_valid))


def shape_from_wkb(wkb: Column | str) -> Column:
    """Decode a WKB column into shapes, returning null for missing or malformed values. Geometry is not validated."""
    return arrow_udf(read_shapes, SHAPE_DDL)(wkb)
