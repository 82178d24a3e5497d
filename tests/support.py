"""Helpers for building test tables and geometries and for comparing results."""

import os
import struct
import tracemalloc
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonelevy.definitions import SqlDefinitions
from zonelevy.functions.segments import shapes_to_arrow
from zonelevy.sources.schemas import INPUT_SCHEMAS

SHAPE_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)


def sample_data_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def ring(*points):
    return [*points, points[0]]


def box_ring(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def polygon(*points):
    return [[ring(*points)]]


def box(west, south, east, north):
    return [[box_ring(west, south, east, north)]]


def make_square_with_holes(n_across: int, n_corners: int) -> tuple[pa.Array, float]:
    """Return an Arrow array holding one square with ``n_across`` by ``n_across`` round holes, and its area."""
    angles = 2 * np.pi * (np.arange(n_corners + 1) % n_corners) / n_corners
    hole = 50 + 40 * np.array([np.cos(angles), np.sin(angles)]).T
    holes = [
        hole + (100 * i + j / 16, 100 * j)
        for i in range(n_across)
        for j in range(n_across)
    ]
    side = 100.0 * n_across
    hole_area = 800 * n_corners * np.sin(angles[1])
    return (
        shapes_to_arrow([[[np.array(box_ring(0, 0, side, side)), *holes]]]),
        side**2 - len(holes) * hole_area,
    )


def encode_wkb(shape, byte_order="<", multi=None):
    """Encode a shape as WKB: a Polygon if it has exactly one part, else a MultiPolygon. ``multi`` overrides this."""

    def pack_header(geometry_type, count):
        return struct.pack(f"{byte_order}BII", byte_order == "<", geometry_type, count)

    def encode_polygon(rings):
        body = (
            struct.pack(
                f"{byte_order}I{2 * len(r)}d",
                len(r),
                *(v for point in r for v in point),
            )
            for r in rings
        )
        return pack_header(3, len(rings)) + b"".join(body)

    multi = len(shape) != 1 if multi is None else multi
    return (pack_header(6, len(shape)) if multi else b"") + b"".join(
        map(encode_polygon, shape)
    )


def make_edit_row(edit_id, day_offset, op, **fields):
    """Build a change feed row, edited and received ``day_offset`` days after the snapshot."""
    timestamp = datetime(2026, 7, 6) + timedelta(days=day_offset)
    return {
        "edit_id": edit_id,
        "op": op,
        "edited_at": timestamp,
        "received_at": timestamp,
    } | fields


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_zone(zone_id, layer, code, geom, **fields):
    return {"zone_id": zone_id, "layer": layer, "code": code, "geom": geom} | fields


def write_inputs(folder: Path, base_dir: Path | None = None, **tables) -> str:
    """Write all input tables as Parquet, appending the given rows to those read from ``base_dir``, if set."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, ()))
        if base_dir:
            table = pa.concat_tables(
                [pq.read_table(base_dir / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, rounding floats to six decimal places."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(round(v, 6) if isinstance(v, float) else v for v in row)
        for row in selected_df.collect()
    )


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_peak_memory_mb(func, *args) -> tuple:
    """Call ``func`` and return its result and the peak memory allocated by Python and NumPy, in MiB."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-7, err_msg=name
        )


class SqlResults:
    """Runs the SQL definitions in DuckDB against a folder of input tables, materializing each result once."""

    def __init__(self, folder: str):
        self.definitions = SqlDefinitions()
        self.database = duckdb.connect()
        self.computed = set()
        for name in INPUT_SCHEMAS:
            self.database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def __getitem__(self, name: str) -> pa.Table:
        self._compute(name)
        return self.database.table(name).to_arrow_table()

    def _compute(self, name: str) -> None:
        if name not in self.computed:
            for dependency in self.definitions.reads(name):
                self._compute(dependency)
            self.database.execute(
                f"CREATE TABLE {name} AS {self.definitions.statement(name, self.computed)}"
            )
            self.computed.add(name)
