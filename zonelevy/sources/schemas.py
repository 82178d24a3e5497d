"""Schemas for the input tables and for the output tables consumed by downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from zonelevy.functions.shapes import SHAPE_DDL
from zonelevy.functions.text import quoted

_FEED_TIMESTAMPS_SCHEMA = "edited_at timestamp_ntz, received_at timestamp_ntz"

INPUT_SCHEMAS = {
    "parcels": f"object_id bigint, pid string, geom {SHAPE_DDL}, edited_on date",
    "zones": f"zone_id bigint, layer string, code string, descrip string, valid_from date, valid_to date, geom {SHAPE_DDL}",
    "accounts": "pid string, aan string, tax_confirm string, tax_no string",
    "relations": "pid string, related_pid string, rel_name string, created_on date",
    "parcel_master": "pid string, start_date date",
    "account_points": "point_id bigint, aan string, x double, y double",
    "exemptions": "aan string",
    "manual_lists": "list_name string, pid string, aan string, code string",
    "parcel_edits": f"edit_id bigint, object_id bigint, op string, pid string, wkb binary, {_FEED_TIMESTAMPS_SCHEMA}",
    "account_edits": f"edit_id bigint, pid string, aan string, op string, tax_confirm string, {_FEED_TIMESTAMPS_SCHEMA}",
    "streets": "street_id bigint, from_node bigint, to_node bigint, x1 double, y1 double, x2 double, y2 double",
    "hydrants": "hydrant_id bigint, fire_flag string, installed_on date, retired_on date, x double, y double",
}
FINAL_SCHEMA = "pid string, aan string, code string"
ROLL_SCHEMA = f"{FINAL_SCHEMA}, tax_year int, updated timestamp_ntz"

# Source types that can be cast losslessly to each expected type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a table does not have the expected columns, types or field widths."""


def conform(
    df: DataFrame, schema: str, table_name: str, keep_extra_columns: bool = False
) -> DataFrame:
    """Select and cast the schema's columns, in order. Raises ``SchemaError`` listing all missing or mistyped ones."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if errors:
        raise SchemaError(f"In table {table_name}, {'; '.join(errors)}.")
    if df.dtypes == list(expected_types.items()):
        return df
    extra_columns = [
        quoted(column)
        for column in df.columns
        if keep_extra_columns and column.lower() not in expected_types
    ]
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in expected_types.items()
        ),
        *extra_columns,
    )
