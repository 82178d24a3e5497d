"""Relational building blocks that stay distributed under heavy key skew."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from zonelevy.functions.text import SEPARATOR

COPIES_PER_TASK = 10_000
SIDES = ("old", "new")


def aggregate(df: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Group by ``keys`` and aggregate, with both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, expressions))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def text_column(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single string column from the given values."""
    return spark.createDataFrame(pa.table({name: pa.array(list(values), pa.string())}))


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not true of a side just
    grouped or joined on the same key. A redundant hash in the join key forces both sides to shuffle, unless one is
    small enough to broadcast. In non-inner joins, only the left side may be skewed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # The seed makes consecutive joins on the same key hash differently.
    hash_expr = f"hash({', '.join(keys)}, '{how} {len(left.columns)}') AS join_hash"
    joined = left.selectExpr("*", hash_expr).join(
        right.selectExpr("*", hash_expr), [*keys, "join_hash"], how
    )
    return joined.drop("join_hash")


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join two DataFrames when the right side may also be skewed.

    Spark splits only the left side of a skewed left outer join, but both sides of an inner join.
    """
    return union_all(
        [
            skew_join(left, right, key),
            skew_join(left, right.select(key).distinct(), key, "anti"),
        ]
    )


def broadcast_if_small(df: DataFrame, bytes_per_row: int) -> DataFrame | None:
    """Return ``df`` with a broadcast hint if it fits Spark's broadcast threshold, else ``None``. Counts the rows."""
    setting = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold_bytes = int(number) * 1024 ** ("", *"kmgtp").index(unit)
    return (
        broadcast(df)
        if threshold_bytes > 0 and df.count() * bytes_per_row <= threshold_bytes
        else None
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Large counts are spread across tasks."""
    return (
        df.selectExpr(
            "*", f"explode(sequence({count_col}, 1, -{COPIES_PER_TASK})) AS copies_left"
        )
        .hint("rebalance")
        .selectExpr(
            "*",
            f"explode(array_repeat(0, int(least(copies_left, {COPIES_PER_TASK})))) AS copy",
        )
        .drop(count_col, "copies_left", "copy")
    )


def concat_sorted_values(
    df: DataFrame, key: str, value_expr: str, output_col: str, count_expr: str = "1"
) -> DataFrame:
    """Concatenate each key's values in ascending order into a comma-separated string.

    The aggregate ``count_expr`` sets how often each value is repeated. Values are counted, then sorted and
    concatenated per prefix, which is long enough to spread sequential IDs across groups. The final step for a hot key
    then only concatenates presorted chunks, the minimum work needed to produce its single output row.
    """

    def concat_sql(sort_col: str) -> str:
        return f"array_join(sort_array(collect_list(struct({sort_col}, text))).text, '{SEPARATOR}')"

    value_counts = aggregate(
        df, [key, f"{value_expr} AS value"], f"int({count_expr}) AS times"
    )
    repeated_values = value_counts.selectExpr(
        "*", f"repeat(value || '{SEPARATOR}', times - 1) || value AS text"
    )
    chunks = aggregate(
        repeated_values,
        [key, "left(value, 5) AS lead"],
        f"{concat_sql('value')} AS text",
    )
    return aggregate(chunks, [key], f"{concat_sql('lead')} AS {output_col}")


def pivot_versions(df: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Pivot each key's ``old`` and ``new`` rows on ``side`` into ``old_<column>`` and ``new_<column>``."""
    pivot_exprs = (
        f"max({column}) FILTER (WHERE side = '{side}') AS {side}_{column}"
        for column in value_cols
        for side in SIDES
    )
    return aggregate(df, keys, *pivot_exprs)


def union_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two versions of a table, adding a ``side`` column that identifies each row's version."""
    return union_all(
        [old.selectExpr("'old' AS side", "*"), new.selectExpr("'new' AS side", "*")]
    )
