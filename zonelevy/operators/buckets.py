"""Join tables that are bucketed by the join key, without reshuffling them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonelevy.operators.keys import Keys
from zonelevy.operators.relational import skew_join


@dataclass(frozen=True)
class Bucketed:
    """A bucketed table: ``rows`` holds all rows, and ``in_buckets`` excludes those with ``hot`` keys.

    Each bucket is read by a single task and Spark cannot split it, so keys that would skew it are stored separately.
    """

    rows: DataFrame
    in_buckets: DataFrame
    hot: Keys

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Bucketed":
        """Apply a filter or projection, which may rename the bucket key but must not change its values."""
        return Bucketed(func(self.rows), func(self.in_buckets), self.hot)


Table = DataFrame | Bucketed


def all_rows(table: Table) -> DataFrame:
    """Return all rows of a bucketed or unbucketed table."""
    return table.rows if isinstance(table, Bucketed) else table


def bucket_join(left: Table, right: Table, key: str) -> DataFrame:
    """Inner join two tables without shuffling the bucketed sides. Hot keys go through a separate skew join.

    An unbucketed table joined to a bucketed one must have no hot keys of its own.
    """
    if isinstance(left, DataFrame) and isinstance(right, DataFrame):
        return skew_join(left, right, key)
    left, right = (
        side if isinstance(side, Bucketed) else Bucketed(side, side, Keys([]))
        for side in (left, right)
    )
    joined = left.in_buckets.join(right.in_buckets, key)
    hot_keys = left.hot | right.hot
    if hot_keys.is_empty:
        return joined
    return joined.unionByName(
        skew_join(
            hot_keys.filter(left.rows, key), hot_keys.filter(right.rows, key), key
        )
    )
