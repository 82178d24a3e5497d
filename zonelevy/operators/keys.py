"""Filter tables by a set of key values, scanning as little data as possible."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from zonelevy.functions.text import isin_sql, quoted
from zonelevy.operators.relational import skew_join, text_column
from zonelevy.session import materialize

MOST_PUSHED_KEYS = 1_000


class Keys:
    """A set of pids or account numbers, given as a list or a single-column DataFrame. ``None`` means all keys.

    A small set becomes a predicate that is pushed down to Parquet statistics and Bloom filters. A large one would
    hit most row groups anyway, so it stays on the cluster and is joined. Null is never a member.
    """

    def __init__(self, values: Iterable[str] | DataFrame | None = None):
        self._listed = self._table = None
        if isinstance(values, DataFrame):
            self._listed = Keys.if_few(values)._listed
            if self._listed is None:
                self._table = materialize(values.dropna().distinct())
        elif values is not None:
            self._listed = sorted(set(values) - {None})

    @classmethod
    def if_few(cls, values: DataFrame) -> "Keys":
        """Return the values if few enough to push down, otherwise all keys. Use to prefilter before joining to them."""
        collected = values.dropna().distinct().limit(MOST_PUSHED_KEYS + 1).collect()
        return cls(
            [value for (value,) in collected]
            if len(collected) <= MOST_PUSHED_KEYS
            else None
        )

    @property
    def is_all(self) -> bool:
        return self._listed is None and self._table is None

    @property
    def is_empty(self) -> bool:
        return self._listed == []

    def __or__(self, other: "Keys") -> "Keys":
        if self.is_all or other.is_empty:
            return self
        if other.is_all or self.is_empty:
            return other
        if self._listed and other._listed:
            return Keys(self._listed + other._listed)
        spark = (other if self._listed else self)._table.sparkSession
        return Keys(self.as_table(spark, "key").union(other.as_table(spark, "key")))

    def as_table(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a DataFrame with one row per key."""
        return (
            text_column(spark, column, self._listed)
            if self._table is None
            else self._table.toDF(column)
        )

    def filter(self, df: DataFrame, column: str = "pid") -> DataFrame:
        """Return the rows whose ``column`` value is in the key set."""
        if self.is_all:
            return df
        return (
            df.where(isin_sql(column, self._listed))
            if self._is_short
            else self._join(df, column, "semi")
        )

    def exclude(self, df: DataFrame, column: str = "pid") -> DataFrame:
        """Return the rows that ``filter`` drops."""
        if self.is_all:
            return df.limit(0)
        if self._is_short:
            return df.where(f"({isin_sql(column, self._listed)}) IS NOT TRUE")
        return self._join(df, column, "anti")

    @property
    def _is_short(self) -> bool:
        return self._listed is not None and len(self._listed) <= MOST_PUSHED_KEYS

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        joined = skew_join(df, self.as_table(df.sparkSession, column), column, how)
        return joined.selectExpr(*map(quoted, df.columns))
