"""Parquet file layouts that let key filters skip most row groups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

# Prefix for internal columns used only for data skipping. They are hidden from readers by default.
LAYOUT_PREFIX = "zonelevy_"
# Lookups read entire row groups, so keep them much smaller than the default.
ROWS_PER_GROUP = 2**17
# A Bloom filter is probed for every key in a list, so its false positive rate must be well below the default 1%.
_BLOOM_FILTER_OPTIONS = {"enabled": True, "fpp": 0.0001, "candidates.number": 10}
_MAX_BLOOM_FILTER_BYTES = 2**19


@dataclass(frozen=True)
class Layout:
    """The per-file sort order (``sorted_by``) and Bloom filter columns (``searched_by``) of a table.

    Sorting narrows a key lookup to one candidate row group per file, and the Bloom filter skips that row group in files
    that do not contain the key. Neither requires a shuffle.
    """

    sorted_by: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()
    most_rows_per_group: int = ROWS_PER_GROUP

    def writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        """Return a Parquet writer configured for this layout and partitioned by the given columns."""
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sorted_by)
        options = {
            f"parquet.bloom.filter.{setting}#{column}": value
            for column in df.columns
            for setting, value in _BLOOM_FILTER_OPTIONS.items()
            if column.lower() in self.searched_by
        }
        if options:
            options["parquet.bloom.filter.adaptive.enabled"] = True
            options["parquet.bloom.filter.max.bytes"] = _MAX_BLOOM_FILTER_BYTES
            options["parquet.block.row.count.limit"] = min(
                self.most_rows_per_group, ROWS_PER_GROUP
            )
        writer = df.write.format("parquet").options(**options)
        return writer.partitionBy(*partition_cols) if partition_cols else writer


UNORDERED = Layout()
BY_PID = Layout(("pid",), ("pid",))
BY_ACCOUNT = Layout(("aan",), ("aan",))


def drop_layout_columns(df: DataFrame) -> DataFrame:
    """Drop the internal columns used for data skipping."""
    layout_cols = [column for column in df.columns if column.startswith(LAYOUT_PREFIX)]
    return df.drop(*layout_cols) if layout_cols else df
