"""Repartition the rows derived from each polygon record so that all downstream steps reuse one shuffle.

A record's rows are adjacent in the shuffle and compress well. Spark would size its tasks by the compressed bytes and
then spill, so the partition count is derived from the row count instead.
"""

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from zonelevy.functions.shapes import with_bounding_box
from zonelevy.functions.text import isin_sql
from zonelevy.operators.grid import TILE, Grid
from zonelevy.operators.relational import aggregate

FEWEST_ROWS_PER_TASK = 10_000
MOST_ROWS_PER_TASK = 400_000
# Skew threshold: a pid or tile with more records than this is split across tasks.
CROWD = 20_000
# Any pid ranked below this limit holds at most 0.1% of the records.
_MAX_HOT_PIDS = 1_000


class PartitionPlan:
    """Partitioning strategy for rows derived from ``records``, which have a ``pid`` and a bounding box or ``geom``."""

    def __init__(self, records: DataFrame, rows_per_record: int):
        self._records = records
        self._n_records = records.count()
        n_rows = self._n_records * rows_per_record
        n_cores = records.sparkSession.sparkContext.defaultParallelism
        self._n_tasks = max(
            math.ceil(n_rows / MOST_ROWS_PER_TASK),
            min(n_rows // FEWEST_ROWS_PER_TASK, n_cores),
            2,
        )

    @cached_property
    def crowded_pids(self) -> list[str]:
        """The hot pids, whose records are spread across partitions."""
        if self._n_records <= CROWD:
            return []
        hot_pids = aggregate(
            self._records.where("pid IS NOT NULL"), ["pid"], "count(*) AS n"
        ).where(f"n > {CROWD}")
        return sorted(
            row.pid for row in hot_pids.orderBy(desc("n"), "pid").take(_MAX_HOT_PIDS)
        )

    def has_crowded_tile(self, grid: Grid) -> bool:
        """Check whether any tile holds enough records, by lower-left corner, that a tile join needs skew handling."""
        if self._n_records <= CROWD:
            return False
        boxes = (
            self._records
            if "xmin" in self._records.columns
            else with_bounding_box(self._records)
        )
        corners = grid.locate(boxes.selectExpr("xmin AS x", "ymin AS y"))
        return (
            not aggregate(corners, TILE, "count(*) AS n")
            .where(f"n > {CROWD}")
            .isEmpty()
        )

    def by_record(self, df: DataFrame) -> DataFrame:
        """Repartition by ``object_id``."""
        return df.repartition(self._n_tasks, "object_id")

    def by_pid(self, df: DataFrame) -> list[DataFrame]:
        """Return the rows of regular pids partitioned by pid, followed by those of hot pids if there are any."""
        if not self.crowded_pids:
            return [df.repartition(self._n_tasks, "pid")]
        is_hot = isin_sql("pid", self.crowded_pids)
        key_exprs = (
            f"if({is_hot}, pid, NULL) AS set_aside",
            f"if({is_hot}, string(object_id), pid) AS pid",
        )
        partitioned = df.selectExpr("* EXCEPT (pid)", *key_exprs).repartition(
            self._n_tasks, "pid"
        )
        # The generator blocks pushdown, so both branches read the same rows and columns and Spark reuses the shuffle.
        partitioned = partitioned.selectExpr(
            "*", "explode(array(set_aside)) AS crowded_pid"
        )
        hot_rows = partitioned.where("crowded_pid IS NOT NULL").withColumn(
            "pid", col("crowded_pid")
        )
        return [
            branch.select(df.columns)
            for branch in (partitioned.where("crowded_pid IS NULL"), hot_rows)
        ]

    def made_apart(self, build_rows: Callable[[str], DataFrame]) -> list[DataFrame]:
        """Build regular and hot pid rows from separate predicates, partitioned by pid and by record respectively.

        Use this for rows that are expensive to compute. The branches of ``by_pid`` stop sharing a shuffle once Spark
        pushes a filter into one of them, as it does for a downstream join on pid, and each then computes all rows.
        """
        if not self.crowded_pids:
            return self.by_pid(build_rows("true"))
        is_hot = isin_sql("pid", self.crowded_pids)
        regular_rows = build_rows(f"({is_hot}) IS NOT TRUE").repartition(
            self._n_tasks, "pid"
        )
        return [regular_rows, self.by_record(build_rows(is_hot))]
