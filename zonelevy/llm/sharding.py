"""Balance shard sizes with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must share a shard are assigned in descending size order to the least loaded shard, tracked in a
min-heap. Groups of equal size are interchangeable, so the scheduler only needs the group count for each size. Groups
totalling B bytes have fewer than sqrt(2 B) distinct sizes (at most 15 million for 100 TB), which are streamed through
a heap with one entry per shard. All work that scales with the row count runs as Spark joins.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, lit, struct, xxhash64

from zonelevy.llm.frames import arrow_schema, with_row_number
from zonelevy.operators.relational import aggregate, skew_join
from zonelevy.session import materialize

_PLAN_SCHEMA = "group_size long, shards array<int>, ends array<long>"


def assign_to_least_loaded(
    loads: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Assign ``count`` equal-sized groups, updating the (load, shard) min-heap in place. Return the count per shard.

    Equivalent to one heap operation per group, but the cost does not grow with ``count``: shards are first filled
    in bulk to the highest load that the groups are guaranteed to reach.
    """
    assigned = Counter()
    if size and count > 8 * len(loads):
        prefix_sums = accumulate(load for load, _ in sorted(loads))
        target_load = min(
            (total + count * size) // n_shards
            for n_shards, total in enumerate(prefix_sums, 1)
        )
        assigned.update(
            {
                shard: (target_load - load) // size
                for load, shard in loads
                if load + size <= target_load
            }
        )
        loads[:] = sorted(
            (load + assigned[shard] * size, shard) for load, shard in loads
        )
    elif not size:
        assigned[loads[0][1]] = count
    for _ in range(count - assigned.total()):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        assigned[shard] += 1
    return assigned


def _plan_shards(size_counts: DataFrame, n_shards: int) -> DataFrame:
    """Return the target ``shards`` for each group size, with their cumulative group counts in ``ends``."""
    schema = arrow_schema(_PLAN_SCHEMA)

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = [(0, shard) for shard in range(n_shards)]
        for batch in batches:
            plan = []
            for size, count in zip(
                batch["group_size"].to_pylist(), batch["n"].to_pylist()
            ):
                shards, counts = zip(
                    *sorted(assign_to_least_loaded(loads, size, count).items())
                )
                plan.append(
                    {
                        "group_size": size,
                        "shards": shards,
                        "ends": list(accumulate(counts)),
                    }
                )
            yield pa.RecordBatch.from_pylist(plan, schema)

    return (
        size_counts.repartition(1)
        .sortWithinPartitions(desc("group_size"))
        .mapInArrow(schedule, _PLAN_SCHEMA)
    )


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group: Column, output: str = "place"
) -> DataFrame:
    """Add ``output.shard`` and ``output.slot``, a contiguous zero-based row number within the shard.

    Rows with the same ``group`` share a shard and get consecutive slots, ordered by ``doc_id``. Null is treated as a
    regular group. The largest shard exceeds the smallest by at most the size of its own smallest group. Ties go to the
    lowest shard id. A null or negative ``size`` counts as 0, duplicate rows each get a slot, and empty input gives
    empty output. Entire rows are shuffled, including texts of any length, so select only the required columns.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_rows = materialize(
        df.select(
            xxhash64(group).alias("group"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            struct("*").alias("row"),
        )
    )
    groups = materialize(aggregate(keyed_rows, ["group"], "sum(size) AS group_size"))
    plan = materialize(
        _plan_shards(aggregate(groups, ["group_size"], "count(*) AS n"), n_shards)
    )
    ranked_groups = skew_join(
        with_row_number(groups, ["group_size"], ["group"], "turn"), plan, "group_size"
    )
    group_shards = ranked_groups.selectExpr(
        "group", "shards[size(filter(ends, last -> last <= turn))] AS shard"
    )
    sharded = with_row_number(
        skew_join(keyed_rows, group_shards, "group"),
        ["shard"],
        ["group", "row.doc_id"],
        "slot",
    )
    columns = [col("row")[name].alias(name) for name in df.drop(output).columns]
    return sharded.select(*columns, struct("shard", "slot").alias(output))
