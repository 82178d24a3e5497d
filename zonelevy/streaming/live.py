"""Utilities for upserting streaming data into keyed tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from zonelevy.operators.keys import Keys
from zonelevy.operators.relational import aggregate
from zonelevy.sources.layout import Layout
from zonelevy.sources.store import Store

BATCHES_BEFORE_COMPACTING = 32
# Keys are hashed into a fixed number of slots to bound the size of a batch's IN filter.
NUM_HASH_SLOTS = 2**16


def hash_slot_sql(key: str) -> str:
    """Return a SQL expression that computes a key's hash slot."""
    return f"pmod(hash({key}), {NUM_HASH_SLOTS})"


def static_table(
    store: Store, basis: object, name: str, key: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the static side of a stream-static join, sorted by join key. Build it only if it is missing or stale.

    ``basis`` is the input fingerprint. Without it staleness cannot be detected, so the table is built for this run only.
    """
    store = Store(store.spark) if basis is None else store.folder("static")
    if store.is_current(name, basis):
        return store.read(name)
    return store.write(name, build(), basis, Layout((key,), (key,)))


def prune_to_batch_keys(batch_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows matching the batch's keys. Small batches scan only the matching row groups."""
    return Keys.if_few(batch_df.select(key)).filter(df, key)


class LiveTable:
    """A merge-on-read table with one row per key. Each micro-batch appends only the keys it changed.

    Reads return the row with the highest ``order`` value per key, by default the one from the latest batch.
    Replaying a batch after a restart is therefore idempotent.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        schema: str,
        order: str = "batch",
    ):
        self.store = store
        self.name = name
        self.keys = keys
        self.order = order
        if store.latest(name) is None:
            store.create(name, f"{schema}, batch bigint")

    def update(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert rows by appending new versions, compacting first if needed, and read back the appended rows."""
        if len(self.store.latest(self.name)["data"]) >= BATCHES_BEFORE_COMPACTING:
            self.store.write(self.name, self._current("true").orderBy(*self.keys))
        return self.store.append(
            self.name, df.selectExpr("*", f"{batch_id:d}L AS batch")
        ).drop("batch")

    def read(self, keys: str = "true") -> DataFrame:
        """Return the latest row per key. ``keys`` is a SQL predicate on the key columns, pushed down to the scan."""
        return self._current(keys).drop("batch")

    def _current(self, keys: str) -> DataFrame:
        versions = self.store.read(self.name).where(keys)
        return aggregate(
            versions, self.keys, f"max_by(struct(*), {self.order}) AS newest"
        ).selectExpr("newest.*")


def cached(
    handle: Callable[[DataFrame, int], object],
) -> Callable[[DataFrame, int], None]:
    """Wrap a handler to persist each micro-batch, avoiding recomputation, and unpersist it afterwards."""

    def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
        # A batch may report a sort order on dropped columns, which Spark's cache rejects. Coalescing clears it.
        batch_df = batch_df.coalesce(2**31 - 1).persist()
        try:
            batch_df.count()
            handle(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return handle_cached


def run_streams(
    store: Store,
    streams: Mapping[str, tuple[DataFrame, Callable[[DataFrame, int], object]]],
    every_seconds: int | None = None,
) -> None:
    """Run each named stream in update mode with its ``foreachBatch`` handler, resuming from its checkpoint.

    Returns once all available data is processed; with ``every_seconds`` it keeps polling until a stream
    fails or is stopped. No watermark is set, because late edits must never be dropped.
    """
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, (stream_df, handle) in streams.items():
            writer = (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(handle)
                .trigger(**trigger)
            )
            queries.append(
                writer.option(
                    "checkpointLocation", store.folder("streams").folder(name).root
                ).start()
            )
        should_stop = any if every_seconds else all
        while not should_stop([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
