"""Dated snapshots of a season's account links and parcel relations.

A season retains the links it billed so that it can be audited after the live tables change. Each run refreshes the
snapshots unless they are *frozen*, in which case every run of that tax year bills the same links.

Accounts are bucketed by ``pid`` and relations by ``related_pid``, so condo units join to their accounts without a
shuffle. The resulting payers are also bucketed, for the join with each layer's codes on every run.
"""

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from zonelevy.config import Season
from zonelevy.operators import billing
from zonelevy.operators.buckets import Bucketed
from zonelevy.session import run_concurrently
from zonelevy.sources.catalog import read_bucketed, write_bucketed
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.layout import BY_ACCOUNT, BY_PID, Layout
from zonelevy.sources.store import Store

PAYERS = "payers"
_LAYOUTS = {
    "accounts": Layout(("pid",), ("pid", "aan")),
    "relations": Layout(("related_pid",), ("related_pid", "pid")),
}
# Use one bucket per core, provided the number of rows per bucket stays within these bounds.
_SMALLEST_BUCKET = 10_000
_LARGEST_BUCKET = 4_000_000


def _fingerprint(rows: DataFrame) -> list:
    """Return the row count and an order-independent checksum of the rows."""
    checksum_sql = "string(sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38, 0))))"
    return list(rows.selectExpr("count(*)", checksum_sql).collect()[0])


class StoredLinks:
    """The account and relation snapshots stored for one tax year, if any."""

    def __init__(self, store: Store, season: Season):
        self._store = store
        self._season = season
        self._record_name = f"links_of_{season.tax_year}"
        record = store.latest(self._record_name)
        self._record = (
            record
            if record and all(map(store.has, record["tables"].values()))
            else None
        )

    @property
    def is_frozen(self) -> bool:
        return bool(self._record and self._record["frozen"])

    @property
    def version(self) -> list[str] | None:
        """The version identifier of the snapshots, or ``None`` if there are none."""
        return self._record and [
            folder
            for table in _LAYOUTS
            for folder in self._store.version(self._name(table))
        ]

    def in_place_of(self, tables: Inputs) -> Inputs:
        """Return the inputs with ``accounts`` and ``relations`` replaced by their snapshots."""
        return tables.replace(
            **{table: self._store.read(self._name(table)) for table in _LAYOUTS}
        )

    def if_frozen(self, tables: Inputs) -> Inputs:
        """Substitute the snapshots if they are frozen; otherwise return the inputs unchanged."""
        return self.in_place_of(tables) if self.is_frozen else tables

    def by_account(self) -> DataFrame:
        """Read the snapshot's ``billing.account_links``, optimized for lookups by account number."""
        return self._store.read(self._name("by_account"))

    def copy(self, tables: Inputs, snapshot_day: date, frozen: bool = False) -> None:
        """Write full, dated snapshots of both tables before committing their metadata. Unchanged ones are reused."""
        store = self._store
        suffix = f"{snapshot_day:%Y%m%d}"
        names = {table: f"{table.title()}_{suffix}" for table in _LAYOUTS} | {
            "by_account": f"Accounts_{suffix}_by_aan"
        }
        sources = {table: tables.as_stored(table) for table in _LAYOUTS}
        fingerprints = dict(
            zip(
                sources,
                run_concurrently(
                    store.spark, *(partial(_fingerprint, df) for df in sources.values())
                ),
            )
        )
        n_rows = fingerprints["accounts"][0]
        parallelism = store.spark.sparkContext.defaultParallelism
        n_buckets = max(
            min(parallelism, n_rows // _SMALLEST_BUCKET + 1),
            math.ceil(n_rows / _LARGEST_BUCKET),
        )
        bucket_params = [n_buckets, max(n_rows // n_buckets, _SMALLEST_BUCKET) // 2]
        basis = {table: [*fingerprints[table], n_buckets] for table in sources}
        if (
            self._record
            and not frozen
            and all(
                store.is_current(self._name(table), basis[table]) for table in sources
            )
        ):
            names = self._record["tables"]

        def copy_table(table: str) -> None:
            if not store.is_current(names[table], basis[table]):
                write_bucketed(
                    store,
                    names[table],
                    sources[table],
                    _LAYOUTS[table],
                    *bucket_params,
                    basis[table],
                )

        def index_accounts() -> None:
            if not store.is_current(names["by_account"], fingerprints["accounts"]):
                store.write(
                    names["by_account"],
                    billing.account_links(tables.accounts),
                    fingerprints["accounts"],
                    BY_ACCOUNT,
                )

        run_concurrently(
            store.spark,
            index_accounts,
            *(partial(copy_table, table) for table in sources),
        )
        record = {"tables": names, "frozen": frozen, "sizes": bucket_params}
        if record != self._record:
            store.commit(self._record_name, **record)
            self._record = record

    def payers(self, tables: Inputs) -> Bucketed:
        """Return ``billing.payers`` for the snapshots, refreshing them first if they are stale and not frozen."""
        store = self._store
        if not self.is_frozen:
            self.copy(tables, self._season.run_time.date())
        if not store.is_current(
            PAYERS, basis := [*self.version, *_fingerprint(tables.exemptions)]
        ):
            payers_df = billing.payers(
                *(read_bucketed(store, self._name(table)) for table in _LAYOUTS),
                tables.exemptions,
            )
            write_bucketed(
                store, PAYERS, payers_df, BY_PID, *self._record["sizes"], basis
            )
        return read_bucketed(store, PAYERS)

    def _name(self, table: str) -> str:
        return self._record["tables"][table]
