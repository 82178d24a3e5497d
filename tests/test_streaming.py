"""Tests for streaming monitors, whose results must not depend on event order, batching, replays or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    to_multiset,
    make_edit_row,
    executed_plan,
    make_df,
)
from zonelevy import Store
from zonelevy.config import CURRENT_SEASON
from zonelevy.sources.schemas import INPUT_SCHEMAS
from zonelevy.streaming import live, monitors

FEEDS = ("parcel_edits", "account_edits")
MONITORS = (
    "stream_edit_activity",
    "stream_timing_gap",
    "stream_zone_assignment",
    "stream_dropped_accounts",
)


def test_running_monitor_ingests_new_files(spark, tmp_path):
    feed_dir = tmp_path / "parcel_edits.parquet"
    store = Store(spark, tmp_path / "output")
    feed_dir.mkdir()

    def write_edit_file(edit_id):
        table = make_arrow_table(
            INPUT_SCHEMAS["parcel_edits"],
            [make_edit_row(edit_id, 0, "delete", object_id=1, pid="p")],
        )
        pq.write_table(table, feed_dir / "_arriving")
        (feed_dir / "_arriving").rename(feed_dir / f"{edit_id}.parquet")

    def wait_for_edit_count(n_edits):
        deadline = time.monotonic() + 120
        while not (
            store.has("edit_activity")
            and (n_edits,) in to_multiset(store.read("edit_activity"), "n_edits")
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    write_edit_file(1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.stream_edit_activity,
            spark,
            str(tmp_path),
            store.root,
            every_seconds=1,
        )
        try:
            wait_for_edit_count(1)
            write_edit_file(2)
            wait_for_edit_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert to_multiset(future.result(), "n_edits", "n_pids") == {(2, 1): 1}


def test_unreadable_and_invalid_shapes_in_feed_are_quarantined(spark, town, tmp_path):
    monitors.stream_zone_assignment(
        spark, town, str(tmp_path), CURRENT_SEASON.with_layers("bid")
    )
    reasons = to_multiset(
        Store(spark, tmp_path / "quarantine").read("live_shapes").where("edit_id < 20"),
        "edit_id",
        "reason",
    )
    unreadable = {(n, "UNREADABLE") for n in (2, 8, 9)}
    empty = {(n, "EMPTY_PART") for n in (6, 7)}
    assert set(reasons) == unreadable | empty | {(11, "MISSING")}


def test_compaction_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "BATCHES_BEFORE_COMPACTING", 2)
    store = Store(spark, tmp_path)
    table = live.LiveTable(store, "counts", ["name"], "name string, n int")
    for batch_id, rows in enumerate(
        [[("a", 1), (None, 1)], [("a", 2), ("b", 2)], [("b", 3)], [(None, 4)]]
    ):
        table.update(make_df(spark, "name string, n int", rows), batch_id)
    assert to_multiset(table.read()) == {("a", 2): 1, ("b", 3): 1, (None, 4): 1}
    assert len(store.latest("counts")["data"]) == 2


def test_small_batch_pushes_key_filter_down_to_static_table(spark, tmp_path):
    pids = spark.range(2000).selectExpr("string(id) AS pid")
    table = live.static_table(
        Store(spark, tmp_path), "a basis", "pids", "pid", lambda: pids
    )
    pruned_df = live.prune_to_batch_keys(
        make_df(spark, "pid string", [("7",), ("1999",), (None,)]), table, "pid"
    )
    assert to_multiset(pruned_df) == {("7",): 1, ("1999",): 1}
    assert "PushedFilters: [In(pid, [1999,7])]" in executed_plan(pruned_df)
