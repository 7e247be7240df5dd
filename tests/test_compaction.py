"""Compaction of loaded rows, with stops and late files."""

from __future__ import annotations

import pytest

from changelake.streaming import compaction
from changelake.streaming.loading import load_raw
from tests.test_raw_tables import load_paths
from tests.test_recovery import land, record


def test_compaction_keeps_every_row_once(spark, scratch, monkeypatch):
    paths, compacted = load_paths(scratch), f"{scratch}/compacted"
    rows = lambda: sorted((r.table, r.dt, r.source_ts_ms) for r in compaction.compacted_rows(spark, paths.raw, compacted).collect())
    day = "2026-02-01"
    assert compaction.compact_raw(spark, paths.raw, compacted) == [] and rows() == []
    for batch in (1, 2):
        land(spark, paths.bronze, "accounts", [record("accounts", 1, batch)])
        load_raw(spark, paths)
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *_: 1 / 0)  # stops before the list is written
        with pytest.raises((ZeroDivisionError, AttributeError)):
            compaction.compact_raw(spark, paths.raw, compacted)
    assert rows() == [("accounts", day, 1), ("accounts", day, 2)]
    assert compaction.compact_raw(spark, paths.raw, compacted) == [f"accounts/{day}"]
    land(spark, paths.bronze, "accounts", [record("accounts", 1, 3)])
    land(spark, paths.bronze, "customers", [record("customers", 1, 4)])
    load_raw(spark, paths)
    every = [("accounts", day, 1), ("accounts", day, 2), ("accounts", day, 3), ("customers", day, 4)]
    assert rows() == every
    assert compaction.compact_raw(spark, paths.raw, compacted) == [f"accounts/{day}", f"customers/{day}"]
    assert compaction.compact_raw(spark, paths.raw, compacted) == [] and rows() == every
    _, days = compaction.listed_folders(spark, compacted)
    assert compaction.day_folders(spark, compacted, days).count() == 4 and len(set(days.values())) == 1
