from __future__ import annotations

import pytest

from orderflow.functions.times import utc
from orderflow.sources.cursor import SEED_FILE, Cursor, CursorStore
from tests.support import NOON, noon_plus, order


def test_store_uses_seed_cursor_until_first_save(spark, tmp_path):
    (tmp_path / SEED_FILE).write_text("2025-01-02 03:04:05.000006\n")
    store = CursorStore(spark, tmp_path)
    assert store.load() == Cursor(utc("2025-01-02 03:04:05.000006"))
    store.save(Cursor(NOON, 9))
    assert store.load() == Cursor(NOON, 9)


def test_store_prunes_only_its_own_old_cursors(spark, tmp_path):
    CursorStore(spark, tmp_path).save(Cursor(NOON))
    store = CursorStore(spark, tmp_path)
    for second in range(1, 6):
        store.save(Cursor(noon_plus(seconds=second)))
    retained_versions = sorted(
        int(file.stem) for file in (tmp_path / "cursor").glob("0*.json")
    )
    assert (retained_versions, store.load()) == (
        [1, 5, 6],
        Cursor(noon_plus(seconds=5)),
    )
