"""Tests for atomic multi-table commits in ``TableStore``."""

import pytest

from tallyline.sources import store as store_module
from tallyline.sources.store import TableStore
from tests.compare import assert_rows


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path))


@pytest.fixture
def pairs(table):
    return lambda *rows: table(rows, "key string, value int")


def test_changes_are_visible_to_other_readers_only_after_commit(reopen, pairs):
    store = reopen()
    store.replace("first", pairs(("a", 1)))
    store.append("second", pairs(("b", 2)))
    store.properties["note"] = 7
    assert_rows(store.read("first"), [("a", 1)])
    assert reopen().get("first") is None

    store.commit()
    store.append("second", pairs(("never committed", 3)))
    assert_rows(reopen().read("second"), [("b", 2)])
    assert reopen().properties == {"note": 7}
    assert len(reopen().unused_folders()) == 1


def test_upsert_replaces_all_rows_for_key(reopen, pairs):
    store = reopen()
    store.upsert("table", pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("", 1)), "key")
    snapshot = store.read("table")
    store.upsert(
        "table",
        pairs(("a", 3), ("d", 1), ("d", None)),
        "key",
        pairs(("a", 0), ("b", 0)),
    )
    assert_rows(
        store.read("table"), [("a", 3), ("c", 1), ("d", 1), ("d", None), ("", 1)]
    )

    store.upsert("table", pairs(("b", 5), ("", 5)), "key", cleared=pairs(("d", 0)))
    store.commit()
    assert_rows(reopen().read("table"), [("a", 3), ("b", 5), ("c", 1), ("", 5)])
    assert snapshot.count() == 5


def test_read_after_small_upsert_uses_broadcast_join(spark, reopen, pairs, capsys):
    store = reopen()
    store.upsert("table", pairs(("a", 1), ("b", 1)), "key")
    store.upsert("table", pairs(("a", 2)), "key")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        store.read("table").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_accumulated_upserts_are_compacted(reopen, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PILE", 2)
    store = reopen()
    for i in range(4):
        store.upsert("table", pairs(("hot", i), (f"key {i}", 0)), "key")
        store.commit()
    assert_rows(
        reopen().read("table"), [("hot", 3), *((f"key {n}", 0) for n in range(4))]
    )
    assert len(store.unused_folders()) == 3


def test_accumulated_appends_are_compacted(reopen, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PILE", 2)
    for i in range(5):
        store = reopen()
        assert_rows(store.append("table", pairs(("a", i))), [("a", i)])
        store.commit()
    df = reopen().read("table")
    assert_rows(df, [("a", i) for i in range(5)])
    assert len({file.rpartition("/")[0] for file in df.inputFiles()}) == 2


def test_conflicting_writer_is_rejected(spark, tmp_path, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    with pytest.raises(FileExistsError):
        TableStore.create(spark, str(tmp_path))
    assert reopen().version == 1


def test_reading_missing_table_raises(reopen):
    with pytest.raises(FileNotFoundError, match="totals"):
        reopen().read("totals")
