"""Merging a store's batches: each row is read once before, during and after."""

from __future__ import annotations

import pytest

from marquee import session
from marquee.sources import compaction, fs
from marquee.sources import store as st


def _write(spark, store, writer: str, batch: int) -> None:
    rows = [(f"{writer}{batch}-{i}", i, batch, float("nan") if i == 0 else 9.5, 7) for i in range(3)]
    st.write_batch(spark.createDataFrame(rows, st.TABLE_SCHEMAS["ratings"]), store, "ratings", writer, batch)


def _ids(df) -> list[str]:
    return sorted(r["id"] for r in df.select("id").collect())


@pytest.fixture
def store(spark):
    new = st.Store(session.work_dir(spark, "store"), namespace="merged_" + session.work_dir(spark, "n")[-12:])
    st.ensure_tables(spark, new)
    for writer in ("a", "b"):
        for batch in range(4):
            _write(spark, new, writer, batch)
    return new


def _expected(batches) -> list[str]:
    return sorted(f"{writer}{batch}-{i}" for writer, batch in batches for i in range(3))


def test_merges_what_came_since_the_last_merge(spark, store):
    batches = [(w, b) for w in "ab" for b in range(4)]
    assert st.compact(spark, store, "ratings") == 8
    assert len(st.read(spark, store, "ratings").inputFiles()) == 1
    assert _ids(st.read(spark, store, "ratings")) == _expected(batches)
    assert st.compact(spark, store, "ratings") == 0
    _write(spark, store, "b", 3)  # a repeated batch, as after a restart
    _write(spark, store, "b", 4)
    _write(spark, store, "c", 0)
    batches += [("b", 4), ("c", 0)]
    for merged in (0, 2):
        assert _ids(st.read(spark, store, "ratings")) == _expected(batches)
        spark.catalog.refreshTable(f"{store.namespace}.ratings")
        assert _ids(spark.table(f"{store.namespace}.ratings")) == _expected(batches)
        assert merged or st.compact(spark, store, "ratings") == 2
    assert len(st.read(spark, store, "ratings").inputFiles()) == 1


def test_large_merged_files_stay(spark, store):
    path, schema = store.path("ratings"), st.TABLE_SCHEMAS["ratings"]
    compaction.compact(spark, path, schema, file_bytes=1000)
    before = set(st.read(spark, store, "ratings").inputFiles())
    _write(spark, store, "c", 0)
    compaction.compact(spark, path, schema, file_bytes=1000)
    assert before < set(st.read(spark, store, "ratings").inputFiles())
    assert len(_ids(st.read(spark, store, "ratings"))) == 27


@pytest.mark.parametrize("fails", [False, True])
def test_rows_written_during_a_merge_and_a_merge_that_stops(spark, store, monkeypatch, fails):
    publish = compaction._publish

    def meanwhile(*args):
        _write(spark, store, "a", 4)
        assert len(_ids(st.read(spark, store, "ratings"))) == 27
        if fails:
            fs.write_text(spark, f"{store.path('ratings')}/{compaction.MERGED}/lists/_000000000001-half", "{")
            raise OSError("made up for the test")
        publish(*args)

    monkeypatch.setattr(compaction, "_publish", meanwhile)
    if fails:
        with pytest.raises(OSError):
            st.compact(spark, store, "ratings")
    else:
        st.compact(spark, store, "ratings")
    assert _ids(st.read(spark, store, "ratings")) == _expected([(w, b) for w in "ab" for b in range(4)] + [("a", 4)])


def test_an_empty_table_has_nothing_to_merge(spark, store):
    assert st.compact(spark, store, "movies") == 0 and st.read(spark, store, "movies").count() == 0
