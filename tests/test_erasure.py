"""Erased listeners leave every table; all other rows stay as they are."""

import pytest

from playloom.plans import erasure
from playloom.sources import fs, snapshots
from playloom.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    return {t: read_table(spark, f"{data_root()}/odd", t) for t in erasure.LISTENER_TABLES}


def current(spark, root):
    return {t: spark.read.schema(s).parquet(snapshots.current_path(spark, f"{root}/{t}"))
            for t, s in ((t, read_table(spark, f"{data_root()}/odd", t).schema) for t in erasure.LISTENER_TABLES)}


def test_other_rows_stay_and_a_second_run_removes_nothing(spark, tables, scratch_dir):
    names = [*erasure.first_registered(tables["listeners"], 3), "nobody"]
    first = erasure.erase_listeners(tables, names + names[:1], scratch_dir)
    rows = first.report.collect()
    assert len(rows) == 4 * len(tables) and not first.superseded
    assert all(r.removed_rows == 0 for r in rows if r.user_name == "nobody") and sum(r.removed_rows for r in rows)
    left = current(spark, scratch_dir)
    for t, before in tables.items():
        kept = before.where(~before.user_name.isin(names) | before.user_name.isNull())
        assert kept.exceptAll(left[t].select(before.columns)).isEmpty()
        assert left[t].count() == kept.count() == before.count() - sum(r.removed_rows for r in rows if r.table_name == t)
    again = erasure.erase_listeners(left, names, scratch_dir)
    assert {r.removed_rows for r in again.report.collect()} == {0} and len(again.superseded) == len(tables)


def test_everyone_can_be_erased(spark, tables, scratch_dir):
    names = [r.user_name for t in tables.values() for r in t.select("user_name").distinct().collect()]
    report = erasure.erase_listeners(tables, [n for n in names if n is not None], scratch_dir).report
    assert {r.kept_rows for r in report.collect()} == {0}


def test_nothing_is_published_when_a_table_fails(spark, tables, scratch_dir, monkeypatch):
    stage = snapshots.stage

    def broken(df, root, **kw):
        if root.endswith("listen_history"):
            df = tables["listen_history"]
        return stage(df, root, **kw)

    monkeypatch.setattr(snapshots, "stage", broken)
    with pytest.raises(snapshots.SnapshotRejected):
        erasure.erase_listeners(tables, erasure.first_registered(tables["listeners"], 3), scratch_dir)
    for t in tables:
        assert snapshots.current_path(spark, f"{scratch_dir}/{t}") is None
        assert fs.list_names(spark, f"{scratch_dir}/{t}/snapshots") == []
