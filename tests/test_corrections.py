"""Undoing loads, erasing a customer and the fate of landing lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerline import schemas
from ledgerline.functions.customers import names_customer
from ledgerline.jobs import corrections, landing
from ledgerline.operators.snapshot import ExpiredVersionError, UnknownVersionError
from ledgerline.operators.versions import totals_revisions
from ledgerline.plans.serving_table import ServingTable
from ledgerline.plans.versioned_table import VersionedTable
from ledgerline.sources.landing import without_customer
from tests.compare import assert_same_rows
from tests.test_expected_results import DAY, at

CASES = [(corrections.restore_table_version, corrections.RESTORE_TABLE_VERSION_SQL),
         (corrections.erase_customer, corrections.ERASE_CUSTOMER_SQL),
         (corrections.expire_old_loads, corrections.EXPIRE_OLD_LOADS_SQL),
         (landing.landing_batch_outcome, landing.LANDING_BATCH_OUTCOME_SQL)]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_their_sql(spark, duck, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), duck(folder), sql) > 0


def batch(spark, *rows):
    return spark.createDataFrame([(i, c, a, at(d), "S") for i, c, a, d in rows], schemas.TRANSACTION)


def served(spark, path, *rows):
    return ServingTable(spark, str(path)).replace_with(spark.createDataFrame(list(rows), schemas.SERVED_TOTAL))


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def folder(spark, tmp_path):
    """An empty data folder with a landing table and served totals of its own."""
    served(spark, tmp_path / "served_totals.parquet")
    return str(tmp_path)


def test_restoring_a_version_corrects_served_totals(spark, tmp_path, folder):
    table = VersionedTable(spark, f"{tmp_path}/table")
    first = table.append(batch(spark, ("a", "C1", 5.0, 10), ("b", "C2", 3.0, 10)))
    bad = table.append(batch(spark, ("c", "C1", 90.0, 10), ("d", "C3", 7.0, 11)))
    path = f"{tmp_path}/served"
    # C9's total comes from no version; C3's only from the bad load.
    served(spark, path, ("C1", DAY, 95.0), ("C3", dt.date(2026, 3, 11), 7.0), ("C9", dt.date(2026, 3, 11), None))
    want = [("C1", DAY, 5.0), ("C2", DAY, 3.0), ("C9", dt.date(2026, 3, 11), None)]
    before = contents(table.snapshot(bad))
    for _ in range(2):
        assert contents(corrections.restore_table_version(spark, folder, first, table, path)) == want
    assert contents(table.snapshot(bad)) == before
    assert contents(table.snapshot().drop("load_version")) == contents(table.snapshot(first).drop("load_version"))
    assert [r["mode"] for r in table.log().orderBy("version").collect()] == ["Append"] * 2 + ["Overwrite"] * 2
    with pytest.raises(UnknownVersionError):
        corrections.restore_table_version(spark, folder, 999, table, path)


def test_a_stopped_restore_is_finished_by_the_next(spark, tmp_path, folder, monkeypatch):
    table = VersionedTable(spark, f"{tmp_path}/table")
    first = table.append(batch(spark, ("a", "C1", 5.0, 10)))
    table.append(batch(spark, ("d", "C3", 7.0, 11)))
    path = f"{tmp_path}/served"
    served(spark, path, ("C1", DAY, 5.0), ("C3", dt.date(2026, 3, 11), 7.0))
    with monkeypatch.context() as stopped:
        stopped.setattr(corrections, "serve", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.restore_table_version(spark, folder, first, table, path)
    assert contents(corrections.restore_table_version(spark, folder, first, table, path)) == [("C1", DAY, 5.0)]


def test_erasing_rewrites_only_what_names_the_customer(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    mixed = table.append(batch(spark, ("a", "C1", 5.0, 10), ("b", "C2", 3.0, 10)))
    other = table.append(batch(spark, ("c", "C2", 1.0, 10), ("n", None, 1.0, 10)))
    alone = table.overwrite(batch(spark, ("d", " c1 ", 7.0, 11)))
    store = served(spark, tmp_path / "served", ("C1", DAY, 5.0), ("C2", DAY, 4.0), ("c1 ", dt.date(2026, 3, 11), 7.0))

    def files(version):
        return sorted(os.listdir(f"{table.data_dir}/load_version={version}"))
    untouched = files(other)
    for _ in range(2):
        corrections.erase_in_place(table, store, "C1")
        assert contents(table.stored_rows().select("load_version", "transaction_id")) == [(mixed, "b"), (other, "c"), (other, "n")]
        assert contents(store.read()) == [("C2", DAY, 4.0)]
    assert files(other) == untouched
    assert table.log().count() == 3 and table.snapshot(alone).count() == 0
    with pytest.raises(ValueError, match="only reads"):
        VersionedTable(spark, f"{tmp_path}/table", base_rows=["x"]).erase(names_customer("customer_id", "C1"))


def test_landing_lines_lose_the_customer_in_refused_files_too(spark):
    header = "transaction_id,customer_id,amount,timestamp,merchant"
    lines = {1: [header, "a,C1,1.5,,S", "C1,x,1,,S", 'b," c1 ",1,,S', "", "short,C1"],
             2: ["﻿CUSTOMER_ID,channel\r", "C1,web\r", "C2,C1\r"], 3: ["C1,a", "C1,b"]}
    rows = [(b, f"{b}.csv", at(1), i, text) for b, texts in lines.items() for i, text in enumerate(texts)]
    left = without_customer(spark.createDataFrame(rows, schemas.LANDING_LINE), "C1")
    assert contents(left.select("batch_id", "line_no")) == [(1, 0), (1, 2), (1, 4), (2, 0), (2, 2), (3, 0), (3, 1)]


def test_fate_of_each_line(spark, tmp_path):
    header = "transaction_id,customer_id,amount,timestamp,merchant"
    day = "2026-03-10T0{}:00:00Z"
    lines = {1: [header, f"old,C1,1,{day.format(5)},S", f"new,C1,2,{day.format(5)},S", f"new,C1,2,{day.format(5)},S",
                 f"neg,C1,-1,{day.format(1)},S", "bad,C1,x,,S"],
             2: [header, f"new,C1,9,{day.format(5)},S", f"early,C1,4,{day.format(1)},S", f",C1,3,{day.format(1)},S"],
             3: [header], 4: ["nonsense", "1"]}
    stored = [(1, "old", "C1", 1.0, at(10), "S"), (1, "early", "C1", 8.0, at(10, 7), "S")]
    spark.createDataFrame(stored, schemas.STORED_TRANSACTION).write.parquet(f"{tmp_path}/txn_loads.parquet")
    spark.createDataFrame([(1, at(20), "WRITE", "Append", None, "job", "1.csv", "engine")], schemas.LOAD_LOG) \
        .write.parquet(f"{tmp_path}/load_log.parquet")
    rows = [(b, f"{b}.csv", at(1), i, text) for b, texts in lines.items() for i, text in enumerate(texts)]
    spark.createDataFrame(rows, schemas.LANDING_LINE).write.parquet(f"{tmp_path}/landing_lines.parquet")
    assert contents(landing.landing_batch_outcome(spark, str(tmp_path))) == [
        (1, 5, 1, 2, 1, 1, 2.0), (2, 3, 0, 1, 0, 2, 7.0), (3, 0, 0, 0, 0, 0, 0.0), (4, 1, 1, 0, 0, 0, 0.0)]


def logged(spark, *versions):
    """A load log of (version, day of March, mode)."""
    return spark.createDataFrame([(v, at(d), "WRITE", mode, None, "job", f"{v}.csv", "engine") for v, d, mode in versions],
                                 schemas.LOAD_LOG)


def test_expired_loads_leave_recent_versions_whole(spark, tmp_path, folder):
    table = VersionedTable(spark, f"{tmp_path}/table")
    table.add_stored_rows(spark.createDataFrame(
        [(v, f"t{v}", "C1", 1.0, at(1), "S") for v in (1, 2, 3, 4, 5, 6, 7, 8)], schemas.STORED_TRANSACTION))
    # Loads 2 and 7 crashed. Version 4 was still current a week before the last commit.
    logged(spark, (1, 1, "Append"), (3, 2, "Overwrite"), (4, 3, "Append"), (5, 20, "Overwrite"), (6, 21, "Append"),
           (8, 22, "Append")).write.partitionBy("version").parquet(table.log_dir)
    fates = {1: "overwritten", 2: "abandoned", 3: "kept", 4: "kept", 5: "kept", 6: "kept", 7: "pending", 8: "kept"}
    got = corrections.expire_old_loads(spark, folder, 7, table, f"{tmp_path}/smaller")
    assert contents(got) == [(v, fate, 1) for v, fate in fates.items()]
    smaller = VersionedTable(spark, f"{tmp_path}/smaller")
    assert contents(smaller.log()) == contents(table.log())
    for version in (3, 4, 5, 6, 8):
        assert contents(smaller.snapshot(version)) == contents(table.snapshot(version))
    with pytest.raises(ExpiredVersionError):
        smaller.snapshot(1)
    again = corrections.expire_old_loads(spark, folder, 7, smaller, f"{tmp_path}/same")
    assert contents(again) == [(v, fate, 1) for v, fate in fates.items() if v > 2]
    with pytest.raises(ExpiredVersionError):
        VersionedTable(spark, f"{tmp_path}/same").snapshot(1)


def test_totals_keep_their_history(spark):
    rows = [(1, "a", "C1", 5.0, at(10), "S"), (1, "b", None, 1.0, None, "S"), (2, "a", "C1", 5.0, at(10), "S"),
            (3, "c", "C1", 2.0, at(10), "S"), (4, "d", "C2", 1.0, at(10), "S"), (4, "b", None, 1.0, None, "S"),
            (5, "a", "C1", 7.0, at(10), "S"), (9, "x", "C9", 1.0, at(10), "S")]
    log = logged(spark, (1, 1, "Append"), (2, 2, "Append"), (3, 3, "Append"), (4, 4, "Overwrite"), (5, 5, "Append"),
                 (6, 6, "Overwrite"))
    got = totals_revisions(spark.createDataFrame(rows, schemas.STORED_TRANSACTION), log)
    assert contents(got) == sorted([("C1", DAY, 1, 3, 5.0), ("C1", DAY, 3, 4, 7.0), ("C1", DAY, 5, 6, 7.0),
                                    ("C2", DAY, 4, 6, 1.0), (None, None, 1, 6, 1.0)], key=str)
