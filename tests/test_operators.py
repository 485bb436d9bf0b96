"""Operators on small tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.prefix import running_aggregates
from ledgerline.operators import cleaning, snapshot, totals, versions
from ledgerline.plans.serving_table import ServingKeyError, ServingTable
from ledgerline.plans.versioned_table import SchemaMismatchError, VersionedTable, conform
from ledgerline.sources import csv_files

UTC = dt.timezone.utc


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Made-up transactions for the rules of the daily totals (copies, day edges,
# zero/negative/NULL amounts, an invalid survivor, a NULL time).
EDGE_ROWS = [
    ("t1", "C10001", 10.10, "2026-03-10T00:00:00", "STORE_1"),
    ("t1", "C10001", 10.10, "2026-03-10T00:00:00", "STORE_1"),
    ("t2", "C10001", 20.20, "2026-03-10T23:59:59", "STORE_2"),
    ("t3", "C10001", 5.00, "2026-03-11T00:00:00", "STORE_1"),
    ("t4", "C10002", 0.00, "2026-03-11T10:00:00", "STORE_3"),
    ("t5", "C10002", -7.50, "2026-03-11T11:00:00", "STORE_3"),
    ("t6", "C10002", None, "2026-03-11T12:00:00", "STORE_3"),
    ("t7", "C10003", 291.95, "2026-03-12T09:00:00", "STORE_4"),
    ("t8", "C10004", -1.00, "2026-03-12T08:00:00", "STORE_5"),
    ("t8", "C10004", 9.00, "2026-03-12T09:00:00", "STORE_5"),
    ("t9", "C10005", 3.00, None, "STORE_6"),
    ("t10", "C10006", float("nan"), "2026-03-12T01:00:00", "STORE_7"),
]


def edge_df(spark, version=0):
    rows = [(version, a, b, c, ts(d), e) for a, b, c, d, e in EDGE_ROWS]
    return spark.createDataFrame(rows, schemas.STORED_TRANSACTION)


def test_daily_totals_rules(spark):
    got = {(r.customer_id, r.transaction_date): r.daily_total
           for r in totals.daily_customer_totals(edge_df(spark)).collect()}
    assert got == {
        ("C10001", dt.date(2026, 3, 10)): 30.3,
        ("C10001", dt.date(2026, 3, 11)): 5.0,
        ("C10003", dt.date(2026, 3, 12)): 291.95,
        ("C10005", None): 3.0,
    }


def test_serving_rows_narrow_and_drop_null_keys(spark):
    rows = totals.serving_rows(totals.daily_customer_totals(edge_df(spark))).collect()
    by_key = {(r.customer_id, r.transaction_date): r.daily_total for r in rows}
    assert ("C10005", None) not in by_key
    assert f"{by_key[('C10003', dt.date(2026, 3, 12))]:.5f}" == "291.95001"


def test_dedup_keeps_earliest_and_one_null_id(spark):
    df = edge_df(spark).unionByName(spark.createDataFrame(
        [(1, None, "C1", 1.0, ts("2026-03-10T00:00:00"), "S"),
         (2, None, "C2", 2.0, ts("2026-03-09T00:00:00"), "S")], schemas.STORED_TRANSACTION))
    out = {r.transaction_id: r for r in cleaning.dedup(df).collect()}
    assert out["t8"].amount == -1.0
    assert out[None].customer_id == "C2"
    assert len(out) == 11


def test_sum_order_and_partitioning_do_not_matter(spark):
    df = edge_df(spark)
    a = sorted(map(tuple, totals.daily_customer_totals(df).collect()), key=str)
    b = sorted(map(tuple, totals.daily_customer_totals(df.repartition(5).orderBy(F.rand(3))).collect()), key=str)
    assert a == b


def replay_table(spark, root):
    """Twelve loads of three rows: an Append, seven Overwrites and four Appends."""
    table = VersionedTable(spark, root)
    modes = ["Append"] + ["Overwrite"] * 7 + ["Append"] * 4
    for i, mode in enumerate(modes):
        batch = spark.createDataFrame(
            [(f"id{i}-{j}", "C1", 1.0, ts("2026-03-10T00:00:00"), "S") for j in range(3)],
            schemas.TRANSACTION)
        table.commit(batch, mode, source_file=f"file{i}.csv")
    return table


def test_replayed_modes_give_the_visible_rows(spark):
    table = replay_table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    counts = {r.version: r.visible_rows for r in
              snapshot.version_row_counts(table.stored_rows(), table.log()).collect()}
    assert [counts[v] for v in sorted(counts)] == [3] * 8 + [6, 9, 12, 15]
    assert table.snapshot(0).count() == 3
    with pytest.raises(snapshot.UnknownVersionError):
        table.snapshot(99)


def test_crash_between_data_and_log_is_never_visible(spark, monkeypatch):
    table = replay_table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    before = table.snapshot().count()
    batch = spark.createDataFrame([("x", "C1", 1.0, ts("2026-03-10T00:00:00"), "S")], schemas.TRANSACTION)

    def crash(entries):
        raise RuntimeError("stopped before the audit row")
    monkeypatch.setattr(table, "_append_log", crash)
    with pytest.raises(RuntimeError):
        table.append(batch)
    monkeypatch.undo()
    assert table.snapshot().count() == before
    v = table.append(batch)
    assert table.snapshot().count() == before + 1
    assert table.stored_rows().where(F.col("load_version") == v).count() == 1


def test_large_log_paths_match_small_ones(spark, monkeypatch):
    table = replay_table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    small = sorted(map(tuple, table.snapshot(9).collect()))
    monkeypatch.setattr(snapshot, "SMALL_LOG_ROWS", 2)
    monkeypatch.setattr(snapshot, "MAX_LITERAL_VERSIONS", 1)
    assert sorted(map(tuple, table.snapshot(9).collect())) == small


def test_two_level_running_sums_match_one_window(spark):
    df = spark.createDataFrame([(i, i % 7, None if i % 5 == 0 else i) for i in range(200)],
                               "k long, a long, b long")
    one = running_aggregates(df, "k", sums=["a"], maxes=["b"]).orderBy("k").collect()
    two = running_aggregates(df, "k", sums=["a"], maxes=["b"], small_rows=0, partitions=6) \
        .orderBy("k").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in two]


def test_series_equals_per_version_totals(spark):
    table = replay_table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    extra = edge_df(spark).drop("load_version")
    table.append(extra)
    table.append(extra)  # a replay changes nothing
    series = {r.version: (r.groups, r.grand_total) for r in
              versions.version_total_series(table.stored_rows(), table.log()).collect()}
    for v in series:
        t = totals.daily_customer_totals(table.snapshot(v))
        agg = t.agg(F.count(F.lit(1)), F.sum(F.col("daily_total").cast("decimal(18,2)"))).first()
        expected = (agg[0], None if agg[1] is None else float(agg[1]))
        assert series[v] == expected, v


def test_schema_check(spark):
    ok = spark.createDataFrame([("a", 1.0)], "transaction_id string, amount double")
    assert conform(ok).columns == schemas.TXN_FIELDS
    with pytest.raises(SchemaMismatchError):
        conform(spark.createDataFrame([("a", "x")], "transaction_id string, channel string"))
    with pytest.raises(SchemaMismatchError):
        conform(spark.createDataFrame([("a", "1.0")], "transaction_id string, amount string"))


def test_upsert_replaces_keeps_and_refuses(spark):
    table = ServingTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/served").create()
    d1, d2 = dt.date(2026, 3, 10), dt.date(2026, 3, 11)
    table.upsert(spark.createDataFrame([("A", d1, 1.0), ("B", d1, 2.0), ("A", d2, None)],
                                       schemas.SERVED_TOTAL))
    table.upsert(spark.createDataFrame([("A", d1, 5.0), ("C", d2, 3.0)], schemas.SERVED_TOTAL))
    once = sorted(map(tuple, table.read().collect()), key=str)
    table.upsert(spark.createDataFrame([("A", d1, 5.0), ("C", d2, 3.0)], schemas.SERVED_TOTAL))
    assert sorted(map(tuple, table.read().collect()), key=str) == once
    assert dict(((r[0], r[1]), r[2]) for r in once) == {
        ("A", d1): 5.0, ("B", d1): 2.0, ("A", d2): None, ("C", d2): 3.0}
    with pytest.raises(ServingKeyError):
        table.upsert(spark.createDataFrame([(None, d1, 1.0)], schemas.SERVED_TOTAL))
    with pytest.raises(ServingKeyError):
        table.upsert(spark.createDataFrame([("Z", d1, 1.0), ("Z", d1, 2.0)], schemas.SERVED_TOTAL))
    assert sorted(map(tuple, table.read().collect()), key=str) == once


def test_csv_round_trip_is_exact(spark):
    # Made-up awkward values: commas, quotes, surrounding spaces, empty text, NaN, large amounts.
    rows = [("a,b", ' "q" ', 1e7, ts("2026-03-10T00:00:01"), ""),
            (None, "C1 ", float("nan"), None, "Café, STORE_2"),
            ("x", " C2", 0.1 + 0.2, ts("2026-03-10T23:59:59"), None)]
    df = spark.createDataFrame(rows, schemas.TRANSACTION)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    csv_files.write_csv(df, path)
    csv_files.write_csv(df, path)  # writing again replaces
    back = csv_files.read_csv(spark, path)

    def norm(rs):
        return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rs), key=str)
    assert norm(back.collect()) == norm(df.collect())
    text = spark.read.text(path).collect()
    assert any(r.value == "transaction_id,customer_id,amount,timestamp,merchant" for r in text)


def test_totals_change_labels(spark):
    d = dt.date(2026, 3, 10)
    old = spark.createDataFrame([("A", d, 1.0), ("B", d, 2.0), (None, None, 3.0)], schemas.DAILY_TOTAL)
    new = spark.createDataFrame([("A", d, 1.0), ("B", d, 4.0), ("C", d, 5.0)], schemas.DAILY_TOTAL)
    got = {(r.customer_id, r.change) for r in versions.totals_change(old, new).collect()}
    assert got == {("B", "changed"), ("C", "added"), (None, "removed")}
    assert versions.totals_change(old, old).count() == 0


def test_exact_sum_is_decimal(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)] * 1000, "amount double")
    total = df.agg(F.sum(F.col("amount").cast("decimal(18,2)"))).first()[0]
    assert total == Decimal("600.00")


def test_retried_audit_write_does_not_repeat_a_version(spark):
    table = replay_table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    entry = table.log().where(F.col("version") == 11)
    table._append_log(entry.checkpoint(eager=True))
    log = table.log()
    assert log.count() == log.select("version").distinct().count() == 12
