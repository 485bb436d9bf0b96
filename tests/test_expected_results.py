"""Results worked out by hand for a few made-up rows, with NULLs, copies and ties."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.jobs import reports, serving
from ledgerline.operators import totals, versions
from ledgerline.plans.serving_table import ServingTable
from ledgerline.plans.versioned_table import VersionedTable
from ledgerline.sources import csv_files, landing
from ledgerline.streaming import jobs as streams

UTC = dt.timezone.utc
DAY = dt.date(2026, 3, 10)


def at(day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def stored(spark, rows):
    return spark.createDataFrame(rows, schemas.STORED_TRANSACTION)


def log_row(version, mode="Append"):
    return (version, at(20 + version), "WRITE", mode, None, "job", f"{version}.csv", "engine")


@pytest.mark.parametrize("amounts, total", [
    ([1.005, 1.005], 2.01), ([0.004], 0.004), ([1e17, 1.0], 1e17 + 1), ([0.1] * 10, 1.0), ([12.34, 0.66], 13.0),
    ([2e18, 1.0], 2e18), ([3e40], 3e40), ([4e-12, 4e-12], 8e-12), ([6e-11, 1.0, None], 1.0 + 6e-11)])
def test_totals_are_exact_for_any_amount(spark, amounts, total):
    rows = stored(spark, [(1, str(i), "C1", a, at(10), "S") for i, a in enumerate(amounts)])
    assert [r.daily_total for r in totals.sum_by_customer_day(rows).collect()] == [total]


def test_changes_between_versions_name_an_amount_beyond_their_range(spark):
    rows = stored(spark, [(1, "a", "C1", 2e18, at(10), "S")])
    log = spark.createDataFrame([log_row(1)], schemas.LOAD_LOG)
    with pytest.raises(Exception, match="amount out of range: 2.0E18"):
        versions.version_total_series(rows, log).collect()


def test_csv_text(spark, tmp_path):
    rows = [("a,b", " C1 ", 12345678.9, at(10), 'say "x"'), (None, "", 1e-7, None, "two\nlines"), ("t", "C2", -0.5, at(10), None)]
    df = spark.createDataFrame(rows, schemas.TRANSACTION)
    csv_files.write_csv(df.coalesce(1), str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert text == (
        "transaction_id,customer_id,amount,timestamp,merchant\n"
        '"a,b"," C1 ",12345678.9,2026-03-10T01:00:00Z,"say ""x"""\n'
        ',"",0.0000001,,"two\nlines"\n'
        "t,C2,-0.5,2026-03-10T01:00:00Z,\n")
    assert sorted(map(str, csv_files.read_csv(spark, str(tmp_path / "out")).collect())) == sorted(map(str, df.collect()))


def test_any_csv_text_reads_back_unchanged(spark, tmp_path):
    # Made-up texts with every kind of line end, quote and space.
    texts = ["a\rb", "a\r\nb", "\r", "\n", "\n\n", "a\n\nb", "a\n", '"', '""', '"\r\n"', ",", "\t", "é ", "a\\b", "'", "", None]
    rows = [(t, texts[i - 1], float(i), at(10), texts[i - 2]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.TRANSACTION).repartition(4)
    for _ in range(2):
        csv_files.write_csv(df, str(tmp_path / "out"))
    assert sorted(map(str, csv_files.read_csv(spark, str(tmp_path / "out")).collect())) == sorted(map(str, df.collect()))
    csv_files.write_csv(df.limit(0), str(tmp_path / "none"))
    assert csv_files.read_csv(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("amount, good", [("1.5", True), ("1.5\r", False), (" 1.5", True), ("1.5\x85", False)])
def test_nothing_may_follow_an_amount(spark, amount, good):
    lines = [(1, "1.csv", at(1), 0, "transaction_id,amount,customer_id"), (1, "1.csv", at(1), 1, f"a,{amount},C1")]
    judged = landing.judged_lines(spark.createDataFrame(lines, schemas.LANDING_LINE))
    assert [r.verdict for r in judged.collect()] == ["ok" if good else "bad_amount"]


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, reports.sample_transactions(spark, sf001, 0.05).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0]


def test_created_serving_table_has_its_columns(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path / "served")).create()
    assert spark.read.parquet(table.path).dtypes == [
        ("customer_id", "string"), ("transaction_date", "date"), ("daily_total", "float")]
    new = spark.createDataFrame([("C1", DAY, 1.5)], schemas.SERVED_TOTAL)
    assert [tuple(r) for r in table.upsert(new).read().collect()] == [("C1", DAY, 1.5)]


def test_file_without_header_is_refused(spark):
    lines = spark.createDataFrame([(1, "1.csv", at(1), 1, "a,b"), (1, "1.csv", at(1), 2, "")], schemas.LANDING_LINE)
    assert [tuple(r) for r in landing.batch_schema_check(lines).collect()] == [(1, "refused", 1)]


def _folder(spark, path, txns, log, served=None):
    stored(spark, txns).write.parquet(f"{path}/txn_loads.parquet")
    spark.createDataFrame(log, schemas.LOAD_LOG).write.parquet(f"{path}/load_log.parquet")
    if served is not None:
        spark.createDataFrame(served, schemas.SERVED_TOTAL).write.parquet(f"{path}/served_totals.parquet")
    return str(path)


def test_refresh_treats_rows_without_id_as_one_group(spark, tmp_path):
    folder = _folder(spark, tmp_path, [(1, None, "C1", 5.0, at(10, 5), "S"), (2, None, "C1", 7.0, at(10, 2), "S")],
                     [log_row(1), log_row(2)], [])
    assert [tuple(r) for r in serving.incremental_totals_refresh(spark, folder).collect()] == [("C1", DAY, 7.0)]


def test_serving_creates_a_missing_table(spark, tmp_path):
    folder = _folder(spark, tmp_path, [(1, "a", "C1", 5.0, at(10), "S")], [log_row(1)])
    assert [tuple(r) for r in serving.serve_daily_totals(spark, folder).collect()] == [("C1", DAY, 5.0)]


def test_a_missing_serving_table_is_not_created_in_the_given_folder(spark, tmp_path):
    assert serving.create_served_table(spark, str(tmp_path)).dtypes == [
        ("customer_id", "string"), ("transaction_date", "date"), ("daily_total", "float")]
    assert not list(tmp_path.iterdir())


def test_weekly_retention(spark):
    days = [("C1", dt.date(2026, 3, 2)), ("C1", dt.date(2026, 3, 8)), ("C1", dt.date(2026, 3, 16)),
            ("C2", dt.date(2026, 3, 8)), ("c2", dt.date(2026, 3, 9)), (None, DAY), ("C3", None)]
    daily = spark.createDataFrame([(c, d, 1.0) for c, d in days], schemas.DAILY_TOTAL)
    monday = dt.date(2026, 3, 2)
    assert sorted(tuple(r) for r in totals.weekly_retention(daily).collect()) == [
        (monday, 0, 2, 2), (monday, 2, 2, 1), (dt.date(2026, 3, 9), 0, 1, 1)]


@pytest.mark.parametrize("step", ["write_accepted", None])
def test_landing_stream_resumes_without_losing_rows(spark, tmp_path, monkeypatch, step):
    lines = [(1, "1.csv", at(1), 0, "transaction_id,customer_id,amount,timestamp,merchant"),
             (1, "1.csv", at(1), 1, "a,C1,1.5,2026-03-10T00:00:00Z,S")]
    spark.createDataFrame(lines, schemas.LANDING_LINE).coalesce(1).write.parquet(f"{tmp_path}/lines")
    table = VersionedTable(spark, f"{tmp_path}/table")

    def run():
        streams.ingest_landing_stream(spark, f"{tmp_path}/lines", table, f"{tmp_path}/run")
    if step:
        with monkeypatch.context() as stopped:
            stopped.setattr(streams, step, lambda *a: 1 / 0)
            with pytest.raises(Exception):
                run()
    run()
    assert spark.read.parquet(f"{tmp_path}/run/accepted").select("transaction_id").collect() == [("a",)]
    assert table.snapshot().count() == 1
