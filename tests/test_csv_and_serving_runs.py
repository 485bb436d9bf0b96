"""Loading CSV files, resuming a stopped ingest, and serving tables that later runs update."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.jobs import loads, serving
from ledgerline.plans.serving_table import ServingTable
from ledgerline.plans.versioned_table import VersionedTable, clone_of_folder
from ledgerline.sources.landing_files import read_landing_files
from tests.compare import assert_same_rows

DAY, NEXT_DAY = dt.date(2026, 3, 10), dt.date(2026, 3, 11)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_lines_of_a_file_read_in_many_blocks_are_numbered_in_order(spark):
    folder = scratch()
    texts = {"a.csv": [f"line {i}\r" for i in range(500)], "b.csv": ["header", "", "last"], "empty.csv": []}
    for name, lines in texts.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write("".join(line + "\n" for line in lines))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        rows = read_landing_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    got = {}
    for row in sorted(rows, key=lambda r: (r.batch_id, r.line_no)):
        got.setdefault(os.path.basename(row.file_name), []).append((row.line_no, row.line))
    assert got == {name: list(enumerate(lines)) for name, lines in texts.items() if lines}
    assert len({r.batch_id for r in rows}) == 2


def test_csv_files_load_like_stored_landing_lines(spark, sf0001):
    folder, work = scratch(), scratch()
    stored = spark.read.parquet(f"{sf0001}/landing_lines.parquet")
    for batch in stored.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("line_no", "line")))).collect():
        with open(f"{folder}/{batch[0]:020d}.csv", "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + "\n" for _, line in batch[1]))
    from_files, from_lines = VersionedTable(spark, f"{work}/files"), VersionedTable(spark, f"{work}/lines")
    report = loads.load_csv_files(spark, folder, from_files)
    expected = loads.resume_landing_ingest(spark, sf0001, from_lines)
    batch_id = F.regexp_extract("file_name", r"(\d+)\.csv$", 1).cast("long")
    assert as_set(report.select(batch_id, "status", "rows_appended", "rows_quarantined")) == as_set(expected)
    assert as_set(from_files.snapshot().select(*schemas.TXN_FIELDS)) == \
        as_set(from_lines.snapshot().select(*schemas.TXN_FIELDS))
    again = loads.load_csv_files(spark, folder, from_files)
    assert again.where("status = 'committed'").isEmpty()


def test_restarted_ingest_reports_the_whole_run(spark, duck, sf0001):
    table = clone_of_folder(spark, sf0001, f"{scratch()}/table")
    first = as_set(loads.resume_landing_ingest(spark, sf0001, table))
    n_versions = table.log().count()
    assert as_set(loads.resume_landing_ingest(spark, sf0001, table)) == first
    assert table.log().count() == n_versions
    assert_same_rows(loads.resume_landing_ingest(spark, sf0001, table), duck(sf0001), loads.RESUME_LANDING_INGEST_SQL)


def files_by_day(path: str) -> dict[str, list[str]]:
    return {day: sorted(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if "=" in day}


def test_second_serving_run_changes_no_file(spark, duck, sf0001):
    path = f"{scratch()}/served"
    serving.serve_daily_totals(spark, sf0001, path)
    before = files_by_day(path)
    served = serving.serve_daily_totals(spark, sf0001, path)
    assert files_by_day(path) == before
    assert_same_rows(served, duck(sf0001), serving.SERVE_DAILY_TOTALS_SQL)


def test_upsert_rewrites_changed_days_and_empties_deleted_ones(spark):
    path = f"{scratch()}/served"
    table = ServingTable(spark, path)

    def rows(*values):
        return spark.createDataFrame(list(values), schemas.SERVED_TOTAL)

    table.upsert(rows(("A", DAY, 1.0), ("B", DAY, None), ("A", NEXT_DAY, 2.0)))
    before = files_by_day(path)
    table.upsert(rows(("A", DAY, 1.0), ("B", DAY, None), ("A", NEXT_DAY, 3.0)))
    after = files_by_day(path)
    assert after[f"transaction_date={DAY}"] == before[f"transaction_date={DAY}"]
    assert after[f"transaction_date={NEXT_DAY}"] != before[f"transaction_date={NEXT_DAY}"]
    gone = rows(("A", DAY, 0.0), ("B", DAY, 0.0)).select(*schemas.SERVED_KEY)
    table.upsert(rows(), delete_keys=gone)
    assert as_set(table.read()) == [("A", NEXT_DAY, 3.0)]
    table.upsert(rows(("C", DAY, 4.0)))
    assert as_set(table.read()) == [("A", NEXT_DAY, 3.0), ("C", DAY, 4.0)]
