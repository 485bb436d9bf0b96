"""Jobs that write versions, CSV files or the serving table, against reference SQL."""

from __future__ import annotations

import pytest

from ledgerline import schemas
from ledgerline.jobs import loads as L
from ledgerline.jobs import serving as S
from ledgerline.plans.versioned_table import VersionedTable
from tests.compare import assert_same_rows
from tests.test_expected_results import at

CASES = [
    (L.append_load, L.APPEND_LOAD_SQL, False),
    (L.overwrite_load, L.OVERWRITE_LOAD_SQL, False),
    (L.ingest_landing_batch, L.INGEST_LANDING_BATCH_SQL, False),
    (L.resume_landing_ingest, L.RESUME_LANDING_INGEST_SQL, False),
    (L.load_files_with_new_column, L.LOAD_FILES_WITH_NEW_COLUMN_SQL, False),
    (L.merge_new_transactions, L.MERGE_NEW_TRANSACTIONS_SQL, False),
    (L.write_transactions_csv, L.WRITE_TRANSACTIONS_CSV_SQL, False),
    (S.create_served_table, S.CREATE_SERVED_TABLE_SQL, False),
    (S.read_served_totals, S.READ_SERVED_TOTALS_SQL, False),
    (S.served_customer_history, S.SERVED_CUSTOMER_HISTORY_SQL, True),
    (S.serve_daily_totals, S.SERVE_DAILY_TOTALS_SQL, False),
    (S.upsert_served_totals, S.UPSERT_SERVED_TOTALS_SQL, False),
    (S.backfill_served_range, S.BACKFILL_SERVED_RANGE_SQL, False),
    (S.stale_served_keys, S.STALE_SERVED_KEYS_SQL, False),
    (S.served_vs_recomputed, S.SERVED_VS_RECOMPUTED_SQL, False),
    (S.incremental_totals_refresh, S.INCREMENTAL_TOTALS_REFRESH_SQL, False),
    (S.daily_run, S.DAILY_RUN_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_write_job_matches_reference_sql(spark, duck, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql, ordered=ordered)


def test_new_column_is_admitted_once(spark, tmp_path):
    # Made-up files: one without the column, two with it, one with another unknown column, one without a header.
    files = {1: ["transaction_id,amount", "a,1"], 2: ["Channel,transaction_id,amount", "web,b,2", ",c,3", "web,d,x"],
             3: ["transaction_id,channel,channel", "e,web,app"], 4: ["transaction_id,amount,channel", 'f,4," ""app"""'],
             5: ["channel,color", "web,red"]}
    rows = [(b, f"{b}.csv", at(1), i, text) for b, texts in files.items() for i, text in enumerate(texts)]
    rows.append((6, "6.csv", at(1), 1, "no,header"))
    spark.createDataFrame(rows, schemas.LANDING_LINE).write.parquet(f"{tmp_path}/landing_lines.parquet")
    table = VersionedTable(spark, f"{tmp_path}/table")
    old = table.append(spark.createDataFrame([("old", "C1", 1.0, at(1), "S")], schemas.TRANSACTION))
    for _ in range(2):
        got = L.load_files_with_new_column(spark, str(tmp_path), "channel", table)
        assert [tuple(r) for r in got.select("batch_id", "line_no", "transaction_id", "amount", "channel")
                .orderBy("batch_id", "line_no").collect()] == [
                    (2, 1, "b", 2.0, "web"), (2, 2, "c", 3.0, None), (4, 1, "f", 4.0, ' "app"')]
        wide = table.with_text_column("channel")
        stored = wide.snapshot().select("load_version", "transaction_id", "channel").orderBy("load_version", "transaction_id")
        assert [tuple(r) for r in stored.collect()] == [
            (old, "old", None), (old + 1, "b", "web"), (old + 1, "c", None), (old + 2, "f", ' "app"')]
    assert table.snapshot(old).columns == schemas.STORED_FIELDS
    refused = spark.read.parquet(f"{table.root}/refused_files").orderBy("batch_id").collect()
    assert [r["batch_id"] for r in refused] == [3, 5, 6]
    bad = spark.read.parquet(f"{table.root}/quarantine").select("batch_id", "line_no", "verdict").collect()
    assert [tuple(r) for r in bad] == [(2, 3, "bad_amount")]
