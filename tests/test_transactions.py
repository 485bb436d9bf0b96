"""Transaction-side jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from ledgerline.jobs import transactions as J
from tests.compare import assert_same_rows

CASES = [
    (J.read_latest_snapshot, J.READ_LATEST_SNAPSHOT_SQL, False),
    (J.read_snapshot_as_of, J.READ_OLDEST_SNAPSHOT_SQL, False),
    (J.load_history, J.LOAD_HISTORY_SQL, True),
    (J.version_row_counts, J.VERSION_ROW_COUNTS_SQL, False),
    (J.load_history_report, J.LOAD_HISTORY_REPORT_SQL, False),
    (J.dedup_transactions, J.DEDUP_TRANSACTIONS_SQL, False),
    (J.filter_positive_amount, J.FILTER_POSITIVE_AMOUNT_SQL, False),
    (J.derive_transaction_date, J.DERIVE_TRANSACTION_DATE_SQL, False),
    (J.sum_by_customer_day, J.SUM_BY_CUSTOMER_DAY_SQL, False),
    (J.daily_customer_totals, J.DAILY_CUSTOMER_TOTALS_SQL, False),
    (J.to_serving_row, J.TO_SERVING_ROW_SQL, False),
    (J.preview_totals, J.PREVIEW_TOTALS_SQL, True),
    (J.totals_as_of_version, J.TOTALS_AS_OF_OLDEST_SQL, False),
    (J.customer_day_stats, J.CUSTOMER_DAY_STATS_SQL, False),
    (J.customer_spend_summary, J.CUSTOMER_SPEND_SUMMARY_SQL, False),
    (J.merchant_daily_totals, J.MERCHANT_DAILY_TOTALS_SQL, False),
    (J.date_totals, J.DATE_TOTALS_SQL, False),
    (J.top_customers_by_spend, J.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    (J.float_precision_loss, J.FLOAT_PRECISION_LOSS_SQL, False),
    (J.inject_duplicates, J.INJECT_DUPLICATES_SQL, False),
    (J.load_column_stats, J.LOAD_COLUMN_STATS_SQL, False),
    (J.customer_rolling_spend, J.CUSTOMER_ROLLING_SPEND_SQL, False),
    (J.weekly_customer_retention, J.WEEKLY_CUSTOMER_RETENTION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, duck, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql, ordered=ordered)
