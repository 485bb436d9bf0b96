"""Quality, version and approximate jobs: against reference SQL or exact answers."""

from __future__ import annotations

import math

import pytest

from ledgerline.jobs import reports as R
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (R.customer_id_variants, R.CUSTOMER_ID_VARIANTS_SQL),
    (R.duplicate_transaction_report, R.DUPLICATE_TRANSACTION_REPORT_SQL),
    (R.ids_lost_to_dedup, R.IDS_LOST_TO_DEDUP_SQL),
    (R.replayed_loads, R.REPLAYED_LOADS_SQL),
    (R.orphan_load_versions, R.ORPHAN_LOAD_VERSIONS_SQL),
    (R.late_transactions_by_load, R.LATE_TRANSACTIONS_BY_LOAD_SQL),
    (R.data_quality_by_load, R.DATA_QUALITY_BY_LOAD_SQL),
    (R.late_rows_by_date, R.LATE_ROWS_BY_DATE_SQL),
    (R.heavy_customers, R.HEAVY_CUSTOMERS_SQL),
    (R.totals_change_between_versions, R.TOTALS_CHANGE_BETWEEN_VERSIONS_SQL),
    (R.version_total_series, R.VERSION_TOTAL_SERIES_SQL),
    (R.totals_revision_history, R.TOTALS_REVISION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, duck, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql)


EXACT_PER_DAY = R.LATEST_KEPT + """
SELECT transaction_date, count(DISTINCT customer_id) AS customers, count(*) AS n,
       list(amount ORDER BY amount) AS amounts
FROM kept WHERE transaction_date IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_customers_within_ten_percent(spark, duck, request, which):
    folder = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in duck(folder).sql(EXACT_PER_DAY).fetchall()}
    got = {r.transaction_date: r.approx_customers
           for r in R.approx_distinct_customers_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.1 * n, (d, got[d], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_rank_rule(spark, duck, request, which):
    folder = request.getfixturevalue(which)
    exact = {r[0]: (r[2], r[3]) for r in duck(folder).sql(EXACT_PER_DAY).fetchall()}
    got = {r.transaction_date: r for r in R.approx_amount_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, (n, amounts) in exact.items():
        for q, value in [(0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, (d, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (d, q, value)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_ids_within_five_percent(spark, duck, request, which):
    folder = request.getfixturevalue(which)
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).sql(
        "SELECT load_version, count(*), count(DISTINCT transaction_id) FROM txn_loads "
        "WHERE load_version IN (SELECT version FROM load_log) GROUP BY 1").fetchall()}
    got = {r.version: r for r in R.approx_distinct_ids_per_load(spark, folder).collect()}
    assert set(got) == set(exact)
    for v, (n, ids) in exact.items():
        assert got[v].num_rows == n
        assert abs(got[v].approx_ids - ids) <= 0.05 * ids


def test_sample_is_seeded_sub_multiset_of_the_snapshot(spark, duck, sf001):
    from collections import Counter
    from pyspark.sql import functions as F
    _, snap = duck_rows(duck(sf001), R.LATEST_SNAPSHOT + "SELECT * FROM snapshot")
    a = R.sample_transactions(spark, sf001)
    cols = [F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c) for c in a.columns]
    rows_a = [tuple(r) for r in a.select(*cols).collect()]
    rows_b = [tuple(r) for r in R.sample_transactions(spark, sf001).select(*cols).collect()]
    rows_c = [tuple(r) for r in R.sample_transactions(spark, sf001, seed=7).select(*cols).collect()]
    assert Counter(rows_a) == Counter(rows_b)
    assert Counter(rows_a) != Counter(rows_c)
    whole = Counter(tuple(r) for r in snap)
    assert not (Counter(rows_a) - whole)
    n = len(snap)
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
