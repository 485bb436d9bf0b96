"""Sessions, unusual days, merchant sets and estimates from stored summaries."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline.jobs import habits, reports, transactions
from ledgerline.operators import habits as operators
from ledgerline.plans.load_summaries import LoadSummaries
from tests.compare import assert_same_rows

CASES = [(habits.purchase_sessions, habits.PURCHASE_SESSIONS_SQL), (habits.unusual_customer_days, habits.UNUSUAL_CUSTOMER_DAYS_SQL)]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_their_sql(spark, duck, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), duck(folder), sql) > 0


def test_sessions_join_over_midnight_and_end_after_the_pause(spark):
    start = dt.datetime(2026, 3, 10, 23, 30, tzinfo=dt.timezone.utc)
    # Minutes after 23:30; a pause of exactly 30 minutes does not end a session.
    minutes = {"C1": [0, 0, 29, 59, 89], "C2": [0, 31], "C3": [20, 50.02], None: [0]}
    rows = [(c, start + dt.timedelta(minutes=m), 0.1) for c, ms in minutes.items() for m in ms] + [("C1", None, 5.0)]
    kept = spark.createDataFrame(rows, "customer_id string, timestamp timestamp, amount double").selectExpr(
        "*", "to_date(timestamp) AS transaction_date")
    got = sorted((r.customer_id, (r.session_end - r.session_start).total_seconds(), r.txn_count, r.total)
                 for r in operators.purchase_sessions(kept).collect())
    assert got == [("C1", 89 * 60, 5, 0.5), ("C2", 0, 1, 0.1), ("C2", 0, 1, 0.1), ("C3", 0, 1, 0.1), ("C3", 0, 1, 0.1)]


def test_exactly_k_deviations_are_usual(spark):
    totals = {"C1": [10, 11, 9, 15, "15.01", 10, 10, 9, 11], "C2": [1, 900], "C3": [5, 5, 5, "5.01"], None: [1, 1, 50]}
    rows = [(c, dt.date(2026, 3, 1 + i), Decimal(x)) for c, xs in totals.items() for i, x in enumerate(xs)]
    daily = spark.createDataFrame(rows, "customer_id string, transaction_date date, total decimal(38,10)")
    assert sorted((r.customer_id, r.daily_total, r.median_total, r.median_deviation) for r in operators.unusual_days(daily).collect()) == [
        ("C1", 15.01, 10.0, 1.0), ("C3", 5.01, 5.0, 0.0)]


@pytest.mark.parametrize("one_in", [4, 20])
def test_merchant_sets_equal_a_plain_count(spark, one_in):
    chance = random.Random(one_in)
    uses = {f"C{i}": {m for m in "abcdefg" if chance.random() < (0.9 if m < "c" else 0.3)} for i in range(120)}
    rows = [(c, m) for c, ms in uses.items() for m in ms] * 2 + [(None, "a"), ("C999", None)]
    n, counts = sum(map(bool, uses.values())), defaultdict(int)
    for ms in uses.values():
        for size in range(1, len(ms) + 1):
            for subset in itertools.combinations(sorted(ms), size):
                counts[subset] += 1
    want = {}
    for subset, freq in counts.items():
        if len(subset) > 1 and freq * one_in >= n:
            expected = 1.0
            for m in subset:
                expected *= counts[m,] / n
            want[subset] = (freq, pytest.approx(freq / n / expected))
    got = operators.merchants_used_together(spark.createDataFrame(rows, "customer_id string, merchant string"), one_in)
    assert {tuple(r.merchants): (r.customers, r.lift) for r in got.collect()} == want and want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_estimates_stay_within_their_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    rows, log = reports._rows_and_log(spark, folder)
    got = {r.version: r for r in reports.snapshot_estimates_by_version(spark, folder).collect()}
    versions = sorted(r.version for r in log.select("version").collect())
    assert sorted(got) == versions
    for v in {versions[0], versions[len(versions) // 2], versions[-1]}:
        stored = transactions.snapshot_at(spark, folder, v).collect()
        for name, column in (("approx_ids", "transaction_id"), ("approx_customers", "customer_id")):
            exact = len({r[column] for r in stored} - {None})
            assert abs(got[v][name] - exact) <= 0.05 * exact
        amounts = sorted(r.amount for r in stored if r.amount is not None and r.amount == r.amount)
        low, high = (sum(a < got[v].median_amount for a in amounts), sum(a <= got[v].median_amount for a in amounts))
        slack = 0.01 * len(amounts) + 1
        assert low < high and low + 1 - slack <= len(amounts) / 2 <= high + slack


def test_summaries_are_written_once(spark, sf0001, tmp_path):
    rows, log = reports._rows_and_log(spark, sf0001)
    versions = sorted(r.version for r in log.select("version").collect())
    summaries = LoadSummaries(spark, f"{tmp_path}/summaries")
    summaries.add_missing(rows, log.where(f"version < {versions[-1]}"))
    # Only the last load may be read now.
    summaries.add_missing(rows.where(f"load_version = {versions[-1]}"), log).add_missing(rows.limit(0), log)
    assert sorted(r.load_version for r in summaries.read().collect()) == versions
    whole = reports.snapshot_estimates_by_version(spark, sf0001)
    assert sorted(map(tuple, summaries.estimates_by_version(log).select("version", "approx_ids").collect())) == sorted(
        map(tuple, whole.select("version", "approx_ids").collect()))
