"""Physical plans: shuffles, pushdown, pruning, and no Python evaluation."""

from __future__ import annotations

import re

import pytest

from ledgerline.jobs import landing, reports, transactions


@pytest.fixture(autouse=True)
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_two_shuffles_and_a_partial_limit(spark, sf001):
    plan = plan_text(transactions.daily_customer_totals(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[first_exchange:] and "Partial" in plan[first_exchange:]
    assert "PushedFilters: [IsNotNull(load_version), GreaterThanOrEqual(load_version" in plan


def test_time_travel_filters_reach_the_scan(spark, sf001):
    oldest = plan_text(transactions.read_snapshot_as_of(spark, sf001))
    assert re.search(r"PushedFilters: \[.*(EqualTo|LessThanOrEqual)\(load_version,", oldest)
    latest = max(r[0] for r in spark.read.parquet(f"{sf001}/load_log.parquet").select("version").collect())
    plan = plan_text(transactions.read_snapshot_as_of(spark, sf001, latest))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(load_version,", plan)
    assert re.search(r"PushedFilters: \[.*In\(load_version,", plan)


def test_unused_columns_are_not_read(spark, sf001):
    plan = plan_text(transactions.sum_by_customer_day(spark, sf001))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "merchant" not in read and "transaction_id" not in read


@pytest.mark.parametrize("job", [transactions.daily_customer_totals, landing.read_landing_csv,
                                 reports.version_total_series, reports.data_quality_by_load,
                                 landing.landing_vs_table_conflicts])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
