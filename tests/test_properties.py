"""The flagship against a plain-Python brute force on random small tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline import schemas
from ledgerline.operators import totals

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 10, tzinfo=UTC)

# Made-up rows: few ids, customers and merchants so copies and ties are common,
# amounts with NULL, NaN, zero and negatives, times with NULL and day edges.
ids = st.sampled_from(["t1", "t2", "t3", "t4", None])
customers = st.sampled_from(["C1", "c1", "C1 ", "C2", None])
amounts = st.one_of(st.none(), st.just(float("nan")),
                    st.integers(-500, 5000).map(lambda c: c / 100.0))
times = st.one_of(st.none(), st.integers(-2, 3 * 86400 + 2).map(lambda s: BASE + dt.timedelta(seconds=s)))
merchants = st.sampled_from(["STORE_1", "store_1", None])
rows = st.lists(st.tuples(st.integers(0, 3), ids, customers, amounts, times, merchants), max_size=25)


def brute_force(table):
    def key(r):
        parts = []
        for v in (r[4], r[0], r[3], r[2], r[5]):
            if v is None:
                parts.append((1, 0))
            elif isinstance(v, float) and math.isnan(v):
                parts.append((0, float("inf"), 1))
            else:
                parts.append((0, v, 0))
        return parts
    best = {}
    for r in table:
        if r[1] not in best or key(r) < key(best[r[1]]):
            best[r[1]] = r
    out = {}
    for r in best.values():
        a = r[3]
        if a is None or math.isnan(a) or a <= 0:
            continue
        day = None if r[4] is None else r[4].astimezone(UTC).date()
        out[(r[2], day)] = out.get((r[2], day), Decimal(0)) + Decimal(str(a))
    return {k: float(v) for k, v in out.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_flagship_matches_brute_force(spark, table):
    df = spark.createDataFrame(table, schemas.STORED_TRANSACTION)
    got = {(r.customer_id, r.transaction_date): r.daily_total
           for r in totals.daily_customer_totals(df).collect()}
    assert got == brute_force(table)
