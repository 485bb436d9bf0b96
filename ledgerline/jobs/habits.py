"""Jobs that describe how customers buy, from the valid transactions of the current snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.money import exact_total
from ledgerline.jobs.sql import LATEST_KEPT, LATEST_TOTALS
from ledgerline.jobs.transactions import latest_kept
from ledgerline.operators import habits
from ledgerline.operators.totals import KEY

PURCHASE_SESSIONS_SQL = LATEST_KEPT + """,
marked AS (
  SELECT *, coalesce("timestamp" > lag("timestamp") OVER w + INTERVAL 30 MINUTE, true) AS begins
  FROM kept WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY "timestamp")
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT customer_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS txn_count,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total
FROM numbered GROUP BY customer_id, session
"""


def purchase_sessions(spark: SparkSession, folder: str, pause: str = "30 minutes") -> DataFrame:
    """Each customer's valid purchases in sessions, parted by pauses of more than 30 minutes."""
    return habits.purchase_sessions(latest_kept(spark, folder), pause)


UNUSUAL_CUSTOMER_DAYS_SQL = LATEST_TOTALS + """,
cents AS (
  SELECT customer_id, transaction_date, daily_total, CAST(round(daily_total * 100) AS HUGEINT) AS c FROM totals
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
medians AS (
  SELECT customer_id, v[(len(v) + 1) // 2] + v[len(v) // 2 + 1] AS m2
  FROM (SELECT customer_id, list_sort(list(c)) AS v FROM cents GROUP BY 1)
),
deviations AS (
  SELECT customer_id, m2, v[(len(v) + 1) // 2] + v[len(v) // 2 + 1] AS d4
  FROM (SELECT customer_id, m2, list_sort(list(abs(2 * c - m2))) AS v FROM cents JOIN medians USING (customer_id) GROUP BY 1, 2)
)
SELECT customer_id, transaction_date, daily_total, m2 / 200.0 AS median_total, d4 / 400.0 AS median_deviation
FROM cents JOIN deviations USING (customer_id) WHERE 2 * abs(2 * c - m2) > 5 * d4
"""


def unusual_customer_days(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Days on which a customer spent far more or far less than usual."""
    return habits.unusual_days(latest_kept(spark, folder).groupBy(*KEY).agg(exact_total("amount").alias("total")), k)


def merchants_used_together(spark: SparkSession, folder: str, one_in: int = 20) -> DataFrame:
    """Sets of merchants that at least a twentieth of all customers use, and how far that exceeds chance."""
    return habits.merchants_used_together(latest_kept(spark, folder), one_in)
