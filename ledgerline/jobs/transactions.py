"""Jobs over the versioned transaction table: snapshots, cleaning, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.jobs.sql import (LATEST_BOUNDS_SQL, LATEST_KEPT, LATEST_TOTALS, OLDEST_BOUNDS_SQL,
                                 SNAPSHOT_SQL, DEDUP_SQL, KEPT_SQL, DAILY_TOTALS_SQL, with_ctes)
from ledgerline.operators import cleaning, snapshot, totals
from ledgerline.schemas import STORED_FIELDS, TXN_FIELDS
from ledgerline.session import shared_root
from ledgerline.sources.tables import open_folder


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = open_folder(spark, folder)
    return snapshot.read_snapshot(t.txn_loads(spark), t.load_log(spark))


def snapshot_at(spark: SparkSession, folder: str, version: int | None) -> DataFrame:
    t = open_folder(spark, folder)
    log = t.load_log(spark)
    if version is None:
        version = snapshot.least_version(log)
    return snapshot.read_snapshot(t.txn_loads(spark), log, version)


def latest_kept(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.kept_rows(latest_snapshot(spark, folder))


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals.daily_totals(latest_kept(spark, folder))


# --- scans -------------------------------------------------------------------

READ_LATEST_SNAPSHOT_SQL = with_ctes(LATEST_BOUNDS_SQL, SNAPSHOT_SQL) + "SELECT * FROM snapshot"


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The table's current snapshot, repeated rows kept, with load versions."""
    return latest_snapshot(spark, folder)


READ_OLDEST_SNAPSHOT_SQL = with_ctes(OLDEST_BOUNDS_SQL, SNAPSHOT_SQL) + "SELECT * FROM snapshot"


def read_snapshot_as_of(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Time travel: the table as it was at committed ``version``.

    Without a version, reads the oldest committed version, as the history
    report does. An unknown version raises :class:`UnknownVersionError`.
    """
    return snapshot_at(spark, folder, version)


LOAD_HISTORY_SQL = """
SELECT l.version, l.committed_at, l.operation, l.mode, l.read_version, l.source_file,
       coalesce(c.n, 0) AS num_rows
FROM load_log l LEFT JOIN (SELECT load_version, count(*) AS n FROM txn_loads GROUP BY 1) c
  ON c.load_version = l.version
ORDER BY l.version DESC
"""


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed write, newest first, with the rows it stored."""
    t = open_folder(spark, folder)
    return snapshot.load_history(t.txn_loads(spark), t.load_log(spark))


VERSION_ROW_COUNTS_SQL = """
WITH l AS (
  SELECT version,
         coalesce((SELECT max(o.version) FROM load_log o
                   WHERE o.mode = 'Overwrite' AND o.version <= x.version),
                  (SELECT min(version) FROM load_log)) AS base_version
  FROM load_log x
)
SELECT l.version, l.base_version,
       (SELECT count(*) FROM txn_loads t
        WHERE t.load_version BETWEEN l.base_version AND l.version
          AND t.load_version IN (SELECT version FROM load_log)) AS visible_rows
FROM l
"""


def version_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows visible at every committed version."""
    t = open_folder(spark, folder)
    return snapshot.version_row_counts(t.txn_loads(spark), t.load_log(spark))


LOAD_HISTORY_REPORT_SQL = """
WITH cur AS (
  SELECT max(version) AS v,
         coalesce(max(CASE WHEN mode = 'Overwrite' THEN version END), min(version)) AS base
  FROM load_log
), old AS (SELECT min(version) AS v, min(version) AS base FROM load_log)
SELECT 'current' AS label, cur.v AS version,
       (SELECT count(*) FROM txn_loads t WHERE t.load_version BETWEEN cur.base AND cur.v
          AND t.load_version IN (SELECT version FROM load_log)) AS visible_rows
FROM cur
UNION ALL
SELECT 'oldest', old.v,
       (SELECT count(*) FROM txn_loads t WHERE t.load_version BETWEEN old.base AND old.v
          AND t.load_version IN (SELECT version FROM load_log))
FROM old
"""


def load_history_report(spark: SparkSession, folder: str, history_rows: int = 20) -> DataFrame:
    """Print the newest writes, newest first; return the row counts of the current and oldest versions."""
    t = open_folder(spark, folder)
    log = t.load_log(spark)
    shared_root(spark)
    history = snapshot.load_history(t.txn_loads(spark), log).checkpoint(eager=True)
    history.orderBy(F.desc("version")).show(history_rows, truncate=False)
    return snapshot.history_report(history, log)


# --- cleaning steps ----------------------------------------------------------

DEDUP_TRANSACTIONS_SQL = with_ctes(LATEST_BOUNDS_SQL, SNAPSHOT_SQL, DEDUP_SQL) + "SELECT * FROM dedup"


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id over the whole latest snapshot."""
    return cleaning.dedup(latest_snapshot(spark, folder)).select(*STORED_FIELDS)


FILTER_POSITIVE_AMOUNT_SQL = with_ctes(LATEST_BOUNDS_SQL, SNAPSHOT_SQL) + \
    "SELECT * FROM snapshot WHERE amount > 0 AND NOT isnan(amount)"


def filter_positive_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with a positive amount (no dedup)."""
    return cleaning.keep_positive(latest_snapshot(spark, folder))


DERIVE_TRANSACTION_DATE_SQL = with_ctes(LATEST_BOUNDS_SQL, SNAPSHOT_SQL) + \
    """SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date FROM snapshot"""


def derive_transaction_date(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with their UTC calendar date."""
    return cleaning.with_transaction_date(latest_snapshot(spark, folder))


SUM_BY_CUSTOMER_DAY_SQL = with_ctes(LATEST_BOUNDS_SQL, SNAPSHOT_SQL) + """
SELECT customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date,
       CAST(sum(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18, 2)))
            AS DOUBLE) AS daily_total
FROM snapshot GROUP BY 1, 2
"""


def sum_by_customer_day(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sum per customer and UTC day over all visible rows."""
    return totals.sum_by_customer_day(latest_snapshot(spark, folder))


# --- daily totals ------------------------------------------------------------

DAILY_CUSTOMER_TOTALS_SQL = LATEST_TOTALS + "SELECT * FROM totals"


def daily_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: valid spend per customer per UTC day over the latest snapshot."""
    return latest_totals(spark, folder)


TO_SERVING_ROW_SQL = LATEST_TOTALS + \
    "SELECT customer_id, transaction_date, CAST(daily_total AS FLOAT) AS daily_total FROM totals"


def to_serving_row(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals as serving rows (32-bit float totals)."""
    return totals.to_serving_row(latest_totals(spark, folder))


PREVIEW_TOTALS_SQL = LATEST_TOTALS + """
SELECT * FROM totals ORDER BY customer_id ASC NULLS FIRST, transaction_date ASC NULLS FIRST LIMIT 20
"""


def preview_totals(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` daily totals in key order."""
    return totals.preview(latest_totals(spark, folder), n=n)


TOTALS_AS_OF_OLDEST_SQL = with_ctes(OLDEST_BOUNDS_SQL, SNAPSHOT_SQL, DEDUP_SQL, KEPT_SQL,
                                    DAILY_TOTALS_SQL) + "SELECT * FROM totals"


def totals_as_of_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Flagship totals over the snapshot at ``version`` (default: the oldest)."""
    return totals.daily_totals(cleaning.kept_rows(snapshot_at(spark, folder, version)))


CUSTOMER_DAY_STATS_SQL = LATEST_KEPT + """
SELECT customer_id, transaction_date, count(*) AS txn_count, min(amount) AS min_amount,
       max(amount) AS max_amount,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) / count(*) AS avg_amount,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total
FROM kept GROUP BY 1, 2
"""


def customer_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, mean and total of kept transactions per customer-day."""
    return totals.customer_day_stats(latest_kept(spark, folder))


CUSTOMER_SPEND_SUMMARY_SQL = LATEST_KEPT + """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_spend,
       count(*) AS txn_count, count(DISTINCT transaction_date) AS active_days,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM kept GROUP BY 1
"""


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: total spend, transactions, active days, first and last day."""
    return totals.customer_spend_summary(latest_kept(spark, folder))


MERCHANT_DAILY_TOTALS_SQL = LATEST_KEPT + """
SELECT merchant, transaction_date, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total,
       count(*) AS txn_count, count(DISTINCT customer_id) AS customers
FROM kept GROUP BY 1, 2
"""


def merchant_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Kept spend per merchant and UTC day with transaction and customer counts."""
    return totals.merchant_daily_totals(latest_kept(spark, folder))


DATE_TOTALS_SQL = LATEST_KEPT + """
SELECT transaction_date, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total,
       count(*) AS txn_count, count(DISTINCT customer_id) AS customers
FROM kept GROUP BY 1
"""


def date_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Kept spend per UTC day over all customers."""
    return totals.date_totals(latest_kept(spark, folder))


TOP_CUSTOMERS_BY_SPEND_SQL = LATEST_KEPT + """
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, total_spend
FROM (SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_spend
      FROM kept WHERE customer_id IS NOT NULL GROUP BY 1)
ORDER BY total_spend DESC, customer_id ASC LIMIT 10
"""


def top_customers_by_spend(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest kept spend."""
    return totals.top_customers(latest_kept(spark, folder), n)


FLOAT_PRECISION_LOSS_SQL = LATEST_TOTALS + """
SELECT customer_id, transaction_date, daily_total AS exact_total,
       CAST(daily_total AS FLOAT) AS served_total
FROM totals
WHERE round(CAST(CAST(daily_total AS FLOAT) AS DOUBLE), 2) <> round(daily_total, 2)
"""


def float_precision_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals whose served 32-bit float loses the exact cents."""
    return totals.float_precision_loss(latest_totals(spark, folder))


# --- per-load views ----------------------------------------------------------

INJECT_DUPLICATES_SQL = """
WITH latest AS (SELECT * FROM txn_loads WHERE load_version = (SELECT max(version) FROM load_log))
SELECT * FROM latest
UNION ALL
(SELECT * FROM latest
 ORDER BY transaction_id ASC NULLS LAST, "timestamp" ASC NULLS LAST, amount ASC NULLS LAST,
          customer_id ASC NULLS LAST, merchant ASC NULLS LAST
 LIMIT 20)
"""


def inject_duplicates(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """A test batch: the newest committed load plus copies of its first ``k`` rows."""
    t = open_folder(spark, folder)
    newest = snapshot.resolve(t.load_log(spark)).version
    load = t.txn_loads(spark).where(F.col("load_version") == newest)
    order = [F.asc_nulls_last(c) for c in ["transaction_id", "timestamp", "amount",
                                           "customer_id", "merchant"]]
    return load.unionByName(load.orderBy(*order).limit(k))


def _stats_sql() -> str:
    parts = []
    for c in TXN_FIELDS:
        q = f'"{c}"'
        parts.append(f"min({q}) AS min_{c}, max({q}) AS max_{c}, count(*) FILTER (WHERE {q} IS NULL) AS nulls_{c}")
    return ("SELECT load_version, load_version IN (SELECT version FROM load_log) AS committed, "
            "count(*) AS num_records, " + ", ".join(parts) + " FROM txn_loads GROUP BY load_version")


LOAD_COLUMN_STATS_SQL = _stats_sql()


def load_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored load: row count and min, max, NULL count of each column."""
    t = open_folder(spark, folder)
    aggs = [F.count(F.lit(1)).alias("num_records")]
    for c in TXN_FIELDS:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
                 F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls_{c}")]
    stats = t.txn_loads(spark).groupBy("load_version").agg(*aggs)
    committed = t.load_log(spark).select(F.col("version").alias("load_version"),
                                         F.lit(True).alias("committed"))
    out = stats.join(committed, "load_version", "left")
    cols = ["load_version", F.coalesce("committed", F.lit(False)).alias("committed"), "num_records"]
    for c in TXN_FIELDS:
        cols += [f"min_{c}", f"max_{c}", f"nulls_{c}"]
    return out.select(*cols)


CUSTOMER_ROLLING_SPEND_SQL = LATEST_TOTALS + """
SELECT customer_id, transaction_date, daily_total,
       CAST(sum(CAST(daily_total AS DECIMAL(18, 2))) OVER (
         PARTITION BY customer_id ORDER BY transaction_date
         RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_7d_total
FROM totals WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
"""


def customer_rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's daily total and trailing seven-day total."""
    return totals.rolling_spend(latest_totals(spark, folder))


WEEKLY_CUSTOMER_RETENTION_SQL = LATEST_TOTALS + """,
weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', transaction_date) AS DATE) AS w
          FROM totals WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
firsts AS (SELECT customer_id, min(w) AS c FROM weeks GROUP BY ALL),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY ALL)
SELECT f.c AS cohort_week, CAST((w.w - f.c) / 7 AS INTEGER) AS weeks_after, any_value(s.n) AS cohort_size,
       count(*) AS active_customers
FROM weeks w JOIN firsts f USING (customer_id) JOIN sizes s ON s.c = f.c GROUP BY 1, 2
"""


def weekly_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first week buy again in later weeks."""
    return totals.weekly_retention(latest_totals(spark, folder))
