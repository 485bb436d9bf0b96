"""Jobs that report on data quality, loads, versions, and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.jobs.sql import (LATEST_KEPT, LATEST_VERSION, OLDEST_VERSION, bounds_sql,
                                 dedup_sql, snapshot_sql, totals_at_sql, with_ctes)
from ledgerline.jobs.transactions import latest_kept, latest_snapshot, snapshot_at
from ledgerline.operators import approx, cleaning, quality, snapshot, totals, versions
from ledgerline.plans.load_summaries import LoadSummaries
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import open_folder

LATEST_SNAPSHOT = with_ctes(bounds_sql(), snapshot_sql())


def _rows_and_log(spark: SparkSession, folder: str):
    t = open_folder(spark, folder)
    return t.txn_loads(spark), t.load_log(spark)


# --- quality -----------------------------------------------------------------

CUSTOMER_ID_VARIANTS_SQL = LATEST_SNAPSHOT + r""",
per AS (
  SELECT customer_id, count(*) AS rows,
         upper(regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS normal_id
  FROM snapshot WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, normal_id, rows FROM per
WHERE normal_id IN (SELECT normal_id FROM per GROUP BY 1 HAVING count(*) >= 2)
"""


def customer_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids differing only in case or surrounding white space (report only)."""
    return quality.customer_id_variants(latest_snapshot(spark, folder))


DUPLICATE_TRANSACTION_REPORT_SQL = LATEST_SNAPSHOT + """
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (customer_id, amount, "timestamp", merchant)) AS variants,
       count(DISTINCT load_version) AS loads
FROM snapshot WHERE transaction_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids stored more than once in the current snapshot: exact or conflicting copies."""
    return quality.duplicate_transaction_report(latest_snapshot(spark, folder))


IDS_LOST_TO_DEDUP_SQL = with_ctes(bounds_sql(), snapshot_sql(), dedup_sql()) + """
SELECT d.transaction_id, d.amount AS kept_amount, v.valid_copies
FROM dedup d JOIN (
  SELECT transaction_id, count(*) FILTER (WHERE amount > 0 AND NOT isnan(amount)) AS valid_copies
  FROM snapshot WHERE transaction_id IS NOT NULL GROUP BY 1) v USING (transaction_id)
WHERE NOT coalesce(d.amount > 0 AND NOT isnan(d.amount), false) AND v.valid_copies > 0
"""


def ids_lost_to_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the flagship drops although another copy has a positive amount."""
    return quality.ids_lost_to_dedup(latest_snapshot(spark, folder))


_LOAD_CONTENTS = """
contents AS (
  SELECT load_version AS version,
         list((transaction_id, customer_id, amount, "timestamp", merchant)
              ORDER BY transaction_id NULLS LAST, customer_id NULLS LAST, amount NULLS LAST,
                       "timestamp" NULLS LAST, merchant NULLS LAST) AS content
  FROM txn_loads GROUP BY load_version
)"""

REPLAYED_LOADS_SQL = with_ctes(_LOAD_CONTENTS) + """,
c AS (SELECT * FROM contents WHERE version IN (SELECT version FROM load_log)),
pairs AS (
  SELECT b.version, max(a.version) AS same_as
  FROM c a JOIN c b ON a.version < b.version AND a.content IS NOT DISTINCT FROM b.content
  GROUP BY b.version
)
SELECT p.version, p.same_as, coalesce(fa.source_file = fb.source_file, false) AS same_file
FROM pairs p JOIN load_log fb ON fb.version = p.version JOIN load_log fa ON fa.version = p.same_as
"""


def replayed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Committed loads that wrote exactly the rows of an earlier committed load."""
    return quality.replayed_loads(*_rows_and_log(spark, folder))


ORPHAN_LOAD_VERSIONS_SQL = with_ctes(_LOAD_CONTENTS) + """
SELECT o.version AS load_version, len(o.content) AS num_rows,
       (SELECT min(c.version) FROM contents c
        WHERE c.version > o.version AND c.version IN (SELECT version FROM load_log)
          AND c.content IS NOT DISTINCT FROM o.content) AS retried_as
FROM contents o WHERE o.version NOT IN (SELECT version FROM load_log)
"""


def orphan_load_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versions of crashed writes, and the committed load that holds the same rows."""
    return quality.orphan_load_versions(*_rows_and_log(spark, folder))


LATE_TRANSACTIONS_BY_LOAD_SQL = """
SELECT l.version, count(t.load_version) AS num_rows,
       count(*) FILTER (WHERE t."timestamp" < l.committed_at - INTERVAL 432000 SECOND) AS late_rows,
       count(*) FILTER (WHERE t."timestamp" > l.committed_at) AS future_rows,
       count(*) FILTER (WHERE t.load_version IS NOT NULL AND t."timestamp" IS NULL) AS null_time_rows
FROM load_log l LEFT JOIN txn_loads t ON t.load_version = l.version
GROUP BY l.version
"""


def late_transactions_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed load: rows older than five days, after the commit, or without a time."""
    return quality.late_transactions_by_load(*_rows_and_log(spark, folder))


DATA_QUALITY_BY_LOAD_SQL = """
SELECT l.version, count(t.load_version) AS num_rows,
       count(t.load_version) - count(DISTINCT CASE WHEN t.load_version IS NOT NULL THEN
           (t.transaction_id, t.customer_id, t.amount, t."timestamp", t.merchant) END) AS copy_rows,
       count(*) FILTER (WHERE t.amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE t.amount = 0) AS zero_amounts,
       count(*) FILTER (WHERE t.load_version IS NOT NULL AND (t.amount IS NULL OR isnan(t.amount)))
           AS null_amounts,
       count(*) FILTER (WHERE t.load_version IS NOT NULL AND t.transaction_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE t.load_version IS NOT NULL AND t.customer_id IS NULL) AS null_customers
FROM load_log l LEFT JOIN txn_loads t ON t.load_version = l.version
GROUP BY l.version
"""


def data_quality_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed load: exact copies, non-positive amounts and missing values."""
    return quality.data_quality_by_load(*_rows_and_log(spark, folder))


LATE_ROWS_BY_DATE_SQL = LATEST_KEPT + """
SELECT k.transaction_date, count(*) AS kept_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', l.committed_at) AS DATE) - k.transaction_date > 5)
           AS late_rows,
       coalesce(CAST(sum(CAST(k.amount AS DECIMAL(18, 2))) FILTER (
           WHERE CAST(timezone('UTC', l.committed_at) AS DATE) - k.transaction_date > 5) AS DOUBLE), 0)
           AS late_total
FROM kept k LEFT JOIN load_log l ON l.version = k.load_version
WHERE k.transaction_date IS NOT NULL
GROUP BY 1
"""


def late_rows_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: valid spend that arrived more than five days late."""
    t = open_folder(spark, folder)
    return quality.late_rows_by_date(latest_kept(spark, folder), t.load_log(spark))


# --- approximate statistics and sampling ------------------------------------

def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct paying customers per UTC day (HyperLogLog++, 1% rsd)."""
    return approx.approx_distinct_customers_per_day(latest_kept(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of kept amounts per UTC day."""
    return approx.approx_amount_quantiles(latest_kept(spark, folder))


HEAVY_CUSTOMERS_SQL = LATEST_KEPT + """
SELECT customer_id, CAST(count(*) AS DOUBLE) AS approx_rows FROM kept
WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM kept)
"""


def heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least one percent of all kept transactions."""
    return approx.heavy_customers(latest_kept(spark, folder))


def sample_transactions(spark: SparkSession, folder: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of the current snapshot's rows."""
    t = open_folder(spark, folder)
    stored = spark.read.schema(schemas.STORED_TRANSACTION).parquet(t.path("txn_loads")).select(
        *schemas.STORED_FIELDS, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    log = t.load_log(spark)
    bounds = snapshot.resolve(log)
    visible = snapshot.restrict_to_committed(stored, log, bounds.base, bounds.version, known=bounds.versions,
                                             log_rows=bounds.log_rows)
    return approx.sample_rows(visible, ["file", "row"], fraction, seed).select(*schemas.STORED_FIELDS)


def approx_distinct_ids_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed load with rows: row count and estimated distinct ids."""
    return approx.approx_distinct_ids_per_load(*_rows_and_log(spark, folder))


# --- versions ----------------------------------------------------------------

TOTALS_CHANGE_BETWEEN_VERSIONS_SQL = with_ctes(
    *totals_at_sql(OLDEST_VERSION, "v0"), *totals_at_sql(LATEST_VERSION, "v1")) + """
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       coalesce(a.transaction_date, b.transaction_date) AS transaction_date,
       a.daily_total AS old_total, b.daily_total AS new_total,
       CASE WHEN a.daily_total IS NULL THEN 'added' WHEN b.daily_total IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM totals_v0 a FULL OUTER JOIN totals_v1 b
  ON a.customer_id IS NOT DISTINCT FROM b.customer_id
 AND a.transaction_date IS NOT DISTINCT FROM b.transaction_date
WHERE a.daily_total IS DISTINCT FROM b.daily_total
"""


def totals_change_between_versions(spark: SparkSession, folder: str, v0: int | None = None,
                                   v1: int | None = None) -> DataFrame:
    """Daily totals added, removed or changed from version ``v0`` (default: oldest)
    to ``v1`` (default: latest)."""
    t = open_folder(spark, folder)
    log = t.load_log(spark)
    v0 = snapshot.least_version(log) if v0 is None else v0
    v1 = snapshot.resolve(log).version if v1 is None else v1
    old = totals.daily_totals(cleaning.kept_rows(snapshot_at(spark, folder, v0)))
    new = totals.daily_totals(cleaning.kept_rows(snapshot_at(spark, folder, v1)))
    return versions.totals_change(old, new)


_TOTALS_AT_EVERY_VERSION = """
WITH vb AS (
  SELECT version AS v,
         coalesce((SELECT max(o.version) FROM load_log o WHERE o.mode = 'Overwrite' AND o.version <= x.version),
                  (SELECT min(version) FROM load_log)) AS base
  FROM load_log x
), snaps AS (
  SELECT vb.v, t.* FROM vb JOIN txn_loads t ON t.load_version BETWEEN vb.base AND vb.v
  WHERE t.load_version IN (SELECT version FROM load_log)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY v, transaction_id
    ORDER BY "timestamp" ASC NULLS LAST, load_version ASC NULLS LAST, amount ASC NULLS LAST,
             customer_id ASC NULLS LAST, merchant ASC NULLS LAST) AS rn
  FROM snaps
), kept AS (
  SELECT v, customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d, amount FROM ranked
  WHERE rn = 1 AND amount > 0 AND NOT isnan(amount)
), t AS (
  SELECT v, customer_id, d, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS daily_total
  FROM kept GROUP BY 1, 2, 3
)"""

VERSION_TOTAL_SERIES_SQL = _TOTALS_AT_EVERY_VERSION + """
SELECT vb.v AS version, count(t.v) AS groups,
       CAST(sum(CAST(t.daily_total AS DECIMAL(18, 2))) AS DOUBLE) AS grand_total
FROM vb LEFT JOIN t ON t.v = vb.v GROUP BY vb.v
"""


def version_total_series(spark: SparkSession, folder: str) -> DataFrame:
    """Group count and grand total of the flagship at every committed version."""
    return versions.version_total_series(*_rows_and_log(spark, folder))


TOTALS_REVISION_HISTORY_SQL = _TOTALS_AT_EVERY_VERSION + """,
numbered AS (SELECT version AS v, row_number() OVER (ORDER BY version) AS n FROM load_log),
marked AS (
  SELECT *, n - row_number() OVER (PARTITION BY customer_id, d, daily_total ORDER BY n) AS run
  FROM t JOIN numbered USING (v)
),
runs AS (
  SELECT customer_id, d, daily_total, min(v) AS from_version, max(n) AS last
  FROM marked GROUP BY customer_id, d, daily_total, run
)
SELECT customer_id, d AS transaction_date, from_version, numbered.v AS until_version, daily_total
FROM runs LEFT JOIN numbered ON numbered.n = runs.last + 1
"""


def totals_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily total ever reported, with the version that brought it and the one that ended it."""
    return versions.totals_revisions(*_rows_and_log(spark, folder))


def snapshot_estimates_by_version(spark: SparkSession, folder: str, summaries_path: str | None = None) -> DataFrame:
    """Estimated ids, customers and median amount at every version, from summaries stored once per load.

    With a ``summaries_path`` that an earlier run used, only loads added since are read.
    """
    rows, log = _rows_and_log(spark, folder)
    path = summaries_path or f"{new_run_dir(spark, 'load_summaries')}/summaries"
    return LoadSummaries(spark, path).add_missing(rows, log).estimates_by_version(log)
