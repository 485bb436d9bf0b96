"""Jobs over the keyed serving table of daily totals.

Jobs that upsert never write into the given data folder. They keep a serving
table of their own: at ``served_path``, where later runs upsert in place, or
else in a fresh folder under the shared root. It starts as a copy of the
folder's table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.functions.timeutil import utc_date
from ledgerline.jobs.landing import JUDGED_LANDING_SQL
from ledgerline.jobs.sql import (LATEST_TOTALS, LATEST_VERSION, OLDEST_VERSION, PREVIOUS_VERSION,
                                 bounds_sql, dedup_sql, kept_sql, serving_sql, snapshot_sql,
                                 totals_at_sql, totals_sql, upsert_sql, with_ctes)
from ledgerline.jobs.transactions import latest_totals, snapshot_at
from ledgerline.operators import cleaning, snapshot, totals
from ledgerline.plans import ingest as ingest_plan
from ledgerline.plans.serving_table import ServingTable, serve, upserted_copy
from ledgerline.plans.versioned_table import clone_of_folder
from ledgerline.schemas import SERVED_KEY
from ledgerline.session import new_run_dir, shared_root
from ledgerline.sources.tables import open_folder


def totals_at(spark: SparkSession, folder: str, version: int | None) -> DataFrame:
    """Serving rows (no NULL keys, float totals) of the flagship at ``version``."""
    t = open_folder(spark, folder)
    snap = snapshot.read_snapshot(t.txn_loads(spark), t.load_log(spark), version)
    return totals.serving_rows(totals.daily_totals(cleaning.kept_rows(snap)))


CREATE_SERVED_TABLE_SQL = "SELECT customer_id, transaction_date, daily_total FROM served_totals"


def create_served_table(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table, with every row it has; if the folder has none, an empty one is created under the shared root."""
    given = ServingTable(spark, open_folder(spark, folder).path("served_totals"))
    table = given if given.exists() else ServingTable(spark, f"{new_run_dir(spark, 'create_served_table')}/served_totals")
    return table.create().read()


READ_SERVED_TOTALS_SQL = CREATE_SERVED_TABLE_SQL


def read_served_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table with its fixed schema and column order."""
    t = open_folder(spark, folder)
    return ServingTable(spark, t.path("served_totals")).read()


SERVED_CUSTOMER_HISTORY_SQL = """
SELECT transaction_date, daily_total FROM served_totals
WHERE customer_id = 'C10000' ORDER BY transaction_date
"""


def served_customer_history(spark: SparkSession, folder: str, customer_id: str = "C10000") -> DataFrame:
    """One customer's served totals, oldest day first (default: the busiest customer)."""
    return (read_served_totals(spark, folder).where(F.col("customer_id") == customer_id)
            .orderBy("transaction_date").select("transaction_date", "daily_total"))


SERVE_DAILY_TOTALS_SQL = with_ctes(
    *totals_at_sql(LATEST_VERSION, "new"), serving_sql("totals_new", "fresh"),
    upsert_sql("served_totals", "fresh", "after")) + "SELECT * FROM after"


def serve_daily_totals(spark: SparkSession, folder: str, served_path: str | None = None) -> DataFrame:
    """Upsert the flagship's totals (as 32-bit floats) into the serving table.

    Totals with a NULL key are written to a report folder beside the table,
    never to the table itself.
    """
    t = open_folder(spark, folder)
    run = new_run_dir(spark, "serve_daily_totals")
    shared_root(spark)
    fresh = latest_totals(spark, folder).checkpoint(eager=True)
    fresh.where(F.col("customer_id").isNull() | F.col("transaction_date").isNull()) \
        .write.mode("overwrite").parquet(f"{run}/null_key_totals")
    # A missing serving table is created.
    given = ServingTable(spark, t.path("served_totals")).read()
    return serve(spark, given, totals.serving_rows(fresh), served_path or f"{run}/served_totals", computed=True).read()


UPSERT_SERVED_TOTALS_SQL = with_ctes(
    *totals_at_sql(OLDEST_VERSION, "old"), serving_sql("totals_old", "fresh_old"),
    *totals_at_sql(LATEST_VERSION, "new"), serving_sql("totals_new", "fresh_new"),
    upsert_sql("served_totals", "fresh_old", "after_old"),
    upsert_sql("after_old", "fresh_new", "after_new")) + "SELECT * FROM after_new"


def upsert_served_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the oldest version's totals and then the latest totals into the serving table."""
    t = open_folder(spark, folder)
    run = new_run_dir(spark, "upsert_served_totals")
    served = upserted_copy(spark, t.served_totals(spark),
                           totals_at(spark, folder, snapshot.least_version(t.load_log(spark))),
                           f"{run}/served_totals")
    served.upsert(totals_at(spark, folder, None))
    return served.read()


def default_backfill_range(spark: SparkSession, folder: str) -> tuple[dt.date, dt.date]:
    """The five days up to the newest commit's UTC date."""
    t = open_folder(spark, folder)
    newest = t.load_log(spark).agg(F.max(utc_date("committed_at"))).first()[0]
    return newest - dt.timedelta(days=4), newest


BACKFILL_SERVED_RANGE_SQL = with_ctes(
    *totals_at_sql(LATEST_VERSION, "new"), serving_sql("totals_new", "fresh_all"),
    """
newest AS (SELECT max(CAST(timezone('UTC', committed_at) AS DATE)) AS d FROM load_log),
fresh AS (
  SELECT f.* FROM fresh_all f, newest n
  WHERE f.transaction_date BETWEEN n.d - INTERVAL 4 DAY AND n.d
)""", upsert_sql("served_totals", "fresh", "after")) + "SELECT * FROM after"


def backfill_served_range(spark: SparkSession, folder: str, start: dt.date | None = None,
                          end: dt.date | None = None, served_path: str | None = None) -> DataFrame:
    """Recompute the totals of dates ``[start, end]`` and upsert only those dates."""
    if start is None or end is None:
        start, end = default_backfill_range(spark, folder)
    t = open_folder(spark, folder)
    run = new_run_dir(spark, "backfill_served_range")
    fresh = totals.serving_rows(latest_totals(spark, folder)) \
        .where(F.col("transaction_date").between(F.lit(start), F.lit(end)))
    return serve(spark, t.served_totals(spark), fresh, served_path or f"{run}/served_totals").read()


STALE_SERVED_KEYS_SQL = LATEST_TOTALS + """
SELECT s.* FROM served_totals s
WHERE NOT EXISTS (SELECT 1 FROM totals t
                  WHERE t.customer_id = s.customer_id AND t.transaction_date = s.transaction_date)
"""


def stale_served_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Served keys the current data no longer produces."""
    keys = latest_totals(spark, folder).select(*SERVED_KEY)
    return read_served_totals(spark, folder).join(keys, SERVED_KEY, "left_anti")


SERVED_VS_RECOMPUTED_SQL = LATEST_TOTALS + """,
fresh AS (
  SELECT customer_id, transaction_date, CAST(daily_total AS FLOAT) AS fresh_total FROM totals
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT coalesce(s.customer_id, f.customer_id) AS customer_id,
       coalesce(s.transaction_date, f.transaction_date) AS transaction_date,
       s.daily_total AS served_total, f.fresh_total,
       CASE WHEN s.customer_id IS NULL THEN 'new'
            WHEN f.customer_id IS NULL THEN 'stale'
            WHEN s.daily_total = f.fresh_total THEN 'same'
            ELSE 'changed' END AS status
FROM served_totals s FULL OUTER JOIN fresh f
  ON s.customer_id = f.customer_id AND s.transaction_date = f.transaction_date
"""


def served_vs_recomputed(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the serving table or of fresh totals, labelled same/changed/new/stale."""
    served = read_served_totals(spark, folder).withColumnRenamed("daily_total", "served_total") \
        .withColumn("_s", F.lit(True))
    fresh = totals.serving_rows(latest_totals(spark, folder)) \
        .withColumnRenamed("daily_total", "fresh_total").withColumn("_f", F.lit(True))
    both = served.join(fresh, SERVED_KEY, "full_outer")
    status = (F.when(F.col("_s").isNull(), F.lit("new"))
              .when(F.col("_f").isNull(), F.lit("stale"))
              .when(F.col("served_total") == F.col("fresh_total"), F.lit("same"))
              .otherwise(F.lit("changed")))
    return both.select(*SERVED_KEY, "served_total", "fresh_total", status.alias("status"))


def touched_dates(spark: SparkSession, folder: str, v0: int, v1: int) -> DataFrame | None:
    """Dates the loads committed in ``(v0, v1]`` can affect; None means all dates."""
    t = open_folder(spark, folder)
    log = t.load_log(spark)
    between = log.where((F.col("version") > v0) & (F.col("version") <= v1))
    if between.where(F.col("mode") == snapshot.OVERWRITE).limit(1).count():
        return None
    new_rows = snapshot.restrict_to_committed(t.txn_loads(spark), log, v0 + 1, v1)
    ids = new_rows.select("transaction_id").distinct()
    snap1 = snapshot_at(spark, folder, v1)
    # Rows without an id are one group, as in the deduplication.
    same_id = snap1["transaction_id"].eqNullSafe(ids["transaction_id"])
    affected = snap1.join(broadcast_if_small(ids), same_id, "left_semi")
    return cleaning.with_transaction_date(affected).select("transaction_date").distinct()


def default_refresh_versions(spark: SparkSession, folder: str) -> tuple[int, int]:
    """The two newest committed versions (the last daily step)."""
    t = open_folder(spark, folder)
    rows = t.load_log(spark).select("version").orderBy(F.desc("version")).limit(2).collect()
    if len(rows) < 2:
        raise ValueError("an incremental refresh needs two committed versions")
    return int(rows[1][0]), int(rows[0][0])


INCREMENTAL_TOTALS_REFRESH_SQL = with_ctes(
    *totals_at_sql(PREVIOUS_VERSION, "v0"), serving_sql("totals_v0", "fresh_v0"),
    *totals_at_sql(LATEST_VERSION, "v1"), serving_sql("totals_v1", "fresh_v1"),
    f"""
new_ids AS (
  SELECT transaction_id FROM txn_loads
  WHERE load_version IN (SELECT version FROM load_log
                         WHERE version > {PREVIOUS_VERSION} AND version <= {LATEST_VERSION})
),
any_overwrite AS (
  SELECT count(*) > 0 AS yes FROM load_log
  WHERE mode = 'Overwrite' AND version > {PREVIOUS_VERSION} AND version <= {LATEST_VERSION}
),
touched AS (
  SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM snapshot_v1
  WHERE transaction_id IN (SELECT transaction_id FROM new_ids)
     OR (transaction_id IS NULL AND EXISTS (SELECT 1 FROM new_ids WHERE transaction_id IS NULL))
),
fresh_touched AS (
  SELECT f.* FROM fresh_v1 f
  WHERE (SELECT yes FROM any_overwrite) OR f.transaction_date IN (SELECT d FROM touched)
)""", upsert_sql("served_totals", "fresh_v0", "after_v0"),
    upsert_sql("after_v0", "fresh_touched", "after_v1")) + "SELECT * FROM after_v1"


def incremental_totals_refresh(spark: SparkSession, folder: str, v0: int | None = None,
                               v1: int | None = None) -> DataFrame:
    """Upsert T(v0), then T(v1) restricted to the dates loads in ``(v0, v1]`` touch."""
    if v0 is None or v1 is None:
        v0, v1 = default_refresh_versions(spark, folder)
    if not v0 < v1:
        raise ValueError("v0 must be below v1")
    t = open_folder(spark, folder)
    run = new_run_dir(spark, "incremental_totals_refresh")
    served = upserted_copy(spark, t.served_totals(spark), totals_at(spark, folder, v0),
                           f"{run}/served_totals")
    fresh = totals_at(spark, folder, v1)
    dates = touched_dates(spark, folder, v0, v1)
    if dates is not None:
        fresh = fresh.join(broadcast_if_small(dates), "transaction_date", "left_semi")
    served.upsert(fresh)
    return served.read()


# The landing rows a run appends get versions above every stored one, in batch order.
NEW_LANDING_ROWS_SQL = """
new_rows AS (
  SELECT (SELECT greatest(max(l.version), (SELECT max(load_version) FROM txn_loads)) FROM load_log l)
           + dense_rank() OVER (ORDER BY batch_id) AS load_version,
         transaction_id, customer_id, amount, "timestamp", merchant
  FROM judged WHERE verdict = 'ok'
)"""

DAILY_RUN_SQL = JUDGED_LANDING_SQL + "," + ",".join([
    bounds_sql(), snapshot_sql(), NEW_LANDING_ROWS_SQL,
    """
after_ingest AS (SELECT * FROM snapshot UNION ALL SELECT * FROM new_rows)""",
    dedup_sql("after_ingest"), kept_sql(), totals_sql(), serving_sql("totals", "fresh"),
    upsert_sql("served_totals", "fresh", "after")]) + "SELECT * FROM after"


def daily_run(spark: SparkSession, folder: str, served_path: str | None = None) -> DataFrame:
    """One daily run: ingest every landing batch, recompute the totals over the
    new latest snapshot, and upsert them into the serving table."""
    t = open_folder(spark, folder)
    run = new_run_dir(spark, "daily_run")
    table = clone_of_folder(spark, folder, f"{run}/table")
    ingest_plan.ingest(table, t.landing_lines(spark), f"{run}/quarantine", skip_done=False)
    fresh = totals.daily_totals(cleaning.kept_rows(table.snapshot())).checkpoint(eager=True)
    fresh.where(F.col("customer_id").isNull() | F.col("transaction_date").isNull()) \
        .write.mode("overwrite").parquet(f"{run}/null_key_totals")
    return serve(spark, t.served_totals(spark), totals.serving_rows(fresh), served_path or f"{run}/served_totals",
                 computed=True).read()
