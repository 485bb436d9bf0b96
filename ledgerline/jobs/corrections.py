"""Jobs that correct what is stored: undo bad loads, erase a customer, drop loads no longer needed.

As registered they leave the given folder as it is and correct copies under the
shared root. Tables of their own are corrected in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.customers import names_customer
from ledgerline.jobs.sql import (LATEST_VERSION, OLDEST_VERSION, bounds_sql, dedup_sql, kept_sql, serving_sql, snapshot_sql,
                                 totals_at_sql, totals_sql, with_ctes)
from ledgerline.operators import snapshot, totals
from ledgerline.plans.serving_table import ServingTable, serve
from ledgerline.plans.versioned_table import VersionedTable, clone_of_folder
from ledgerline.schemas import SERVED_KEY, STORED_FIELDS, TXN_FIELDS
from ledgerline.session import new_run_dir, shared_root
from ledgerline.sources import landing
from ledgerline.sources.tables import open_folder

RESTORE_TABLE_VERSION_SQL = with_ctes(
    bounds_sql(OLDEST_VERSION, "bounds_old"), snapshot_sql("bounds_old", "snapshot_old"), """
restored AS (SELECT 0 AS load_version, transaction_id, customer_id, amount, "timestamp", merchant FROM snapshot_old)""",
    dedup_sql("restored", "dedup_new"), kept_sql("dedup_new", "kept_new"), totals_sql("kept_new", "totals_new"),
    serving_sql("totals_new", "fresh"), *totals_at_sql(LATEST_VERSION, "undone")) + """
SELECT customer_id, transaction_date, daily_total FROM served_totals s
WHERE NOT EXISTS (SELECT 1 FROM totals_undone u
                  WHERE u.customer_id = s.customer_id AND u.transaction_date = s.transaction_date)
  AND NOT EXISTS (SELECT 1 FROM fresh f
                  WHERE f.customer_id = s.customer_id AND f.transaction_date = s.transaction_date)
UNION ALL
SELECT * FROM fresh
"""


def restore_table_version(spark: SparkSession, folder: str, version: int | None = None,
                          table: VersionedTable | None = None, served_path: str | None = None) -> DataFrame:
    """Make an earlier version (default: the oldest) current again and return the corrected serving table.

    The version's rows become a new Overwrite version; nothing stored is
    deleted. Served totals get the restored values, and those that only the undone
    loads gave are removed. A run that stopped after the new version was
    committed can simply be run again.
    """
    t = open_folder(spark, folder)
    run = new_run_dir(spark, "restore_table_version")
    shared_root(spark)
    table = table or clone_of_folder(spark, folder, f"{run}/table")
    version = snapshot.least_version(table.log()) if version is None else version
    source = f"restore:{version}"
    rows = table.snapshot(version).select(*TXN_FIELDS)  # an unknown version stops here
    newest = table.log().orderBy(F.desc("version")).first()
    undone = newest["read_version"] if newest["source_file"] == source else newest["version"]
    restored = table.overwrite(rows, source)

    def served_at(v: int) -> DataFrame:
        return totals.serving_rows(totals.daily_customer_totals(table.snapshot(v)))

    fresh = served_at(restored).checkpoint(eager=True)
    gone = served_at(undone).select(*SERVED_KEY).join(fresh.select(*SERVED_KEY), SERVED_KEY, "left_anti")
    return serve(spark, t.served_totals(spark), fresh, served_path or f"{run}/served_totals", computed=True,
                 delete_keys=gone.checkpoint(eager=True)).read()


ERASE_CUSTOMER_SQL = r"""
SELECT load_version, transaction_id, customer_id, amount, "timestamp", merchant FROM txn_loads
WHERE customer_id IS NULL OR upper(regexp_replace(customer_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) <> 'C10000'
"""


def erase_customer(spark: SparkSession, folder: str, customer_id: str = "C10000") -> DataFrame:
    """Copies of the stored tables without one customer; returns all stored transactions that are left.

    Every version loses the customer's rows, also overwritten ones and those of
    crashed writes. The served totals and the landing lines lose them as well,
    and the write history stays. The copies lie in one run folder, as ``table``,
    ``served_totals`` and ``landing_lines``. The given folder still names
    the customer until the copies replace it. Use :func:`erase_in_place` for tables of your own.
    """
    t = open_folder(spark, folder)
    run = new_run_dir(spark, "erase_customer")
    table = VersionedTable(spark, f"{run}/table", base_logs=[t.path("load_log")])
    table.add_stored_rows(t.txn_loads(spark).where(~names_customer("customer_id", customer_id)))
    served = t.served_totals(spark).where(~names_customer("customer_id", customer_id))
    ServingTable(spark, f"{run}/served_totals").replace_with(served)
    landing.without_customer(t.landing_lines(spark), customer_id).write.parquet(f"{run}/landing_lines")
    return table.stored_rows().select(*STORED_FIELDS)


def erase_in_place(table: VersionedTable, served: ServingTable, customer_id: str) -> None:
    """Erase one customer from a table and a serving table, rewriting only versions and days that name them."""
    table.erase(names_customer("customer_id", customer_id))
    shared_root(table.spark)
    rows = served.read()
    keys = rows.where(names_customer("customer_id", customer_id)).select(*SERVED_KEY).checkpoint(eager=True)
    served.upsert(rows.limit(0), delete_keys=keys)


EXPIRE_OLD_LOADS_SQL = """
WITH cutoff AS (SELECT max(committed_at) - INTERVAL 7 DAY AS since FROM load_log),
readable AS (
  SELECT version AS v FROM load_log, cutoff WHERE committed_at >= since
  UNION SELECT max(version) FROM load_log, cutoff WHERE committed_at < since
),
shown AS (
  SELECT v, coalesce((SELECT max(version) FROM load_log WHERE mode = 'Overwrite' AND version <= v),
                     (SELECT min(version) FROM load_log)) AS base
  FROM readable
)
SELECT load_version,
       CASE WHEN load_version NOT IN (SELECT version FROM load_log)
            THEN CASE WHEN load_version < (SELECT max(version) FROM load_log, cutoff WHERE committed_at < since)
                      THEN 'abandoned' ELSE 'pending' END
            WHEN EXISTS (SELECT 1 FROM shown WHERE load_version BETWEEN base AND v) THEN 'kept'
            ELSE 'overwritten' END AS fate,
       count(*) AS num_rows
FROM txn_loads GROUP BY load_version
"""


def expire_old_loads(spark: SparkSession, folder: str, retention_days: int = 7, table: VersionedTable | None = None,
                     new_root: str | None = None) -> DataFrame:
    """Write the table anew without loads that no recent version shows and without leftovers of crashed writes.

    Returns each load's fate: ``kept``, ``overwritten``, ``abandoned`` or ``pending`` (its write may
    still be running). The smaller table lies at ``new_root`` (default: a run folder). Its owner frees the storage
    by putting it in the old one's place; this job deletes nothing.
    """
    root = new_root or f"{new_run_dir(spark, 'expire_old_loads')}/table"
    source = table or clone_of_folder(spark, folder, f"{root}-source")
    return VersionedTable(spark, root, text_columns=source.text_columns).take_over_unexpired(source, retention_days)
