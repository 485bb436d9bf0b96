"""Jobs that write versions of the transaction table and CSV files.

The given data folder is only read: each job starts a writable table in a
fresh folder under the shared root, layered over the folder's stored rows
and log (nothing is copied), and writes its new versions there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.jobs import sql as _sql
from ledgerline.jobs.landing import JUDGED_LANDING_SQL
from ledgerline.jobs.transactions import latest_snapshot
from ledgerline.plans import ingest as ingest_plan
from ledgerline.plans.versioned_table import VersionedTable, clone_of_folder
from ledgerline.session import apply_runtime_settings, new_run_dir
from ledgerline.sources import csv_files, landing
from ledgerline.sources.landing_files import read_landing_files
from ledgerline.sources.tables import open_folder


def writable_table(spark: SparkSession, folder: str, job: str) -> tuple[VersionedTable, str]:
    run = new_run_dir(spark, job)
    return clone_of_folder(spark, folder, f"{run}/table"), run


def first_accepted_batch(lines: DataFrame) -> int:
    """The least batch id whose header is accepted and that has a data line."""
    checked = landing.batch_schema_check(lines)
    row = (checked.where((F.col("status") != landing.REFUSED) & (F.col("data_lines") > 0))
           .agg(F.min("batch_id")).first())
    if row is None or row[0] is None:
        raise ValueError("no accepted landing batch with data lines")
    return int(row[0])


def batch_rows(lines: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, str]:
    """(good rows, judged lines, status) of one landing batch."""
    one = lines.where(F.col("batch_id") == batch_id)
    head = landing.headers(one).select("status").first()
    status = landing.REFUSED if head is None else head["status"]
    judged = landing.judged_lines(one)
    return landing.good_rows(judged), judged, status


class BatchRefusedError(ValueError):
    """The landing batch's header does not fit the table schema."""


def _load_one(spark: SparkSession, folder: str, job: str, mode: str,
              batch_id: int | None) -> tuple[VersionedTable, int]:
    t = open_folder(spark, folder)
    lines = t.landing_lines(spark)
    b = first_accepted_batch(lines) if batch_id is None else batch_id
    rows, judged, status = batch_rows(lines, b)
    if status == landing.REFUSED:
        raise BatchRefusedError(f"landing batch {b} has a header that does not fit the table")
    table, run = writable_table(spark, folder, job)
    ingest_plan.write_quarantine(landing.quarantine_rows(judged), f"{run}/quarantine")
    file_name = lines.where(F.col("batch_id") == b).agg(F.min("file_name")).first()[0]
    version = table.commit(rows.select(*schemas.TXN_FIELDS), mode, file_name)
    return table, version


def append_load(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Append one accepted landing batch as a new version; return the new snapshot.

    Without ``batch_id``, the first accepted landing batch is loaded.
    """
    table, version = _load_one(spark, folder, "append_load", "Append", batch_id)
    return table.snapshot(version).select(*schemas.TXN_FIELDS)


def overwrite_load(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Replace the visible rows with one landing batch as a new Overwrite version."""
    table, version = _load_one(spark, folder, "overwrite_load", "Overwrite", batch_id)
    return table.snapshot(version).select(*schemas.TXN_FIELDS)


def ingest_landing_batch(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Check, quarantine and append one landing batch; return the rows it appended.

    A refused batch writes no version and returns no rows.
    """
    t = open_folder(spark, folder)
    lines = t.landing_lines(spark)
    b = first_accepted_batch(lines) if batch_id is None else batch_id
    table, run = writable_table(spark, folder, "ingest_landing_batch")
    report = ingest_plan.ingest(table, lines.where(F.col("batch_id") == b), f"{run}/quarantine",
                                skip_done=False)
    row = report.where(F.col("version").isNotNull()).select("version").first()
    if row is None:
        return spark.createDataFrame([], schemas.TRANSACTION)
    return table.stored_rows().where(F.col("load_version") == row[0]).select(*schemas.TXN_FIELDS)


def resume_landing_ingest(spark: SparkSession, folder: str, table: VersionedTable | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Ingest every landing batch not yet committed; report each batch's outcome.

    Run it again on the same ``table`` after a stop and each batch is still
    committed exactly once.
    """
    t = open_folder(spark, folder)
    if table is None:
        table, run = writable_table(spark, folder, "resume_landing_ingest")
        quarantine_path = quarantine_path or f"{run}/quarantine"
    return ingest_plan.resume(table, t.landing_lines(spark), quarantine_path or f"{table.root}/quarantine")


def load_csv_files(spark: SparkSession, csv_path: str, table: VersionedTable,
                   quarantine_path: str | None = None) -> DataFrame:
    """Load a folder of CSV files into ``table``, one version per file, and report on each.

    Files get the same header check, line verdicts and quarantine as stored
    landing lines. A file that the table's log names already is skipped.
    """
    apply_runtime_settings(spark)
    lines = read_landing_files(spark, csv_path)
    names = lines.where(F.col("line_no") == 0).select("batch_id", "file_name")
    report = ingest_plan.ingest(table, lines, quarantine_path or f"{table.root}/quarantine")
    return names.join(report, "batch_id")


def ingest_csv_folder(spark: SparkSession, csv_path: str, table: VersionedTable,
                      quarantine_path: str | None = None) -> DataFrame:
    """Load a folder of CSV files as :func:`load_csv_files` does; return the rows it added, with their file's name."""
    report = load_csv_files(spark, csv_path, table, quarantine_path).where(F.col("version").isNotNull())
    names = report.select(F.col("version").alias("load_version"),
                          F.element_at(F.split("file_name", "/"), -1).alias("file_name"))
    rows = table.stored_rows().join(broadcast_if_small(names), "load_version")
    return rows.select("file_name", *schemas.TXN_FIELDS)


def load_files_with_new_column(spark: SparkSession, folder: str, column: str = "channel",
                               table: VersionedTable | None = None) -> DataFrame:
    """Admit a text column to the table and load the landing files that were refused only for carrying it.

    Returns the good lines of these files. Files that stay refused are listed in ``refused_files`` beside the
    table's data, with their column names. Run again on the same ``table``, it loads no file twice.
    """
    lines = open_folder(spark, folder).landing_lines(spark)
    if table is None:
        table, _ = writable_table(spark, folder, "load_files_with_new_column")
    narrow = landing.headers(lines, table.text_columns).where(F.col("status") == landing.REFUSED).select("batch_id")
    wide = table.with_text_column(column)
    heads = landing.headers(lines, wide.text_columns).select("batch_id", "names", "status")
    files = lines.groupBy("batch_id").agg(F.min("file_name").alias("file_name")).join(heads, "batch_id", "left")
    refused = F.coalesce(F.col("status") == landing.REFUSED, F.lit(True))
    files.where(refused).select("batch_id", "file_name", "names").write.mode("overwrite") \
        .parquet(f"{table.root}/refused_files")

    admitted = files.where(~refused).join(narrow, "batch_id", "left_semi").select("batch_id", "file_name") \
        .checkpoint(eager=True)
    loaded = table.own_log().where(F.col("source_file").isNotNull()).select(F.col("source_file").alias("file_name"))
    todo = admitted.join(broadcast_if_small(loaded.distinct()), "file_name", "left_anti").select("batch_id")
    ingest_plan.ingest(wide, lines.join(broadcast_if_small(todo), "batch_id", "left_semi"),
                       f"{table.root}/quarantine", skip_done=False)
    taken = lines.join(broadcast_if_small(admitted.select("batch_id")), "batch_id", "left_semi")
    return landing.good_rows(landing.judged_lines(taken, wide.text_columns), wide.text_columns)


def merge_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Insert landing rows whose id is neither stored nor seen on an earlier line.

    The inserted rows become one new Append version; they are returned with
    their batch and line.
    """
    t = open_folder(spark, folder)
    table, run = writable_table(spark, folder, "merge_new_transactions")
    good = landing.good_rows(landing.judged_lines(t.landing_lines(spark))) \
        .where(F.col("transaction_id").isNotNull())
    first = (good.groupBy("transaction_id")
             .agg(F.min(F.struct("batch_id", "line_no", *schemas.TXN_FIELDS[1:])).alias("r"))
             .select("r.batch_id", "r.line_no", "transaction_id",
                     *[F.col(f"r.{c}").alias(c) for c in schemas.TXN_FIELDS[1:]])
             .checkpoint(eager=True))
    ids = broadcast_if_small(first.select("transaction_id"))
    present = table.snapshot().select("transaction_id").join(ids, "transaction_id", "left_semi") \
        .distinct()
    merged = first.join(broadcast_if_small(present), "transaction_id", "left_anti") \
        .select("batch_id", "line_no", *schemas.TXN_FIELDS).checkpoint(eager=True)
    table.append(merged.select(*schemas.TXN_FIELDS), source_file=f"merge:{run}")
    return merged


def write_transactions_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the latest snapshot as header CSV (replacing earlier output) and read it back."""
    out = path or f"{new_run_dir(spark, 'write_transactions_csv')}/csv"
    csv_files.write_csv(latest_snapshot(spark, folder), out)
    return csv_files.read_csv(spark, out)


# --- reference SQL (DuckDB) ----------------------------------------------------

_FIRST_ACCEPTED = """
first_batch AS (
  SELECT min(batch_id) AS b FROM judged
  WHERE verdict <> 'batch_refused'
)"""

_LANDING = JUDGED_LANDING_SQL + "," + ",".join([_sql.bounds_sql(), _sql.snapshot_sql(), _FIRST_ACCEPTED])

_BATCH_ROWS = """
SELECT transaction_id, customer_id, amount, "timestamp", merchant FROM judged
WHERE verdict = 'ok' AND batch_id = (SELECT b FROM first_batch)"""

APPEND_LOAD_SQL = _LANDING + """
SELECT transaction_id, customer_id, amount, "timestamp", merchant FROM snapshot
UNION ALL""" + _BATCH_ROWS

OVERWRITE_LOAD_SQL = _LANDING + _BATCH_ROWS

INGEST_LANDING_BATCH_SQL = OVERWRITE_LOAD_SQL

RESUME_LANDING_INGEST_SQL = JUDGED_LANDING_SQL + r""",
batches AS (
  SELECT l.batch_id, min(l.file_name) AS file_name FROM landing_lines l GROUP BY 1
),
header_ok AS (
  SELECT batch_id,
         len(list_filter(names, lambda n: n NOT IN
             ('transaction_id', 'customer_id', 'amount', 'timestamp', 'merchant'))) = 0
         AND len(list_distinct(names)) = len(names) AS accepted
  FROM (SELECT batch_id, list_transform(
          regexp_extract_all(',' || regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', ''),
                             ',("(?:[^"]|"")*"|[^,]*)', 1),
          lambda f: lower(trim(coalesce(nullif(
              CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                   THEN replace(f[2:-2], '""', '"') ELSE f END, ''), '')))) AS names
        FROM landing_lines WHERE line_no = 0)
),
counts AS (
  SELECT batch_id, count(*) FILTER (WHERE verdict = 'ok') AS ok_lines,
         count(*) FILTER (WHERE verdict <> 'ok') AS bad_lines
  FROM judged GROUP BY 1
),
status AS (
  SELECT b.batch_id,
         CASE WHEN b.file_name IN (SELECT source_file FROM load_log WHERE source_file IS NOT NULL)
                   THEN 'skipped'
              WHEN coalesce(h.accepted, false) = false THEN 'refused'
              ELSE 'committed' END AS status
  FROM batches b LEFT JOIN header_ok h USING (batch_id)
)
SELECT s.batch_id, s.status,
       CASE WHEN s.status = 'committed' THEN coalesce(c.ok_lines, 0) ELSE 0 END AS rows_appended,
       CASE WHEN s.status = 'committed' THEN coalesce(c.bad_lines, 0) ELSE 0 END AS rows_quarantined
FROM status s LEFT JOIN counts c USING (batch_id)
"""

# The landing rules with a sixth column, read as text.
_JUDGED_WITH_CHANNEL = (JUDGED_LANDING_SQL
                        .replace("'timestamp', 'merchant'))", "'timestamp', 'merchant', 'channel'))")
                        .replace("AS p_merchant", "AS p_merchant, coalesce(list_position(names, 'channel'), 0) AS p_channel")
                        .replace("END AS merchant", "END AS merchant, CASE WHEN h.p_channel > 0 THEN s.v[h.p_channel] END AS channel"))

LOAD_FILES_WITH_NEW_COLUMN_SQL = _JUDGED_WITH_CHANNEL + """
SELECT batch_id, line_no, transaction_id, customer_id, amount, "timestamp", merchant, channel FROM judged
WHERE verdict = 'ok' AND batch_id IN (SELECT batch_id FROM heads WHERE list_contains(names, 'channel'))
"""

MERGE_NEW_TRANSACTIONS_SQL = JUDGED_LANDING_SQL + "," + ",".join(
    [_sql.bounds_sql(), _sql.snapshot_sql()]) + """
SELECT batch_id, line_no, transaction_id, customer_id, amount, "timestamp", merchant FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id, line_no) AS rn
  FROM judged WHERE verdict = 'ok' AND transaction_id IS NOT NULL)
WHERE rn = 1
  AND transaction_id NOT IN (SELECT transaction_id FROM snapshot WHERE transaction_id IS NOT NULL)
"""

WRITE_TRANSACTIONS_CSV_SQL = _sql.with_ctes(_sql.bounds_sql(), _sql.snapshot_sql()) + """
SELECT transaction_id, customer_id, amount, "timestamp", merchant FROM snapshot
"""
