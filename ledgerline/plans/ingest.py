"""Ingest landing CSV batches into the versioned table.

All pending batches are handled in one pass: every line is judged (see
:mod:`ledgerline.sources.landing`), bad lines go to the quarantine table,
refused batches write no version, and each accepted batch becomes its own
Append version, numbered in ``batch_id`` order. The rows of all batches are
written by one job and the audit rows by one more, after the data.

A batch is done once the log has a version whose ``source_file`` is the
batch's file name. With ``skip_done`` a rerun skips done batches, so a run
stopped at any point and started again commits each batch exactly once; data
written by a stopped run has no audit row and is never read.

The batch list and its statuses are frozen with a reliable checkpoint before
anything is written, so later writes cannot change what the run reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.prefix import running_aggregates
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.plans.versioned_table import VersionedTable
from ledgerline.sources import landing

SKIPPED, REFUSED, COMMITTED = "skipped", "refused", "committed"
LINES_TOGETHER = 500_000


def write_by_batch(rows: DataFrame, path: str) -> None:
    """Write rows with a batch_id and line_no into a folder per batch, replacing each batch's earlier rows.

    The lines of a batch are brought together first, in runs of :data:`LINES_TOGETHER`. So the
    number of written files follows the data, however the batches are spread over the input.
    """
    run = F.floor(F.col("line_no") / LINES_TOGETHER)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(tasks, "batch_id", run).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write bad lines (batch_id, line_no, verdict, line), replacing each batch's earlier rows,
    so quarantining a batch again (after a restart) does not repeat its lines."""
    write_by_batch(rows, path)


def batch_statuses(lines: DataFrame, log: DataFrame, skip_done: bool, text_columns: Sequence[str] = ()) -> DataFrame:
    """One row per batch: batch_id, file_name, status (skipped / refused / committed)."""
    batches = lines.groupBy("batch_id").agg(F.min("file_name").alias("file_name"))
    heads = landing.headers(lines, text_columns).select("batch_id", F.col("status").alias("header_status"))
    out = batches.join(heads, "batch_id", "left")
    if skip_done:
        done = broadcast_if_small(log.where(F.col("source_file").isNotNull())
                                  .select(F.col("source_file").alias("file_name")).distinct()
                                  .withColumn("done", F.lit(True)))
        out = out.join(done, "file_name", "left")
    else:
        out = out.withColumn("done", F.lit(None).cast("boolean"))
    status = (F.when(F.col("done"), F.lit(SKIPPED))
              .when(F.col("header_status").isNull() | (F.col("header_status") == landing.REFUSED),
                    F.lit(REFUSED))
              .otherwise(F.lit(COMMITTED)))
    return out.select("batch_id", "file_name", status.alias("status"))


def number_versions(accepted: DataFrame, first_version: int, read_version: int | None) -> DataFrame:
    """Give accepted batches consecutive versions in ``batch_id`` order."""
    counted = running_aggregates(accepted.withColumn("one", F.lit(1).cast("long")), "batch_id",
                                 sums=["one"])
    version = F.lit(first_version) + F.col("one_running") - 1
    prior = F.when(F.col("one_running") == 1, F.lit(read_version).cast("long")).otherwise(version - 1)
    return counted.select("batch_id", F.col("file_name").alias("source_file"),
                          version.cast("long").alias("version"), prior.cast("long").alias("read_version"))


def _line_counts(judged: DataFrame) -> DataFrame:
    return judged.groupBy("batch_id").agg(
        F.count(F.when(F.col("verdict") == landing.OK, 1)).alias("ok_lines"),
        F.count(F.when(F.col("verdict") != landing.OK, 1)).alias("bad_lines"))


def resume(table: VersionedTable, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Ingest what is left of ``lines`` and report on the whole, as a run that never stopped would.

    Batches that the table itself committed before a stop count as committed;
    those that the log it started from names are skipped.
    """
    earlier = table.own_log().where(F.col("source_file").isNotNull()) \
        .select(F.col("source_file").alias("file_name")).distinct().checkpoint(eager=True)
    report = ingest(table, lines, quarantine_path).select("batch_id", "status", "rows_appended", "rows_quarantined")
    if earlier.isEmpty():
        return report
    again = lines.join(broadcast_if_small(earlier), "file_name", "left_semi")
    mine = (again.select("batch_id").distinct().join(_line_counts(landing.judged_lines(again, table.text_columns)), "batch_id", "left")
            .select("batch_id", F.lit(COMMITTED).alias("status"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(name)
                      for c, name in (("ok_lines", "rows_appended"), ("bad_lines", "rows_quarantined"))]))
    return report.join(mine, "batch_id", "left_anti").unionByName(mine)


def ingest(table: VersionedTable, lines: DataFrame, quarantine_path: str,
           skip_done: bool = True) -> DataFrame:
    """Ingest every batch of ``lines``; return the frozen per-batch report.

    Report columns: batch_id, status, rows_appended, rows_quarantined, version
    (NULL unless committed).
    """
    statuses = batch_statuses(lines, table.log(), skip_done, table.text_columns).checkpoint(eager=True)
    accepted = statuses.where(F.col("status") == COMMITTED)
    versions = number_versions(accepted, table.next_version(), table.latest_version()) \
        .checkpoint(eager=True)
    todo = broadcast_if_small(statuses.where(F.col("status") != SKIPPED).select("batch_id", "status"))
    # Parsed once: the quarantine, the rows and the report all read it.
    judged = landing.judged_lines(lines, table.text_columns).join(todo, "batch_id").checkpoint(eager=True)

    # 1. quarantine: bad lines of every batch taken (refused batches included)
    write_quarantine(landing.quarantine_rows(judged), quarantine_path)

    # 2. data, then 3. audit rows
    v = broadcast_if_small(versions.select("batch_id", F.col("version").alias("load_version")))
    rows = landing.good_rows(judged, table.text_columns).join(v, "batch_id")
    table.commit_versions(rows.select(*table.schema.names), versions)

    counts = _line_counts(judged)
    committed = F.col("status") == COMMITTED
    report = (statuses.join(counts, "batch_id", "left").join(versions.select("batch_id", "version"),
                                                              "batch_id", "left")
              .select("batch_id", "status",
                      F.when(committed, F.coalesce("ok_lines", F.lit(0))).otherwise(F.lit(0))
                      .cast("long").alias("rows_appended"),
                      F.when(committed, F.coalesce("bad_lines", F.lit(0))).otherwise(F.lit(0))
                      .cast("long").alias("rows_quarantined"),
                      "version"))
    return report.checkpoint(eager=True)
