"""Streaming jobs over a data folder: landing files and committed loads as streams.

Each job runs its stream until the available input is processed
(``availableNow``), then returns the sink's contents. The progress
checkpoint and state live under a fresh folder of the shared root, so the
same stream can be restarted there and resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.jobs import landing as _landing
from ledgerline.jobs import serving as _serving
from ledgerline.jobs import transactions as _transactions
from ledgerline.plans.serving_table import ServingTable
from ledgerline.plans.versioned_table import VersionedTable, clone_of_folder
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import open_folder
from ledgerline.streaming import jobs as S
from ledgerline.streaming.totals import TotalsStream


def streaming_landing_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Ingest landing files continuously into a table of their own; the good lines of every accepted file.

    Called again with the ``run`` folder of a stopped run, it resumes there.
    """
    t = open_folder(spark, folder)
    run = run or new_run_dir(spark, "streaming_landing_ingest")
    table = VersionedTable(spark, f"{run}/table")
    S.ingest_landing_stream(spark, t.path("landing_lines"), table, run)
    return S.read_partitioned(spark, f"{run}/accepted", schemas.ACCEPTED_ROW)


def streaming_quarantine(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Route bad landing lines to a quarantine table as files arrive; resumes in a given ``run`` folder."""
    t = open_folder(spark, folder)
    run = run or new_run_dir(spark, "streaming_quarantine")
    S.quarantine_stream(spark, t.path("landing_lines"), run)
    return S.read_partitioned(spark, f"{run}/quarantine", schemas.QUARANTINE_ROW)


def _totals_stream(spark: SparkSession, folder: str, job: str, run: str | None) -> TotalsStream:
    run = run or new_run_dir(spark, job)
    return TotalsStream(clone_of_folder(spark, folder, f"{run}/table"), f"{run}/totals").advance()


def streaming_dedup_transactions(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """One survivor per transaction id, maintained as committed loads arrive; resumes in a given ``run`` folder."""
    open_folder(spark, folder)
    return _totals_stream(spark, folder, "streaming_dedup_transactions", run).survivors()


def streaming_daily_totals(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The flagship daily totals, maintained as committed loads arrive; resumes in a given ``run`` folder."""
    open_folder(spark, folder)
    return _totals_stream(spark, folder, "streaming_daily_totals", run).totals()


def streaming_daily_run(spark: SparkSession, folder: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """The daily flow as streams: landing files become new versions, and after each
    micro-batch the totals are brought up to date and upserted into the serving table.

    ``max_files`` bounds the stored landing files of a micro-batch. Resumes in a given ``run`` folder.
    """
    t = open_folder(spark, folder)
    run = run or new_run_dir(spark, "streaming_daily_run")
    table = clone_of_folder(spark, folder, f"{run}/table")
    stream = TotalsStream(table, f"{run}/totals", ServingTable(spark, f"{run}/served_totals"), t.served_totals(spark))
    S.ingest_landing_stream(spark, t.path("landing_lines"), table, f"{run}/ingest", max_files, stream.advance)
    return stream.advance().serving.read()  # also what a stopped run committed but did not serve


# --- reference SQL (DuckDB): a finished stream equals the batch result ---------

STREAMING_LANDING_INGEST_SQL = _landing.READ_LANDING_CSV_SQL

STREAMING_QUARANTINE_SQL = _landing.JUDGED_LANDING_SQL + \
    "SELECT batch_id, line_no, verdict, line FROM judged WHERE verdict <> 'ok'"

STREAMING_DEDUP_TRANSACTIONS_SQL = _transactions.DEDUP_TRANSACTIONS_SQL

STREAMING_DAILY_TOTALS_SQL = _transactions.DAILY_CUSTOMER_TOTALS_SQL

STREAMING_DAILY_RUN_SQL = _serving.DAILY_RUN_SQL
