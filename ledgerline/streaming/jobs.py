"""Landing files as a stream: ingested, or only their bad lines quarantined.

Landing lines arrive as whole files; each micro-batch is ingested exactly like a
batch run (checked, quarantined, one Append version per accepted file). Files
already committed (their name is in the log) are skipped, so a micro-batch
replayed after a restart commits nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.plans import fsutil
from ledgerline.plans import ingest as ingest_plan
from ledgerline.plans.versioned_table import VersionedTable
from ledgerline.sources import landing
from ledgerline.streaming.sources import parquet_stream


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- landing files -------------------------------------------------------------

def write_accepted(judged: DataFrame, path: str) -> None:
    """Good rows with their batch and line, replacing each batch's earlier rows."""
    ingest_plan.write_by_batch(landing.good_rows(judged), path)


def ingest_landing_stream(spark: SparkSession, lines_path: str, table: VersionedTable, root: str,
                          max_files: int | None = None, after_each: Callable[[], object] | None = None) -> None:
    """Ingest landing files as they arrive into ``table``, calling ``after_each`` once a micro-batch is committed.

    Writes ``<root>/quarantine`` (bad lines) and ``<root>/accepted`` (good
    lines with their batch and line number); progress is kept in
    ``<root>/checkpoint``.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        ingest_plan.ingest(table, batch, f"{root}/quarantine", skip_done=True)
        # Also the files that the log names already: a run stopped after the
        # commit has them in the table but not yet here.
        write_accepted(landing.judged_lines(batch), f"{root}/accepted")
        if after_each:
            after_each()

    _run(parquet_stream(spark, lines_path, schemas.LANDING_LINE, max_files), handle,
         f"{root}/checkpoint")


def quarantine_stream(spark: SparkSession, lines_path: str, root: str,
                      max_files: int | None = None) -> None:
    """Route bad landing lines (with verdict and text) to ``<root>/quarantine``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        ingest_plan.write_quarantine(landing.quarantine_rows(landing.judged_lines(batch)),
                                     f"{root}/quarantine")

    _run(parquet_stream(spark, lines_path, schemas.LANDING_LINE, max_files), handle,
         f"{root}/checkpoint")


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    if not fsutil.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
