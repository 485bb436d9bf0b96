"""Readers for the stored tables of one data folder.

A data folder holds one Parquet dataset per table: ``txn_loads`` (stored rows
of the versioned transaction table), ``load_log`` (one row per committed
write), ``landing_lines`` (raw CSV files, one row per text line) and
``served_totals`` (the keyed serving table). Each reader selects the fixed
columns, so column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.session import apply_runtime_settings


def read_fixed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet dataset with its known schema (no schema-inference pass
    over the files) and return exactly ``schema``'s columns in order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def spread_few_splits(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields too few splits.

    A table stored as one small file (or one row group) is read by a single
    task, which then also does all per-row work before the first shuffle. If
    the scan has fewer than half as many partitions as the cluster has cores,
    the rows are spread round-robin over all cores; a large table has many
    splits and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class DataFolder:
    """The tables of one data folder (``<folder>/<table>.parquet``)."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def txn_loads(self, spark: SparkSession) -> DataFrame:
        return read_fixed(spark, self.path("txn_loads"), schemas.STORED_TRANSACTION)

    def load_log(self, spark: SparkSession) -> DataFrame:
        return read_fixed(spark, self.path("load_log"), schemas.LOAD_LOG)

    def landing_lines(self, spark: SparkSession) -> DataFrame:
        # Parsing a line is CPU-heavy (regular expressions), so a landing table
        # stored in one split is spread before it is parsed.
        return spread_few_splits(read_fixed(spark, self.path("landing_lines"), schemas.LANDING_LINE))

    def served_totals(self, spark: SparkSession) -> DataFrame:
        return read_fixed(spark, self.path("served_totals"), schemas.SERVED_TOTAL)


def open_folder(spark: SparkSession, folder: str) -> DataFolder:
    """Pin the session's runtime settings and return the folder's tables."""
    apply_runtime_settings(spark)
    return DataFolder(folder)
