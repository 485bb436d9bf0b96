"""Inputs and intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import apply_runtime_settings, shared_root
from ledgerline.sources.tables import spread_few_splits

# Small rows, such as ids and links, that one file of an intermediate table may hold before more files are used.
ROWS_PER_FILE = 50_000


def read_table(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<table>.parquet``."""
    apply_runtime_settings(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


def read_spread(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """As ``read_table``, for work that is heavy per row: few splits are spread over the cores."""
    return spread_few_splits(read_table(spark, folder, table, *columns))


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder that outlives lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_small(df: DataFrame, rows: int) -> DataFrame:
    """As ``keep``, for about ``rows`` small rows: in a few files for each core, however many partitions a shuffle made.

    Every file costs its writer a few calls to the file system, and every
    later step a task, so many nearly empty ones take more time and memory
    than their rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return keep(df.coalesce(max(3 * cores, rows // ROWS_PER_FILE + 1)))


def keyed_labels(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and, where the sample of labels has one, ``label``; texts are not shuffled."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.join(label_sample(labels, label, most), "doc_id", "left")


def label_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most about ``most`` labelled documents, drawn by a hash of the id.

    A label of 0 or 1 counts; of repeated ids the largest label. The bound
    makes the sample fit for a broadcast.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    share = most / max(1, usable.count())
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)))
    return F.broadcast(drawn.groupBy("doc_id").agg(F.max("label").alias("label")))


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """The ``k``-th largest value of a whole-number column, or None if there are fewer.

    Each pass counts rows in at most about a thousand ranges of values and goes
    on with the range that holds the answer, so no row reaches the driver.
    """
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if not 0 < k <= n:
        return None
    while low < high:
        width = (high - low) // 1000 + 1
        counts = (df.where(F.col(column).between(low, high))
                  .groupBy(F.floor((F.col(column) - low) / width).alias("range")).count()
                  .orderBy(F.desc("range")).collect())
        for part, count in counts:
            if k <= count:
                low, high = low + part * width, min(high, low + (part + 1) * width - 1)
                break
            k -= count
    return low


def _same_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select(F.col("doc_id").alias("id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), how)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids`` (a NULL id matches a NULL id)."""
    return _same_id(docs, ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids`` (a NULL id matches a NULL id)."""
    return _same_id(docs, ids, "left_anti")
