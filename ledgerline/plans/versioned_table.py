"""Writes to the versioned transaction table: Append and Overwrite versions.

Layout under the table's root folder:

* ``data/load_version=<n>/`` holds the rows of version ``n``; a folder is
  never changed once its version is recorded.
* ``log/version=<n>/`` holds the audit row of version ``n`` (the ``load_log``
  schema); a version is committed once its audit row exists.
* ``expired/`` names the loads whose rows were left out to free storage.

A table can start from existing stored rows and log datasets, which are read
in place and never copied or changed (a shallow clone); new versions go to the
table's own folders. To write: check the batch against the table schema, pick
a version above every committed and every stored version, write the data, and
only then append the audit row. A crash in between leaves rows that no
snapshot selects, since their version has no audit row. One writer at a time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import __version__, schemas
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.operators import snapshot as snap
from ledgerline.plans import fsutil
from ledgerline.session import shared_root
from ledgerline.sources.tables import read_fixed

DEFAULT_WRITER = "ledgerline-ingest"


class SchemaMismatchError(ValueError):
    """A batch has a column the table lacks, or a column of another type."""


def conform(batch: DataFrame, schema: T.StructType = schemas.TRANSACTION) -> DataFrame:
    """Check ``batch`` against the table schema and return it in the table's shape.

    Extra columns and changed types are refused; missing columns are filled
    with NULL. All-NULL columns (typed ``void``) are accepted.
    """
    wanted = {f.name: f.dataType for f in schema.fields}
    have = {f.name: f.dataType for f in batch.schema.fields}
    extra = sorted(set(have) - set(wanted))
    if extra:
        raise SchemaMismatchError(f"columns not in the table: {extra}")
    changed = sorted(c for c, t in have.items()
                     if t != wanted[c] and not isinstance(t, T.NullType))
    if changed:
        raise SchemaMismatchError(
            "changed types: " + ", ".join(f"{c} {have[c].simpleString()} (table: "
                                          f"{wanted[c].simpleString()})" for c in changed))
    return batch.select(*[(F.col(c) if c in have else F.lit(None)).cast(t).alias(c)
                          for c, t in wanted.items()])


class VersionedTable:
    """A versioned transaction table rooted at ``root``.

    ``base_rows`` / ``base_logs`` are existing stored-row and log datasets the
    table starts from (read only). ``text_columns`` are admitted besides the
    transaction columns; rows stored without them hold NULL there.
    """

    def __init__(self, spark: SparkSession, root: str, base_rows: list[str] = (),
                 base_logs: list[str] = (), writer: str = DEFAULT_WRITER, text_columns: list[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_rows = list(base_rows)
        self.base_logs = list(base_logs)
        self.writer = writer
        self.text_columns = list(text_columns)
        self.schema = T.StructType(schemas.STORED_TRANSACTION.fields
                                   + [T.StructField(c, T.StringType()) for c in self.text_columns])
        self._base_max_stored: int | None = None

    @property
    def data_dir(self) -> str:
        return f"{self.root}/data"

    @property
    def log_dir(self) -> str:
        return f"{self.root}/log"

    @property
    def expired_dir(self) -> str:
        return f"{self.root}/expired"

    def with_text_column(self, name: str) -> VersionedTable:
        """The same table with one more text column; nothing stored changes."""
        return VersionedTable(self.spark, self.root, self.base_rows, self.base_logs, self.writer,
                              list(dict.fromkeys([*self.text_columns, name])))

    # --- reads -------------------------------------------------------------

    def log_paths(self) -> list[str]:
        """Every dataset holding audit rows: the base logs, then the table's own."""
        return self.base_logs + [self.log_dir]

    def stored_rows(self) -> DataFrame:
        """Every stored row, committed or not, with its ``load_version``."""
        parts = [read_fixed(self.spark, p, self.schema) for p in self.base_rows]
        if fsutil.has_data_files(self.spark, self.data_dir):
            parts.append(read_fixed(self.spark, self.data_dir, self.schema))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def own_log(self) -> DataFrame:
        """The audit rows written to this table, without those it started from."""
        if not fsutil.has_data_files(self.spark, self.log_dir):
            return self.spark.createDataFrame([], schemas.LOAD_LOG)
        return read_fixed(self.spark, self.log_dir, schemas.LOAD_LOG)

    def log(self) -> DataFrame:
        """Every audit row (one per committed version)."""
        out = self.own_log()
        for p in self.base_logs:
            out = out.unionByName(read_fixed(self.spark, p, schemas.LOAD_LOG))
        return out

    def expired_loads(self) -> DataFrame:
        """The committed loads whose rows were left out to free storage."""
        if not fsutil.has_data_files(self.spark, self.expired_dir):
            return self.spark.createDataFrame([], "load_version bigint")
        return self.spark.read.schema("load_version bigint").parquet(self.expired_dir)

    def snapshot(self, version: int | None = None) -> DataFrame:
        """The rows that ``version`` (default: the latest) shows; fails if some of them have expired."""
        if fsutil.has_data_files(self.spark, self.expired_dir):
            bounds = snap.resolve(self.log(), version)
            if not self.expired_loads().where(F.col("load_version").between(bounds.base, bounds.version)).isEmpty():
                raise snap.ExpiredVersionError(f"rows of version {bounds.version} were removed to free storage")
        return snap.read_snapshot(self.stored_rows(), self.log(), version)

    def latest_version(self) -> int | None:
        row = self.log().agg(F.max("version")).first()
        return None if row is None or row[0] is None else int(row[0])

    def next_version(self) -> int:
        """A version above every committed version and every stored row's version."""
        if self._base_max_stored is None:
            best = -1
            for p in self.base_rows:
                row = read_fixed(self.spark, p, schemas.STORED_TRANSACTION).agg(F.max("load_version")).first()
                if row is not None and row[0] is not None:
                    best = max(best, int(row[0]))
            self._base_max_stored = best
        own = [int(v) for v in fsutil.partition_values(self.spark, self.data_dir, "load_version")]
        latest = self.latest_version()
        return max([self._base_max_stored, latest if latest is not None else -1] + own) + 1

    # --- writes ------------------------------------------------------------

    def _write_rows(self, rows: DataFrame) -> None:
        """Write rows that carry ``load_version``; each version's folder is replaced whole."""
        # The time parts rows without an id, or of one repeated id, over several tasks.
        (rows.select(*self.schema.names)
         .repartitionByRange("load_version", "transaction_id", "timestamp")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_version").parquet(self.data_dir))

    def _append_log(self, entries: DataFrame) -> None:
        """Record audit rows, one folder per version: writing a version's row
        again (a retried job) replaces it instead of adding a second one."""
        (entries.select(*[f.name for f in schemas.LOAD_LOG.fields]).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(self.log_dir))

    def engine(self) -> str:
        return f"spark-{self.spark.version}/ledgerline-{__version__}"

    def commit(self, batch: DataFrame, mode: str = snap.APPEND, source_file: str | None = None) -> int:
        """Write ``batch`` as a new version in ``mode`` (Append or Overwrite); return it."""
        if mode not in (snap.APPEND, snap.OVERWRITE):
            raise ValueError(f"unknown write mode {mode!r}")
        rows = conform(batch, T.StructType(self.schema.fields[1:]))
        version = self.next_version()
        read_version = self.latest_version()
        self._write_rows(rows.withColumn("load_version", F.lit(version).cast("long")))
        entry = self.spark.createDataFrame(
            [(version, datetime.now(timezone.utc), "WRITE", mode, read_version, self.writer,
              source_file, self.engine())], schemas.LOAD_LOG)
        self._append_log(entry)
        return version

    def append(self, batch: DataFrame, source_file: str | None = None) -> int:
        return self.commit(batch, snap.APPEND, source_file)

    def overwrite(self, batch: DataFrame, source_file: str | None = None) -> int:
        return self.commit(batch, snap.OVERWRITE, source_file)

    def commit_versions(self, rows: DataFrame, versions: DataFrame) -> None:
        """Commit many Append versions in one data write and one log write.

        ``versions`` has one row per new version: ``version``, ``read_version``
        and ``source_file``; ``rows`` carry their ``load_version``.
        """
        self._write_rows(rows)
        now = datetime.now(timezone.utc)
        entries = versions.select(
            F.col("version").cast("long"), F.lit(now).cast("timestamp").alias("committed_at"),
            F.lit("WRITE").alias("operation"), F.lit(snap.APPEND).alias("mode"),
            F.col("read_version").cast("long"), F.lit(self.writer).alias("writer"),
            F.col("source_file"), F.lit(self.engine()).alias("engine"))
        self._append_log(entries)


    # --- corrections ---------------------------------------------------------

    def add_stored_rows(self, rows: DataFrame) -> None:
        """Take over stored rows with their versions; the log says which of these are committed."""
        self._write_rows(rows)

    def take_over_unexpired(self, source: VersionedTable, retention_days: int) -> DataFrame:
        """Fill this empty table with the loads of ``source`` that are still needed; return each load's fate.

        The whole write history comes along. A version that lost rows can't be read here any more.
        Once this table has taken the place of ``source``, the storage of ``source`` can be freed.
        """
        shared_root(self.spark)
        rows, log = source.stored_rows(), source.log()
        fates = snap.load_fates(rows, log, retention_days).checkpoint(eager=True)
        # The list comes first: a copy that stopped halfway never shows versions with missing rows.
        lost = fates.where(F.col("fate") == snap.OVERWRITTEN).select("load_version")
        lost.union(source.expired_loads()).distinct().coalesce(1).write.mode("overwrite").parquet(self.expired_dir)
        left = fates.where(F.col("fate").isin(snap.KEPT, snap.PENDING)).select("load_version")
        self._write_rows(rows.join(broadcast_if_small(left), "load_version", "left_semi"))
        self._append_log(log)
        return fates

    def erase(self, named: Column) -> None:
        """Remove the rows for which ``named`` is true from every stored version, committed or not.

        Only the folders of versions that hold such rows are written anew. The
        log keeps all its entries. Running it again after a stop finishes the work.
        """
        if self.base_rows:
            raise ValueError("rows that the table only reads can't be erased; take them over with add_stored_rows")
        shared_root(self.spark)
        rows = self.stored_rows()
        versions = rows.where(named).select("load_version").distinct().checkpoint(eager=True)
        if versions.isEmpty():
            return
        touched = rows.join(broadcast_if_small(versions), "load_version", "left_semi")
        rest = touched.where(~F.coalesce(named, F.lit(False))).checkpoint(eager=True)
        self._write_rows(rest)
        # The write above replaces only versions that still have rows.
        no_rows = self.spark.createDataFrame([], schemas.TRANSACTION).coalesce(1)
        for row in versions.join(rest.select("load_version").distinct(), "load_version", "left_anti").collect():
            no_rows.write.mode("overwrite").parquet(f"{self.data_dir}/load_version={row[0]}")


def clone_of_folder(spark: SparkSession, folder: str, root: str) -> VersionedTable:
    """A writable table at ``root`` that starts from a data folder's stored tables."""
    f = folder.rstrip("/")
    return VersionedTable(spark, root, base_rows=[f"{f}/txn_loads.parquet"],
                          base_logs=[f"{f}/load_log.parquet"])
