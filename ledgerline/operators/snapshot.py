"""Versioned reads of the transaction table (time travel) and its history.

The table is two datasets: the stored rows, each tagged with the
``load_version`` that wrote it, and ``load_log``, one row per committed write.
Snapshot rule: version ``v`` shows the rows of every committed version from
``base`` through ``v``, where ``base`` is the greatest ``Overwrite`` version at
or before ``v`` (the least committed version if there is none). Rows of a
version missing from the log were written by a crashed load and never count.

Only a few scalars of the log (bounds and, when there are few, the committed
version numbers) are brought to the driver; they become literal filters that
reach the Parquet scan. Many committed versions are matched by a semi join
instead, broadcast only when their number is below a checked bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.prefix import running_aggregates

OVERWRITE = "Overwrite"
APPEND = "Append"
KEPT, OVERWRITTEN, ABANDONED, PENDING = "kept", "overwritten", "abandoned", "pending"
# Up to this many committed versions become a literal IN list (pushed to the scan).
MAX_LITERAL_VERSIONS = 1000
# Up to this many committed versions are broadcast for the semi join (8 bytes each).
MAX_BROADCAST_VERSIONS = 4_000_000


class UnknownVersionError(ValueError):
    """The requested version has no row in the load log."""


class ExpiredVersionError(ValueError):
    """The requested version showed rows that have been removed since."""


@dataclass(frozen=True)
class SnapshotBounds:
    """Version ``version`` shows committed loads in ``[base, version]``.

    ``versions`` lists those committed versions when the log is small enough
    to have been read whole (at most :data:`SMALL_LOG_ROWS` rows), else None.
    ``log_rows`` is the number of audit rows.
    """

    version: int
    base: int
    versions: tuple[int, ...] | None = None
    log_rows: int | None = None


# A log with at most this many audit rows is read whole on the driver.
SMALL_LOG_ROWS = 1000


def _bounds_from_rows(rows, version: int | None) -> SnapshotBounds:
    if not rows:
        raise UnknownVersionError("the load log is empty: the table has no committed version")
    all_versions = sorted(int(r["version"]) for r in rows)
    target = all_versions[-1] if version is None else int(version)
    if target not in set(all_versions):
        raise UnknownVersionError(f"version {version} is not a committed version")
    overwrites = [int(r["version"]) for r in rows if r["mode"] == OVERWRITE and int(r["version"]) <= target]
    base = max(overwrites) if overwrites else all_versions[0]
    inside = tuple(v for v in all_versions if base <= v <= target)
    return SnapshotBounds(version=target, base=base, versions=inside, log_rows=len(rows))


def resolve(load_log: DataFrame, version: int | None = None) -> SnapshotBounds:
    """Find the bounds of the snapshot at ``version`` (the latest if None).

    One action: a small log is fetched whole (bounded by SMALL_LOG_ROWS);
    a larger one is summarised by a single aggregate.
    """
    rows = load_log.select("version", "mode").limit(SMALL_LOG_ROWS + 1).collect()
    if len(rows) <= SMALL_LOG_ROWS:
        return _bounds_from_rows(rows, version)
    is_over = F.col("mode") == OVERWRITE
    if version is None:
        row = load_log.agg(F.max("version").alias("v"), F.min("version").alias("lo"),
                           F.max(F.when(is_over, F.col("version"))).alias("ow"),
                           F.count(F.lit(1)).alias("n")).first()
        if row is None or row["v"] is None:
            raise UnknownVersionError("the load log is empty: the table has no committed version")
        target = row["v"]
    else:
        v = int(version)
        row = load_log.agg(F.max(F.when(F.col("version") == v, F.lit(1))).alias("found"),
                           F.min("version").alias("lo"),
                           F.max(F.when(is_over & (F.col("version") <= v), F.col("version"))).alias("ow"),
                           F.count(F.lit(1)).alias("n")).first()
        if row is None or row["found"] is None:
            raise UnknownVersionError(f"version {version} is not a committed version")
        target = v
    base = row["ow"] if row["ow"] is not None else row["lo"]
    return SnapshotBounds(version=int(target), base=int(base), log_rows=int(row["n"]))


def least_version(load_log: DataFrame) -> int:
    row = load_log.agg(F.min("version")).first()
    if row is None or row[0] is None:
        raise UnknownVersionError("the load log is empty: the table has no committed version")
    return int(row[0])


def restrict_to_committed(rows: DataFrame, load_log: DataFrame, lo: int, hi: int,
                          version_col: str = "load_version",
                          known: tuple[int, ...] | None = None, log_rows: int | None = None) -> DataFrame:
    """Keep rows whose version is a committed version in ``[lo, hi]``.

    With the committed versions ``known`` (few), they become a literal IN
    list that Parquet uses to skip row groups; otherwise the rows are
    semi-joined with the log, broadcasting it only when its size is bounded.
    """
    in_range = rows.where(F.col(version_col).between(lo, hi))
    if known is None and log_rows is None:
        committed = load_log.where(F.col("version").between(lo, hi)).select("version")
        few = [r[0] for r in committed.limit(MAX_LITERAL_VERSIONS + 1).collect()]
        if len(few) <= MAX_LITERAL_VERSIONS:
            known = tuple(few)
    if known is not None and len(known) <= MAX_LITERAL_VERSIONS:
        return in_range.where(F.col(version_col).isin(list(known)))
    keys = load_log.where(F.col("version").between(lo, hi)).select(F.col("version").alias(version_col))
    if log_rows is not None and log_rows <= MAX_BROADCAST_VERSIONS:
        keys = F.broadcast(keys)
    return in_range.join(keys, version_col, "left_semi")


def read_snapshot(txn: DataFrame, load_log: DataFrame, version: int | None = None) -> DataFrame:
    """Stored rows visible at ``version`` (latest if None), with all columns."""
    b = resolve(load_log, version)
    return restrict_to_committed(txn, load_log, b.base, b.version, known=b.versions,
                                 log_rows=b.log_rows).select(*txn.columns)


def rows_per_version(txn: DataFrame) -> DataFrame:
    """Stored row count per ``load_version`` (partial + final hash aggregate)."""
    return txn.groupBy("load_version").agg(F.count(F.lit(1)).alias("num_rows"))


def load_history(txn: DataFrame, load_log: DataFrame) -> DataFrame:
    """Every committed write, newest first, with the rows it stored."""
    counts = rows_per_version(txn).withColumnRenamed("load_version", "version")
    return (load_log.join(counts, "version", "left")
            .select("version", "committed_at", "operation", "mode", "read_version",
                    "source_file", F.coalesce("num_rows", F.lit(0)).cast("long").alias("num_rows"))
            .orderBy(F.desc("version")))


def version_bases(load_log: DataFrame) -> DataFrame:
    """One row per committed version: ``version``, ``mode`` and its snapshot ``base_version``."""
    lo = least_version(load_log)
    marked = load_log.select("version", "mode", F.when(F.col("mode") == OVERWRITE, F.col("version"))
                             .alias("overwrite_at"))
    scanned = running_aggregates(marked, "version", maxes=["overwrite_at"])
    return scanned.select("version", "mode",
                          F.coalesce(F.col("overwrite_at_running"), F.lit(lo)).cast("long")
                          .alias("base_version"))


def load_fates(txn: DataFrame, load_log: DataFrame, retention_days: int) -> DataFrame:
    """What becomes of each stored load if only recent versions must stay readable.

    Versions committed in the last ``retention_days`` before the newest commit
    stay readable, and so does the one that was current when that time began.
    ``fate`` is ``kept`` for loads that one of them shows, and ``overwritten`` for other
    committed loads. Loads that never were committed are ``abandoned``, or
    ``pending`` if their write may still be running.
    """
    newest = load_log.agg(F.max("committed_at").alias("at")).first()["at"]
    cutoff = F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    current = load_log.where(F.col("committed_at") < cutoff).agg(F.max("version").alias("v")).first()["v"]
    current = F.lit(current).cast("long")
    readable = (load_log.where((F.col("committed_at") >= cutoff) | (F.col("version") == current))
                .select("version", F.lit(True).alias("readable")))
    bases = version_bases(load_log).join(readable, "version", "left")
    # A load is shown by every later version with the same base.
    last = bases.where("readable").groupBy("base_version").agg(F.max("version").alias("last_readable"))
    committed = bases.join(last, "base_version", "left").select(
        F.col("version").alias("load_version"),
        F.when(F.col("version") <= F.col("last_readable"), KEPT).otherwise(OVERWRITTEN).alias("committed_fate"))
    crashed = F.when(F.col("load_version") < current, ABANDONED).otherwise(PENDING)
    return (rows_per_version(txn).join(committed, "load_version", "left")
            .select("load_version", F.coalesce("committed_fate", crashed).alias("fate"), "num_rows"))


def version_row_counts(txn: DataFrame, load_log: DataFrame) -> DataFrame:
    """Rows visible at every committed version.

    visible(v) = P(v) - P(base(v)) + rows(base(v)), where P is the running
    row count over committed versions in version order.
    """
    counts = rows_per_version(txn).withColumnRenamed("load_version", "version")
    per = (version_bases(load_log).join(counts, "version", "left")
           .withColumn("num_rows", F.coalesce("num_rows", F.lit(0)).cast("long")))
    scanned = running_aggregates(per, "version", sums=["num_rows"])
    at_base = scanned.select(F.col("version").alias("base_version"),
                             (F.col("num_rows_running") - F.col("num_rows")).alias("before_base"))
    return (scanned.join(at_base, "base_version")
            .select("version", "base_version",
                    (F.col("num_rows_running") - F.col("before_base")).cast("long").alias("visible_rows")))


def history_report(history: DataFrame, load_log: DataFrame) -> DataFrame:
    """Rows visible at the current (greatest) and the oldest (least) version.

    Built on ``history`` (one row per committed version with ``num_rows``).
    """
    current = resolve(load_log)
    oldest = resolve(load_log, least_version(load_log))

    def visible(label: str, b: SnapshotBounds) -> DataFrame:
        return (history.where(F.col("version").between(b.base, b.version))
                .agg(F.coalesce(F.sum("num_rows"), F.lit(0)).cast("long").alias("visible_rows"))
                .select(F.lit(label).alias("label"), F.lit(b.version).cast("long").alias("version"),
                        "visible_rows"))

    return visible("current", current).unionByName(visible("oldest", oldest))


__all__ = ["SnapshotBounds", "UnknownVersionError", "ExpiredVersionError", "load_fates", "resolve", "read_snapshot", "load_history",
           "version_row_counts", "version_bases", "history_report", "restrict_to_committed",
           "rows_per_version", "least_version"]
