"""Data-quality reports over the stored loads and the snapshot.

Distinct counts per load are taken in two levels (first per load and row,
then per load) so that one very large load is still spread over many tasks.
Load-content comparisons use a multiset fingerprint to find the candidate
earlier load (a window over loads with the same fingerprint, no pairing of
all loads) and then confirm the candidate exactly, tuple by tuple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.customers import normal_id
from ledgerline.functions.fingerprint import FINGERPRINT, multiset_fingerprint
from ledgerline.functions.money import exact_sum, is_positive
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.functions.timeutil import utc_date
from ledgerline.operators.cleaning import SURVIVOR_ORDER, survivor_key
from ledgerline.schemas import TXN_FIELDS
from ledgerline.session import shared_root

CONTENT = TXN_FIELDS  # a load's content: its rows as these tuples
LATE_SECONDS = 5 * 86400


def customer_id_variants(snapshot: DataFrame) -> DataFrame:
    """Raw customer ids that share a normal form (trimmed, upper-cased) with another."""
    per_id = (snapshot.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("rows")).withColumn("normal_id", normal_id("customer_id")))
    w = Window.partitionBy("normal_id")
    return (per_id.withColumn("_ids", F.count(F.lit(1)).over(w)).where(F.col("_ids") >= 2)
            .select("customer_id", "normal_id", "rows"))


def duplicate_transaction_report(snapshot: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct contents and distinct loads."""
    content = F.struct(*TXN_FIELDS[1:])
    # Two distinct counts triple the rows they read, so they only see repeated ids.
    repeated = (snapshot.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
                .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))
    return (snapshot.join(broadcast_if_small(repeated), "transaction_id").groupBy("transaction_id", "copies")
            .agg(F.countDistinct(content).alias("variants"), F.countDistinct("load_version").alias("loads")))


def ids_lost_to_dedup(snapshot: DataFrame) -> DataFrame:
    """Ids whose surviving copy is invalid while another copy has a positive amount."""
    key = F.struct(*survivor_key([c for c in SURVIVOR_ORDER if c in snapshot.columns]))
    agg = (snapshot.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
           .agg(F.min(key).alias("_s"),
                F.count(F.when(is_positive("amount"), 1)).alias("valid_copies")))
    kept = F.col("_s.v_amount")
    return (agg.where(~F.coalesce(is_positive(kept), F.lit(False)) & (F.col("valid_copies") > 0))
            .select("transaction_id", kept.alias("kept_amount"), "valid_copies"))


def load_fingerprints(rows: DataFrame) -> DataFrame:
    """One row per load_version: its multiset fingerprint."""
    return rows.groupBy("load_version").agg(*multiset_fingerprint(CONTENT))


def _confirm_same(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the (a, b) version pairs whose loads hold exactly the same row multiset."""
    # A few pairs that took a scan of all rows to find: compute them once.
    shared_root(rows.sparkSession)
    pairs = pairs.select("a", "b").checkpoint(eager=True)
    p = broadcast_if_small(pairs)
    candidates = p.select(F.col("a").alias("load_version")).union(p.select(F.col("b").alias("load_version")))
    counts = (rows.join(candidates.distinct(), "load_version", "left_semi")
              .groupBy("load_version", *CONTENT).agg(F.count(F.lit(1)).alias("n")))
    left = counts.join(p.withColumnRenamed("a", "load_version"), "load_version").select(
        F.col("load_version").alias("la"), F.col("b").alias("lb"),
        *[F.col(c).alias(f"l_{c}") for c in CONTENT], F.col("n").alias("na"))
    right = counts.join(p.withColumnRenamed("b", "load_version"), "load_version").select(
        F.col("a").alias("ra"), F.col("load_version").alias("rb"),
        *[F.col(c).alias(f"r_{c}") for c in CONTENT], F.col("n").alias("nb"))
    cond = [F.col("la") == F.col("ra"), F.col("lb") == F.col("rb")] + \
        [F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")) for c in CONTENT]
    both = left.join(right, cond, "full_outer").select(
        F.coalesce("la", "ra").alias("a"), F.coalesce("lb", "rb").alias("b"),
        F.coalesce("na", F.lit(0)).alias("na"), F.coalesce("nb", F.lit(0)).alias("nb"))
    differing = both.where(F.col("na") != F.col("nb")).select("a", "b").distinct()
    return pairs.join(differing, ["a", "b"], "left_anti")


def replayed_loads(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Committed loads whose rows equal those of an earlier committed load."""
    committed = log.select(F.col("version").alias("load_version"), "source_file")
    mine = rows.join(broadcast_if_small(committed.select("load_version")), "load_version", "left_semi")
    fps = load_fingerprints(mine)
    w = Window.partitionBy(*FINGERPRINT).orderBy("load_version")
    pairs = (fps.withColumn("a", F.lag("load_version").over(w)).where(F.col("a").isNotNull())
             .select(F.col("load_version").alias("b"), "a"))
    same = _confirm_same(mine, pairs)
    files = log.select("version", "source_file")
    return (same.join(files.withColumnRenamed("version", "b").withColumnRenamed("source_file", "fb"), "b")
            .join(files.withColumnRenamed("version", "a").withColumnRenamed("source_file", "fa"), "a")
            .select(F.col("b").alias("version"), F.col("a").alias("same_as"),
                    F.coalesce(F.col("fa") == F.col("fb"), F.lit(False)).alias("same_file")))


def orphan_load_versions(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Stored versions without an audit row, and the committed load that retried them."""
    fps = load_fingerprints(rows)
    committed = broadcast_if_small(log.select(F.col("version").alias("load_version"),
                                              F.lit(True).alias("committed")))
    marked = fps.join(committed, "load_version", "left")
    w = (Window.partitionBy(*FINGERPRINT).orderBy("load_version")
         .rowsBetween(1, Window.unboundedFollowing))
    nxt = F.min(F.when(F.col("committed"), F.col("load_version"))).over(w)
    orphans = marked.withColumn("cand", nxt).where(F.col("committed").isNull())
    pairs = orphans.where(F.col("cand").isNotNull()).select(F.col("load_version").alias("a"),
                                                            F.col("cand").alias("b"))
    confirmed = _confirm_same(rows, pairs)
    return (orphans.join(confirmed.select(F.col("a").alias("load_version"), F.col("b").alias("retried_as")),
                         "load_version", "left")
            .select("load_version", F.col("fp_rows").cast("long").alias("num_rows"),
                    F.col("retried_as").cast("long")))


def late_transactions_by_load(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Per committed load: rows, rows older than five days, future rows, rows without a time."""
    commits = broadcast_if_small(log.select(F.col("version").alias("load_version"), "committed_at"))
    ts, at = F.col("timestamp"), F.col("committed_at")
    per = (rows.join(commits, "load_version")
           .groupBy("load_version")
           .agg(F.count(F.lit(1)).alias("num_rows"),
                F.count(F.when(F.unix_micros(ts) < F.unix_micros(at) - LATE_SECONDS * 1_000_000, 1))
                .alias("late_rows"),
                F.count(F.when(ts > at, 1)).alias("future_rows"),
                F.count(F.when(ts.isNull(), 1)).alias("null_time_rows")))
    cols = ["num_rows", "late_rows", "future_rows", "null_time_rows"]
    return (log.select("version").join(per.withColumnRenamed("load_version", "version"), "version", "left")
            .select("version", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def data_quality_by_load(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Per committed load: copies, non-positive and missing values."""
    committed = broadcast_if_small(log.select(F.col("version").alias("load_version")))
    per_tuple = (rows.join(committed, "load_version", "left_semi")
                 .groupBy("load_version", *CONTENT).agg(F.count(F.lit(1)).alias("n")))
    n = F.col("n")
    amount = F.col("amount")
    per = per_tuple.groupBy("load_version").agg(
        F.sum(n).alias("num_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(amount < 0, n).otherwise(0)).alias("negative_amounts"),
        F.sum(F.when(amount == 0, n).otherwise(0)).alias("zero_amounts"),
        F.sum(F.when(amount.isNull() | F.isnan(amount), n).otherwise(0)).alias("null_amounts"),
        F.sum(F.when(F.col("transaction_id").isNull(), n).otherwise(0)).alias("null_ids"),
        F.sum(F.when(F.col("customer_id").isNull(), n).otherwise(0)).alias("null_customers"))
    per = per.withColumn("copy_rows", F.col("num_rows") - F.col("distinct_rows"))
    cols = ["num_rows", "copy_rows", "negative_amounts", "zero_amounts", "null_amounts",
            "null_ids", "null_customers"]
    return (log.select("version").join(per.withColumnRenamed("load_version", "version"), "version", "left")
            .select("version", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def late_rows_by_date(kept: DataFrame, log: DataFrame, days: int = 5) -> DataFrame:
    """Per UTC day: kept rows, and those committed more than ``days`` days later."""
    commits = broadcast_if_small(log.select(F.col("version").alias("load_version"),
                                            utc_date("committed_at").alias("commit_date")))
    late = F.datediff("commit_date", "transaction_date") > days
    return (kept.where(F.col("transaction_date").isNotNull()).join(commits, "load_version", "left")
            .groupBy("transaction_date")
            .agg(F.count(F.lit(1)).alias("kept_rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.coalesce(exact_sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_total")))
