"""What became of each landing line: rejected, repeated, not positive or counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, is_positive
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.operators.cleaning import dedup
from ledgerline.schemas import TXN_FIELDS
from ledgerline.session import shared_root
from ledgerline.sources.landing import good_rows

REJECTED, REPEATED, NOT_POSITIVE, COUNTED = "rejected", "repeated", "not_positive", "counted"


def surviving_lines(good: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The landing lines whose row survives for its id once ``good`` is appended to ``snapshot``.

    Files are appended in order of ``batch_id``, after everything stored. Only
    stored rows whose id also occurs in ``good`` take part in the dedup.
    """
    ids = broadcast_if_small(good.select("transaction_id").distinct())
    rivals = snapshot.join(ids, snapshot["transaction_id"].eqNullSafe(ids["transaction_id"]), "left_semi")
    stored = rivals.select(F.lit(0).alias("newer"), F.col("load_version").alias("place"), *TXN_FIELDS)
    landed = good.select(F.lit(1).alias("newer"), F.col("batch_id").alias("place"), *TXN_FIELDS, "batch_id", "line_no")
    order = ["timestamp", "newer", "place", "amount", "customer_id", "merchant"]
    return (dedup(landed.unionByName(stored, allowMissingColumns=True), order=order)
            .where(F.col("newer") == 1).select("batch_id", "line_no", "amount"))


def batch_outcome(lines: DataFrame, judged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per landing file, how its data lines fared in a run that loads all files into ``snapshot``.

    ``judged`` has the verdicts of ``lines``. Each judged line counts once: as
    rejected, repeated (another row survives for its id), not positive, or counted.
    """
    shared_root(lines.sparkSession)
    judged = judged.select("batch_id", "line_no", "verdict", *TXN_FIELDS).checkpoint(eager=True)
    good = good_rows(judged)
    fates = surviving_lines(good, snapshot).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("surviving"), F.count(F.when(is_positive("amount"), 1)).alias(COUNTED),
        exact_sum(F.when(is_positive("amount"), F.col("amount"))).alias("counted_total"))
    ok = F.col("verdict") == "ok"
    verdicts = judged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("data_lines"), F.count(F.when(ok, 1)).alias("good"))

    def number(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return (lines.select("batch_id").distinct().join(verdicts, "batch_id", "left").join(fates, "batch_id", "left")
            .select("batch_id", number("data_lines").alias("data_lines"),
                    (number("data_lines") - number("good")).alias(REJECTED),
                    (number("good") - number("surviving")).alias(REPEATED),
                    (number("surviving") - number(COUNTED)).alias(NOT_POSITIVE),
                    number(COUNTED).alias(COUNTED), F.coalesce("counted_total", F.lit(0.0)).alias("counted_total")))
