"""Approximate aggregates and sampling over kept rows and loads.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch; both are mergeable partial aggregates, so each group is
summarised map-side and only small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.session import shared_root

# Relative standard deviation of the distinct-count sketches: five standard
# deviations inside the tolerated error (10% per day, 5% per load).
CUSTOMERS_RSD = 0.02
IDS_RSD = 0.01
# Quantile sketch accuracy: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_day(kept: DataFrame) -> DataFrame:
    return (kept.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date")
            .agg(F.approx_count_distinct("customer_id", CUSTOMERS_RSD).cast("double")
                 .alias("approx_customers")))


def approx_amount_quantiles(kept: DataFrame) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (kept.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date")
            .agg(q.alias("q"))
            .select("transaction_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_customers(kept: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all kept rows, with their row counts.

    Counts per customer are a partial + final aggregate (exact, so the
    estimate has no error), computed once; the total is their sum.
    """
    shared_root(kept.sparkSession)
    per = kept.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = per.agg(F.sum("n")).first()[0] or 0
    return (per.where(F.col("customer_id").isNotNull() & (F.col("n") >= F.lit(share * total)))
            .select("customer_id", F.col("n").cast("double").alias("approx_rows")))


def sample_rows(df: DataFrame, place: list[str], fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sample).

    The draw hashes the columns ``place``, which tell where a row is stored,
    so it does not depend on how the rows are partitioned.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 40)) / (1 << 40)
    return df.where(draw < fraction)


def approx_distinct_ids_per_load(rows: DataFrame, log: DataFrame) -> DataFrame:
    committed = broadcast_if_small(log.select(F.col("version").alias("load_version")))
    return (rows.join(committed, "load_version", "left_semi")
            .groupBy("load_version")
            .agg(F.count(F.lit(1)).alias("num_rows"),
                 F.approx_count_distinct("transaction_id", IDS_RSD).cast("double").alias("approx_ids"))
            .withColumnRenamed("load_version", "version"))
