"""How customers buy: sessions, unusual days, and merchants used by the same customers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import EXACT, exact_total
from ledgerline.session import shared_root


def purchase_sessions(kept: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Each customer's purchases in sessions, parted by more than ``pause`` without one.

    Rows without a customer or time are left out. Sessions are first found
    within a customer's UTC days, so that a busy customer is spread over many tasks,
    and then joined across midnight. ``pause`` must be shorter than a day.
    """
    daily = (kept.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("customer_id", "transaction_date", F.session_window("timestamp", pause))
             .agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end"),
                  F.count(F.lit(1)).alias("n"), exact_total("amount").alias("total")))
    in_time = Window.partitionBy("customer_id").orderBy("start")
    begins = F.coalesce(F.col("start") > F.lag("end").over(in_time) + F.expr(f"INTERVAL {pause}"), F.lit(True))
    numbered = daily.withColumn("begins", begins).withColumn("session", F.sum(F.col("begins").cast("int")).over(in_time))
    return (numbered.groupBy("customer_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("n").alias("txn_count"), F.sum("total").cast("double").alias("total")).drop("session"))


def unusual_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """Days whose exact total lies more than ``k`` median deviations from the customer's median.

    ``daily`` has ``customer_id``, ``transaction_date`` and ``total``, a decimal; rows
    without a customer or date are left out. A customer has one total per day, so
    the lists that the medians are taken from stay short. Medians are kept
    as sums of the middle two values, so no comparison is rounded.
    """
    def middle_two(values: Column) -> Column:
        ranked, n = F.array_sort(values), F.size(values)
        return F.get(ranked, F.floor((n - 1) / 2).cast("int")) + F.get(ranked, F.floor(n / 2).cast("int"))

    known = daily.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    per_customer = (known.groupBy("customer_id")
                    .agg(F.collect_list(F.struct("transaction_date", F.col("total").cast(EXACT).alias("total"))).alias("days"))
                    .withColumn("median2", middle_two(F.col("days.total"))))
    # Twice the distance of a day from the median.
    distance2 = F.transform("days.total", lambda t: F.abs(t + t - F.col("median2")))
    spread = per_customer.withColumn("distances2", distance2).withColumn("deviation4", middle_two(F.col("distances2")))
    return (spread.select("*", F.explode(F.arrays_zip("days", "distances2")).alias("day"))
            .where(F.col("day.distances2") + F.col("day.distances2") > F.lit(Decimal(k)) * F.col("deviation4"))
            .select("customer_id", "day.days.transaction_date", F.col("day.days.total").cast("double").alias("daily_total"),
                    (F.col("median2").cast("double") / 2).alias("median_total"),
                    (F.col("deviation4").cast("double") / 4).alias("median_deviation")))


def merchants_used_together(kept: DataFrame, one_in: int = 20) -> DataFrame:
    """Sets of two or more merchants that at least one in ``one_in`` customers all use.

    ``lift`` compares their number with what the merchants' popularity alone
    would give. Found by frequent-pattern growth, which is spread over merchants.
    """
    shared_root(kept.sparkSession)
    baskets = (kept.where(F.col("customer_id").isNotNull() & F.col("merchant").isNotNull())
               .groupBy("customer_id").agg(F.collect_set("merchant").alias("items")).select("items").checkpoint(eager=True))
    n = baskets.count()
    if not n:
        return kept.sparkSession.createDataFrame([], "merchants array<string>, customers bigint, lift double")
    # A little below the share, against rounding; the exact test follows.
    model = FPGrowth(minSupport=max(0.0, (1 - 1e-9) / one_in)).fit(baskets)
    frequent = model.freqItemsets.where(F.col("freq") * one_in >= n).checkpoint(eager=True)
    # At most ``one_in`` times as many as a customer uses on average.
    single = dict(frequent.where(F.size("items") == 1).select(F.col("items")[0], "freq").collect())
    sets = frequent.where(F.size("items") > 1).select(F.array_sort("items").alias("merchants"), F.col("freq").alias("customers"))
    if not single:
        return sets.withColumn("lift", F.lit(None).cast("double"))
    share = F.create_map(*[F.lit(x) for name, freq in single.items() for x in (name, freq / n)])
    chance = F.aggregate("merchants", F.lit(1.0), lambda product, m: product * share[m])
    return sets.withColumn("lift", F.col("customers") / n / chance)
