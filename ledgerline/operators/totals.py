"""Spend totals over transactions: per customer-day, merchant-day, day, customer.

All sums are exact decimal sums of whole-cent amounts returned as doubles.
Every aggregate is a partial + final hash aggregate, so a hot customer or day
is combined map-side before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import exact_sum, exact_total, to_float32
from ledgerline.functions.timeutil import utc_date
from ledgerline.operators.cleaning import kept_rows

KEY = ["customer_id", "transaction_date"]


def sum_by_customer_day(df: DataFrame) -> DataFrame:
    """Sum of all amounts per customer and UTC day, no dedup or filter."""
    return (df.withColumn("transaction_date", utc_date("timestamp"))
            .groupBy(*KEY).agg(exact_sum("amount").alias("daily_total")))


def daily_totals(kept: DataFrame) -> DataFrame:
    """Total of kept rows per (customer_id, transaction_date)."""
    return kept.groupBy(*KEY).agg(exact_sum("amount").alias("daily_total"))


def daily_customer_totals(snapshot: DataFrame) -> DataFrame:
    """The flagship: dedup the snapshot, keep positive amounts, sum per customer-day."""
    return daily_totals(kept_rows(snapshot))


def to_serving_row(totals: DataFrame) -> DataFrame:
    """The serving table's three columns, the total narrowed to a 32-bit float."""
    return totals.select("customer_id", "transaction_date",
                         to_float32("daily_total").alias("daily_total"))


def serving_rows(totals: DataFrame) -> DataFrame:
    """Serving rows without NULL keys (the keyed table refuses them)."""
    return to_serving_row(totals).where(F.col("customer_id").isNotNull()
                                        & F.col("transaction_date").isNotNull())


def customer_day_stats(kept: DataFrame) -> DataFrame:
    total = exact_total("amount")
    n = F.count(F.lit(1))
    return (kept.groupBy(*KEY)
            .agg(n.alias("txn_count"), F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount"), total.alias("_total"))
            .select(*KEY, "txn_count", "min_amount", "max_amount",
                    (F.col("_total").cast("double") / F.col("txn_count")).alias("avg_amount"),
                    F.col("_total").cast("double").alias("total")))


def customer_spend_summary(kept: DataFrame) -> DataFrame:
    return (kept.groupBy("customer_id")
            .agg(exact_sum("amount").alias("total_spend"),
                 F.count(F.lit(1)).alias("txn_count"),
                 F.countDistinct("transaction_date").alias("active_days"),
                 F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date")))


def merchant_daily_totals(kept: DataFrame) -> DataFrame:
    return (kept.groupBy("merchant", "transaction_date")
            .agg(exact_sum("amount").alias("total"), F.count(F.lit(1)).alias("txn_count"),
                 F.countDistinct("customer_id").alias("customers")))


def date_totals(kept: DataFrame) -> DataFrame:
    return (kept.groupBy("transaction_date")
            .agg(exact_sum("amount").alias("total"), F.count(F.lit(1)).alias("txn_count"),
                 F.countDistinct("customer_id").alias("customers")))


def top_customers(kept: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total spend, ranked 1..n.

    The sort is a distributed top-k (TakeOrderedAndProject); the rank window
    then runs over at most ``n`` rows.
    """
    per_customer = (kept.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(exact_sum("amount").alias("total_spend")))
    order = [F.desc("total_spend"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "total_spend")


def preview(df: DataFrame, keys: list[str] | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (ascending, NULLs first)."""
    keys = keys or KEY
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys]).limit(n)


def float_precision_loss(totals: DataFrame) -> DataFrame:
    """Totals whose 32-bit float no longer rounds to the same cents."""
    served = to_float32("daily_total")
    return (totals.withColumn("served_total", served)
            .where(F.round(F.col("served_total").cast("double"), 2) != F.round("daily_total", 2))
            .select(*KEY, F.col("daily_total").alias("exact_total"), "served_total"))


def rolling_spend(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per customer and day: the day's total and the total of the trailing ``days``
    days (the day and the ``days - 1`` before it), NULL keys left out.

    The window runs over daily totals, so each customer's window holds at
    most one row per day, however many transactions the customer has.
    """
    known = daily.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    w = (Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date"))
         .rangeBetween(-(days - 1), 0))
    rolling = exact_total("daily_total").over(w).cast("double")
    return known.select(*KEY, "daily_total", rolling.alias(f"rolling_{days}d_total"))


def weekly_retention(daily: DataFrame) -> DataFrame:
    """Customers by the week of their first total, and how many have one in each later week.

    Weeks start on Monday. NULL customers and dates are left out.
    """
    weeks = (daily.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
             .select("customer_id", F.trunc("transaction_date", "week").alias("week")).distinct())
    # A customer has at most one row per week, so this window stays small for all customers.
    first = F.min("week").over(Window.partitionBy("customer_id"))
    active = (weeks.withColumn("cohort_week", first)
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # In its first week the whole cohort is active.
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_after", size.alias("cohort_size"), "active_customers")
