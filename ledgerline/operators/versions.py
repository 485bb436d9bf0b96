"""Analytics across versions of the transaction table.

``version_total_series`` gives the flagship's group count and grand total at
every committed version without recomputing a snapshot per version. Within a
segment (the versions sharing one base), the survivor of an id at version v is
the least copy among the segment's versions up to v, so it only changes when
a new copy beats it. Each change is an event: the old survivor's amount and
group membership leave, the new one's arrive. Events are summed per version
and scanned in version order; group membership is tracked per
(customer, day) key with a running count, so a key counts while it holds at
least one kept row. All steps are aggregates, per-key windows and a
distributed prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import exact, is_positive
from ledgerline.functions.prefix import running_aggregates
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.functions.timeutil import utc_date
from ledgerline.operators.cleaning import SURVIVOR_ORDER, survivor_key
from ledgerline.operators.snapshot import OVERWRITE, version_bases

KEY = ["customer_id", "transaction_date"]


def totals_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose daily total differs between two totals tables (NULL keys match NULL)."""
    a = old.select(F.col("customer_id").alias("a_c"), F.col("transaction_date").alias("a_d"),
                   F.col("daily_total").alias("old_total"), F.lit(True).alias("_a"))
    b = new.select(F.col("customer_id").alias("b_c"), F.col("transaction_date").alias("b_d"),
                   F.col("daily_total").alias("new_total"), F.lit(True).alias("_b"))
    both = a.join(b, [F.col("a_c").eqNullSafe(F.col("b_c")), F.col("a_d").eqNullSafe(F.col("b_d"))],
                  "full_outer")
    change = (F.when(F.col("_a").isNull(), F.lit("added")).when(F.col("_b").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (both.where(~F.col("old_total").eqNullSafe(F.col("new_total")))
            .select(F.coalesce("a_c", "b_c").alias("customer_id"),
                    F.coalesce("a_d", "b_d").alias("transaction_date"),
                    "old_total", "new_total", change.alias("change")))


def _event(s: str, sign: int):
    """A ±1 event for survivor struct column ``s`` when its amount is valid."""
    amount = F.col(f"{s}.v_amount")
    return F.when(is_positive(amount), F.struct(
        F.col(f"{s}.v_customer_id").alias("customer_id"),
        utc_date(F.col(f"{s}.v_timestamp")).alias("transaction_date"),
        (exact(amount) if sign > 0 else -exact(amount)).alias("d_amount"),
        F.lit(sign).alias("d_count")))


def _changes_of_totals(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """By how much each version changes the count ``dc`` and the sum ``da`` of each day's kept rows.

    ``segments`` gives each committed ``load_version`` its segment ``seg``,
    before which nothing counts.
    """
    tagged = rows.join(broadcast_if_small(segments), "load_version")
    order = [c for c in SURVIVOR_ORDER if c in rows.columns]
    # The best copy of each id within each version (a partial group limit
    # before the shuffle keeps a hot id small).
    best_in_version = Window.partitionBy("seg", "transaction_id", "load_version") \
        .orderBy(*[F.asc_nulls_last(c) for c in order])
    per_version = (tagged.withColumn("_rn", F.row_number().over(best_in_version))
                   .where(F.col("_rn") == 1)
                   .select("seg", "transaction_id", "load_version",
                           F.struct(*survivor_key(order)).alias("s")))
    w = Window.partitionBy("seg", "transaction_id").orderBy("load_version")
    running = (per_version
               .withColumn("best", F.min("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("prev", F.lag("best").over(w)))
    changes = running.where(F.col("prev").isNull() | ~F.col("best").eqNullSafe(F.col("prev")))
    events = (changes.select("seg", "load_version",
                             F.explode(F.array(_event("prev", -1), _event("best", 1))).alias("e"))
              .where(F.col("e").isNotNull())
              .select("seg", "load_version", "e.*"))
    return (events.groupBy("seg", *KEY, "load_version")
            .agg(F.sum("d_count").alias("dc"), F.sum("d_amount").alias("da")))


def version_total_series(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Per committed version: number of daily totals and their grand total."""
    bases = version_bases(log).select("version", "base_version")
    per_key = _changes_of_totals(rows, bases.select(F.col("version").alias("load_version"),
                                                    F.col("base_version").alias("seg")))
    wk = Window.partitionBy("seg", *KEY).orderBy("load_version") \
        .rowsBetween(Window.unboundedPreceding, 0)
    present = F.sum("dc").over(wk)
    deltas = (per_key.withColumn("c", present)
              .select(F.col("load_version").alias("version"), "da",
                      ((F.col("c") > 0).cast("int") - ((F.col("c") - F.col("dc")) > 0).cast("int")).alias("dg"))
              .groupBy("version").agg(F.sum("da").alias("d_total"), F.sum("dg").cast("long").alias("d_groups")))

    per = (bases.join(deltas, "version", "left")
           .select("version", "base_version",
                   F.coalesce("d_total", F.lit(0).cast("decimal(28,2)")).alias("d_total"),
                   F.coalesce("d_groups", F.lit(0).cast("long")).alias("d_groups")))
    scanned = running_aggregates(per, "version", sums=["d_total", "d_groups"])
    before = scanned.select(F.col("version").alias("base_version"),
                            (F.col("d_total_running") - F.col("d_total")).alias("t0"),
                            (F.col("d_groups_running") - F.col("d_groups")).alias("g0"))
    out = scanned.join(before, "base_version")
    groups = (F.col("d_groups_running") - F.col("g0")).cast("long")
    total = (F.col("d_total_running") - F.col("t0")).cast("double")
    return out.select("version", groups.alias("groups"),
                      F.when(groups > 0, total).alias("grand_total"))


def totals_revisions(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Every daily total ever reported, with the versions between which it held.

    A row holds from ``from_version`` until just before ``until_version``
    (NULL: it still holds). A key starts each segment with nothing, so one
    that an Overwrite repeats unchanged goes on, and one that it leaves out ends there.
    """
    marked = log.select("version", F.col("mode").eqNullSafe(OVERWRITE).cast("long").alias("overwrites"))
    numbered = (running_aggregates(marked, "version", sums=["overwrites"])
                .select(F.col("version").alias("load_version"), F.col("overwrites_running").alias("seg"))
                .checkpoint(eager=True))
    ends = numbered.groupBy((F.col("seg") - 1).alias("seg")).agg(F.min("load_version").alias("end"))

    own = Window.partitionBy("seg", *KEY).orderBy("load_version")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    held = (_changes_of_totals(rows, numbered)
            .select("seg", *KEY, "load_version",
                    F.when(F.sum("dc").over(so_far) > 0, F.sum("da").over(so_far).cast("double")).alias("daily_total"),
                    F.lead("load_version").over(own).isNull().alias("last"))
            .join(broadcast_if_small(ends), "seg", "left"))
    state = F.struct(F.col("load_version").alias("from_version"), "daily_total")
    ended = F.when(F.col("last") & F.col("end").isNotNull(),
                   F.struct(F.col("end").alias("from_version"), F.lit(None).cast("double").alias("daily_total")))
    # Where a key ends and starts anew at the same version, the new total counts.
    states = (held.select(*KEY, F.explode(F.array(state, ended)).alias("s")).where("s IS NOT NULL")
              .groupBy(*KEY, "s.from_version").agg(F.max("s.daily_total").alias("daily_total")))
    by_key = Window.partitionBy(*KEY).orderBy("from_version")
    return (states.withColumn("before", F.lag("daily_total").over(by_key))
            .where(~F.col("daily_total").eqNullSafe(F.col("before")))
            .withColumn("until_version", F.lead("from_version").over(by_key))
            .where(F.col("daily_total").isNotNull())
            .select(*KEY, "from_version", "until_version", "daily_total"))
