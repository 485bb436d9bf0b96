"""Small summaries of stored loads, written once, that add up to estimates for any version.

A load's summary has two sketches for distinct ids and customers and one for the
order of its amounts. A snapshot is a run of loads, so merging their summaries
describes it without reading a single stored transaction again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.functions.money import usable
from ledgerline.functions.prefix import running_aggregates
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.operators.snapshot import version_bases
from ledgerline.plans import fsutil
from ledgerline.session import shared_root

SUMMARY = "load_version bigint, ids binary, customers binary, amounts binary"
# 2^14 registers: a standard error of 0.8 %.
DISTINCT_LG_SIZE = 14
# A rank error of about 0.4 %.
AMOUNTS_SIZE = 800
# Versions merged one after another in a task.
BLOCK_VERSIONS = 1_000


def _merged(window: WindowSpec | None = None, suffix: str = "") -> list[Column]:
    """The three sketches merged over a group or a window; NULL if there is none to merge."""
    merges = {"ids": F.hll_union_agg, "customers": F.hll_union_agg, "amounts": F.kll_merge_agg_double}

    def over(c: Column) -> Column:
        return c.over(window) if window is not None else c

    return [F.when(over(F.count(name)) > 0, over(merge(name))).alias(name + suffix) for name, merge in merges.items()]


class LoadSummaries:
    """The summaries stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        if not fsutil.has_data_files(self.spark, self.path):
            return self.spark.createDataFrame([], SUMMARY)
        return self.spark.read.schema(SUMMARY).parquet(self.path)

    def add_missing(self, stored_rows: DataFrame, load_log: DataFrame) -> "LoadSummaries":
        """Summarise the committed loads that have no summary yet; only their rows are read."""
        shared_root(self.spark)
        new = (load_log.select(F.col("version").alias("load_version"))
               .join(self.read().select("load_version"), "load_version", "left_anti").checkpoint(eager=True))
        first, last = new.agg(F.min("load_version"), F.max("load_version")).first()
        if first is None:
            return self
        # The range reaches the scan, the exact versions follow.
        rows = (stored_rows.where(F.col("load_version").between(first, last))
                .join(broadcast_if_small(new), "load_version", "left_semi"))
        summary = rows.groupBy("load_version").agg(
            F.hll_sketch_agg("transaction_id", F.lit(DISTINCT_LG_SIZE)).alias("ids"),
            F.hll_sketch_agg("customer_id", F.lit(DISTINCT_LG_SIZE)).alias("customers"),
            F.kll_sketch_agg_double(usable("amount"), F.lit(AMOUNTS_SIZE)).alias("amounts"))
        # A load without rows gets a summary too, so that it is not looked for again.
        new.join(summary, "load_version", "left").write.mode("append").parquet(self.path)
        return self

    def estimates_by_version(self, load_log: DataFrame) -> DataFrame:
        """Per committed version, the estimated ids, customers and median amount of its snapshot."""
        versions = version_bases(load_log).withColumn("one", F.lit(1).cast("bigint"))
        numbered = running_aggregates(versions, "version", sums=["one"]).withColumn(
            "block", F.floor(F.col("one_running") / BLOCK_VERSIONS))
        loads = numbered.join(self.read().withColumnRenamed("load_version", "version"), "version", "left")
        # Merged within blocks, then over whole blocks, so that no task merges all loads.
        in_block = Window.partitionBy("base_version", "block").orderBy("version")
        before = Window.partitionBy("base_version").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = (loads.groupBy("base_version", "block").agg(*_merged())
                  .select("base_version", "block", *_merged(before, "_before")))
        merged = loads.select("version", "base_version", "block", *_merged(in_block))
        both = merged.join(broadcast_if_small(blocks), ["base_version", "block"])

        def whole(name: str, union) -> Column:
            earlier = F.col(f"{name}_before")
            return F.when(earlier.isNull(), F.col(name)).when(F.col(name).isNull(), earlier).otherwise(union(name, earlier))

        sketches = both.select("version", whole("ids", F.hll_union).alias("ids"), whole("customers", F.hll_union).alias("customers"),
                               whole("amounts", F.kll_sketch_merge_double).alias("amounts"))
        median = F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
        return sketches.select("version", *[
            F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("double").alias(f"approx_{name}") for name in ("ids", "customers")],
            median.alias("median_amount"))

