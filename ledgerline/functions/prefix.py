"""Running (prefix) aggregates over a global order, without one big task.

A running sum over a whole table is usually written as a window with no
partition key, which moves every row into one task. Here it is done in two
levels instead: the rows are range-partitioned by the order column, each
partition is aggregated, the per-partition aggregates (one row per partition)
give each partition its starting offset, and a window inside each partition
finishes the scan. Small inputs (under ``small_rows`` rows, checked by a
count) take a single window, which is then bounded in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import shared_root

SMALL_ROWS = 200_000


def running_aggregates(df: DataFrame, order_col: str, sums: list[str] = (),
                       maxes: list[str] = (), suffix: str = "_running",
                       small_rows: int = SMALL_ROWS, partitions: int | None = None) -> DataFrame:
    """Add ``<c><suffix>``: the sum (for ``sums``) or max (for ``maxes``) of ``c``
    over all rows whose ``order_col`` is at or before the row's own.

    ``order_col`` must be unique. NULL values are skipped, as aggregates do.
    """
    spark = df.sparkSession
    shared_root(spark)  # makes sure a reliable checkpoint folder is set
    # The input is read by the size check and by the scan: compute it once.
    df = df.checkpoint(eager=True)
    if df.count() <= small_rows:
        w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = df
        for c in sums:
            out = out.withColumn(c + suffix, F.sum(c).over(w))
        for c in maxes:
            out = out.withColumn(c + suffix, F.max(c).over(w))
        return out
    return _two_level(spark, df, order_col, list(sums), list(maxes), suffix, partitions)


def _two_level(spark: SparkSession, df: DataFrame, order_col: str, sums: list[str],
               maxes: list[str], suffix: str, partitions: int | None) -> DataFrame:
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpoint so that both passes see the same range boundaries.
    ranged = (df.repartitionByRange(n, order_col)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    per_part = (ranged.groupBy("_part")
                .agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxes])
                .orderBy("_part").collect())  # one row per partition
    offset_rows, run_sum, run_max = [], {c: None for c in sums}, {c: None for c in maxes}
    for row in per_part:
        offset_rows.append((row["_part"], *[run_sum[c] for c in sums], *[run_max[c] for c in maxes]))
        for c in sums:
            if row[c] is not None:
                run_sum[c] = row[c] if run_sum[c] is None else run_sum[c] + row[c]
        for c in maxes:
            if row[c] is not None:
                run_max[c] = row[c] if run_max[c] is None else max(run_max[c], row[c])
    fields = [T.StructField("_part", T.IntegerType())]
    fields += [T.StructField("_off_" + c, df.schema[c].dataType if not isinstance(
        df.schema[c].dataType, T.IntegralType) else T.LongType()) for c in sums]
    fields += [T.StructField("_off_" + c, df.schema[c].dataType) for c in maxes]
    offsets = spark.createDataFrame(offset_rows, T.StructType(fields))
    w = (Window.partitionBy("_part").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.join(F.broadcast(offsets), "_part")  # one row per partition
    for c in sums:
        local = F.sum(c).over(w)
        out = out.withColumn(c + suffix, F.when(F.col("_off_" + c).isNull(), local)
                             .when(local.isNull(), F.col("_off_" + c))
                             .otherwise(F.col("_off_" + c) + local))
    for c in maxes:
        out = out.withColumn(c + suffix, F.greatest(F.col("_off_" + c), F.max(c).over(w)))
    return out.drop("_part", *["_off_" + c for c in sums + maxes])
