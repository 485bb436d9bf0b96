"""Daily totals kept up to date from committed loads, with all state in Spark's state store.

Three streams follow one another; each resumes from its own checkpoint:

1. The table's audit log tells which versions were committed. Their rows are
   copied to a feed.
2. The state of a transaction id is its least settled row and its least recent row; the
   lesser of them survives. Rows are recent in the epoch that brings them. They come again
   in the next one, as settled, so the settled row is always the survivor from before. Where
   a load changes the survivor, the old row's amount is taken back and the new one's is added.
3. These changes are summed per customer and day. Keys whose sum changed are
   upserted into the serving table.

An Overwrite starts a new generation: rows of a newer generation win over any
older row, and sums are kept per generation. So loads may arrive in any order, and a
micro-batch costs what its own rows cost. Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.money import exact, is_positive
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.functions.timeutil import utc_date
from ledgerline.operators import cleaning, snapshot, totals
from ledgerline.plans import fsutil
from ledgerline.plans.serving_table import ServingTable, upserted_copy
from ledgerline.plans.versioned_table import VersionedTable
from ledgerline.session import shared_root
from ledgerline.streaming.sources import parquet_stream

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGE = "generation bigint, customer_id string, timestamp timestamp, amount double, n int"


def _survivors(feed: DataFrame) -> DataFrame:
    """For each id of a micro-batch the least of its ``settled`` rows and the least of those that were new when they came.

    Rows are structs that sort as the batch dedup does: newest generation first, then :data:`cleaning.SURVIVOR_ORDER`.
    """
    row = F.struct((-F.col("generation")).alias("age"), *cleaning.survivor_key(cleaning.SURVIVOR_ORDER))
    return feed.groupBy("transaction_id").agg(F.min(F.when(F.col("settled"), row)).alias("settled"),
                                              F.min(F.when(~F.col("settled"), row)).alias("recent"))


def _changes(survivors: DataFrame, epoch: int) -> DataFrame:
    """What ``epoch`` changes: amounts of new survivors to add (``n`` is 1), of former ones to take back (-1)."""
    survivor = F.least("settled", "recent")
    former = F.col("settled") if epoch > 0 else F.lit(None).cast(survivors.schema["settled"].dataType)
    moved = survivors.select(former.alias("former"), survivor.alias("survivor")).where(~F.col("former").eqNullSafe(F.col("survivor")))
    signed = F.array(F.struct(F.col("former").alias("row"), F.lit(-1).alias("n")), F.struct(F.col("survivor").alias("row"), F.lit(1).alias("n")))
    # Sums of an older generation are not used any more.
    return (moved.select(F.col("survivor.age").alias("age"), F.inline(signed)).where(F.col("row.age") == F.col("age"))
            .select((-F.col("age")).alias("generation"), F.col("row.v_customer_id").alias("customer_id"),
                    F.col("row.v_timestamp").alias("timestamp"), F.col("row.v_amount").alias("amount"), "n")
            .where(is_positive("amount")))


class TotalsStream:
    """The streams of one table under ``root``; with ``serving``, its totals are served after each step.

    ``original`` holds the serving rows from before. A key whose totals vanish
    again gets its original row back, or is removed if it had none.
    """

    def __init__(self, table: VersionedTable, root: str, serving: ServingTable | None = None,
                 original: DataFrame | None = None):
        self.spark, self.table, self.root = table.spark, table, root
        self.serving, self.original = serving, original
        # Unknown after a start; the serving table is then written afresh once.
        self.served_generation: int | None = None

    def _run(self, stream: DataFrame, name: str, mode: str, handler) -> None:
        (stream.writeStream.option("checkpointLocation", f"{self.root}/{name}-progress").outputMode(mode)
         .foreachBatch(handler).trigger(availableNow=True).start().awaitTermination())

    def _take_in(self, new_log: DataFrame, epoch: int) -> None:
        """Feed the rows of newly committed versions to the survivors, one epoch at a time."""
        # A run that stopped here may have begun to read its feed, which must stay as it is.
        if not fsutil.exists(self.spark, f"{self.root}/feed/epoch={epoch}/_SUCCESS"):
            self._feed(new_log, epoch)
        feed = parquet_stream(self.spark, f"{self.root}/feed", "generation bigint, settled boolean, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in schemas.STORED_TRANSACTION.fields))
        self._run(_survivors(feed), "changes", "update", lambda survivors, batch: _changes(survivors, epoch).write.mode("overwrite")
                  .parquet(f"{self.root}/changes/batch={batch}"))

    def _feed(self, new_log: DataFrame, epoch: int) -> None:
        """Copy what can survive of the rows of newly committed versions, and the recent rows of the epoch before, now settled."""
        shared_root(self.spark)
        bases = snapshot.version_bases(self.table.log()).select(
            F.col("version").alias("load_version"), F.col("base_version").alias("generation"))
        committed = bases.join(new_log.select(F.col("version").alias("load_version")), "load_version", "left_semi").checkpoint(eager=True)
        newest = committed.agg(F.max("generation")).first()[0]
        versions = broadcast_if_small(committed.where(F.col("generation") == newest))
        # Nothing survived before epoch 0, so its rows are settled at once.
        rows = self.table.stored_rows().join(versions, "load_version").withColumn("settled", F.lit(epoch == 0))
        if epoch > 0:
            rows = cleaning.dedup(rows)
        if epoch > 1:
            before = self.spark.read.schema(rows.schema).parquet(f"{self.root}/feed/epoch={epoch - 1}")
            rows = rows.unionByName(before.where(~F.col("settled")).withColumn("settled", F.lit(True)))
        rows.write.mode("overwrite").parquet(f"{self.root}/feed/epoch={epoch}")

    def _serve(self, changed: DataFrame, epoch: int) -> None:
        changed = changed.checkpoint(eager=True)
        if changed.where(F.col("generation") > self.served_generation).limit(1).count():
            self.served_generation = None  # an Overwrite: every served key may change
        if self.served_generation is None:
            return
        current = changed.where(F.col("generation") == self.served_generation)
        fresh = totals.serving_rows(current.where(F.col("n") > 0))
        dropped = totals.serving_rows(current.where(F.col("n") == 0)).select(*schemas.SERVED_KEY)
        restored = self.original.join(dropped, schemas.SERVED_KEY, "left_semi")
        self.serving.upsert(fresh.unionByName(restored), delete_keys=dropped.join(restored, schemas.SERVED_KEY, "left_anti"))

    def advance(self, max_files: int | None = None) -> "TotalsStream":
        """Take in every version committed since the last call."""
        spark = self.spark
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        # Counting the keys would look up each one again before it is written.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
        logs = [parquet_stream(spark, path, schemas.LOAD_LOG, max_files) for path in self.table.log_paths()]
        log = logs[0]
        for other in logs[1:]:
            log = log.unionByName(other)
        self._run(log, "committed", "append", self._take_in)
        changes = parquet_stream(spark, f"{self.root}/changes", f"{CHANGE}, batch int")
        sums = _sums(changes)
        served = self.serving is not None and self.served_generation is not None
        self._run(sums, "sums", "update", self._serve if served else lambda changed, epoch: changed.write.format("noop").mode("append").save())
        if self.serving is not None and self.served_generation is None:
            upserted_copy(spark, self.original, totals.serving_rows(self.totals()), self.serving.path)
            self.served_generation = self.generation()
        return self

    def generation(self) -> int | None:
        """The version whose Overwrite the current sums start from."""
        return snapshot.resolve(self.table.log()).base

    def survivors(self) -> DataFrame:
        """One row per transaction id of the current snapshot, read from the state store."""
        if not fsutil.exists(self.spark, f"{self.root}/changes-progress/state/0"):
            return self.spark.createDataFrame([], schemas.STORED_TRANSACTION)
        state = (self.spark.read.format("statestore").load(f"{self.root}/changes-progress")
                 .select("key.*", F.inline(F.array("value"))).toDF("transaction_id", "settled", "recent")
                 .select("transaction_id", F.least("settled", "recent").alias("survivor")))
        return (state.where(F.col("survivor.age") == -self.generation())
                .select(*[c if c == "transaction_id" else F.col(f"survivor.v_{c}").alias(c) for c in schemas.STORED_FIELDS]))

    def totals(self) -> DataFrame:
        """The daily totals of the current snapshot, read from the state store."""
        if not fsutil.exists(self.spark, f"{self.root}/sums-progress/state/0"):
            return self.spark.createDataFrame([], schemas.DAILY_TOTAL)
        # The state of a sum of decimals is the sum and whether it is empty.
        state = (self.spark.read.format("statestore").load(f"{self.root}/sums-progress").select("key.*", F.inline(F.array("value")))
                 .toDF("generation", *schemas.SERVED_KEY, "daily_total", "is_empty", "n"))
        return (state.where((F.col("generation") == self.generation()) & (F.col("n") > 0))
                .select(*schemas.SERVED_KEY, F.col("daily_total").cast("double")))


def _sums(changes: DataFrame) -> DataFrame:
    """The exact sum, and the number, of the surviving amounts per generation, customer and day."""
    amount = exact("amount")
    return (changes.groupBy("generation", "customer_id", utc_date("timestamp").alias("transaction_date"))
            .agg(F.sum(F.when(F.col("n") > 0, amount).otherwise(-amount)).cast("double").alias("daily_total"),
                 F.sum("n").alias("n")))
