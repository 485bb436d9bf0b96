"""The keyed serving table of daily totals, updated by upsert.

Rows are keyed by ``(customer_id, transaction_date)`` and stored as Parquet
partitioned by ``transaction_date``. An upsert replaces the total of every key
it holds (never adds to it), adds its new keys and keeps every other row.
Only the dates the new rows touch are rewritten, through a dynamic partition
overwrite: each touched date folder is replaced whole by its merged rows, and
the other folders are not opened.

Before writing, the new rows are checked: a NULL key or a key given twice is
refused, and nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.plans import fsutil
from ledgerline.session import shared_root

KEY = schemas.SERVED_KEY
COLUMNS = [f.name for f in schemas.SERVED_TOTAL.fields]


class ServingKeyError(ValueError):
    """New serving rows with a NULL or repeated key."""


def check_keys(rows: DataFrame) -> None:
    """Refuse rows with a NULL key part or a key that occurs twice."""
    nulls = rows.where(F.col("customer_id").isNull() | F.col("transaction_date").isNull())
    if nulls.limit(1).count():
        raise ServingKeyError("serving rows with a NULL customer_id or transaction_date")
    repeated = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if repeated.limit(1).count():
        raise ServingKeyError("serving rows with a repeated (customer_id, transaction_date)")


def clustered(rows: DataFrame) -> DataFrame:
    """Range-partition by (date, customer) before a date-partitioned write.

    Each task then holds a contiguous run of dates, so a date folder gets few
    files, while a very large date is still split over several tasks. There are
    as many ranges as the session has shuffle partitions, which are sized to the data.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(ranges, "transaction_date", "customer_id")


def shape(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in schemas.SERVED_TOTAL.fields])


class ServingTable:
    """The serving table at ``path`` (a date-partitioned folder, or any Parquet
    dataset with the three columns when only read)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return fsutil.exists(self.spark, self.path)

    def create(self) -> "ServingTable":
        """Create an empty table if none exists; an existing one is kept as it is."""
        if not self.exists():
            empty = self.spark.createDataFrame([], schemas.SERVED_TOTAL)
            # One empty file, so that any reader finds the columns and their types.
            empty.coalesce(1).write.mode("ignore").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """The rows, with the fixed schema and column order (also when empty)."""
        if not fsutil.has_data_files(self.spark, self.path):
            return self.spark.createDataFrame([], schemas.SERVED_TOTAL)
        return self.spark.read.schema(schemas.SERVED_TOTAL).parquet(self.path).select(*COLUMNS)

    def replace_with(self, rows: DataFrame) -> "ServingTable":
        """Write ``rows`` as the table's whole contents (used to start a copy)."""
        clustered(shape(rows)).write.mode("overwrite").partitionBy("transaction_date").parquet(self.path)
        return self

    def upsert(self, rows: DataFrame, delete_keys: DataFrame | None = None, computed: bool = False) -> "ServingTable":
        """Upsert ``rows`` by key, rewriting only the dates on which a total changes.

        ``delete_keys`` (optional) are keys to remove in the same call; a date
        left without rows becomes an empty folder. ``computed`` says that
        ``rows`` are stored already, so that reading them again costs little.
        """
        # The new rows feed the checks and the comparison: compute them once.
        new = _stored_once(self.spark, rows, computed)
        check_keys(new)
        self.create()
        held = self.read().select(*[F.col(c).alias(f"held_{c}") for c in COLUMNS])
        same = [new[c].eqNullSafe(held[f"held_{c}"]) if c not in KEY else new[c] == held[f"held_{c}"] for c in COLUMNS]
        changed = new.join(held, same, "left_anti").checkpoint(eager=True)
        keys = changed.select(*KEY)
        if delete_keys is not None:
            keys = keys.unionByName(delete_keys.select(*KEY)).checkpoint(eager=True)
        if keys.isEmpty():
            return self
        touched = broadcast_if_small(keys.select("transaction_date").distinct())
        old = self.read().join(touched, "transaction_date", "left_semi")
        merged = old.join(keys, KEY, "left_anti").unionByName(changed)
        emptied = []
        if delete_keys is not None:  # at most one row per calendar day
            emptied = touched.join(merged.select("transaction_date").distinct(), "transaction_date", "left_anti").collect()
        (clustered(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("transaction_date").parquet(self.path))
        # The write above replaces only dates that still have rows.
        no_rows = self.spark.createDataFrame([], schemas.SERVED_TOTAL).drop("transaction_date").coalesce(1)
        for row in emptied:
            no_rows.write.mode("overwrite").parquet(f"{self.path}/transaction_date={row[0].isoformat()}")
        return self


def _stored_once(spark: SparkSession, rows: DataFrame, computed: bool) -> DataFrame:
    shared_root(spark)  # a reliable checkpoint folder must be set
    return shape(rows) if computed else shape(rows).checkpoint(eager=True)


def serve(spark: SparkSession, source: DataFrame, rows: DataFrame, path: str, computed: bool = False,
          delete_keys: DataFrame | None = None) -> ServingTable:
    """Upsert ``rows`` into the table at ``path``; a table without data starts as a copy of ``source``."""
    if fsutil.has_data_files(spark, path):
        return ServingTable(spark, path).upsert(rows, delete_keys, computed)
    return upserted_copy(spark, source, rows, path, computed, delete_keys)


def upserted_copy(spark: SparkSession, source: DataFrame, rows: DataFrame, path: str,
                  computed: bool = False, delete_keys: DataFrame | None = None) -> ServingTable:
    """A writable serving table at ``path`` holding ``source`` without ``delete_keys``, upserted with ``rows``.

    Same result as copying ``source`` and then upserting, with one write
    instead of two; the new rows are checked the same way first.
    """
    new = _stored_once(spark, rows, computed)
    check_keys(new)
    replaced = new.select(*KEY)
    if delete_keys is not None:
        replaced = replaced.unionByName(delete_keys.select(*KEY))
    merged = shape(source).join(replaced, KEY, "left_anti").unionByName(new)
    return ServingTable(spark, path).replace_with(merged)
