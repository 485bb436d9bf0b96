"""Read a folder of CSV files as landing lines, one row per text line.

Spark may read one file in several tasks. Each row knows the block of the file
it was read from, and rows of a block come in file order, so a line's number is
its place in its block plus the lines of the blocks before it. No file has to
fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.session import shared_root

# Files that may arrive in the same millisecond and still get their own batch ids.
FILES_PER_MILLISECOND = 1 << 20


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files under ``path``, in the layout of the landing table.

    ``batch_id`` increases with a file's modification time, then its path.
    Lines end at line feeds; a carriage return stays part of its line. Empty
    files have no lines and so no batch.
    """
    shared_root(spark)
    # Stored once: the numbering needs the same blocks as the lines.
    rows = (spark.read.options(lineSep="\n", recursiveFileLookup="true").text(path)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("arrived_at"),
                    F.col("_metadata.file_block_start").alias("block"))
            .withColumn("place", F.monotonically_increasing_id()).checkpoint(eager=True))
    earlier_blocks = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("file_name", "arrived_at", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0))))
    same_time = Window.partitionBy("millis").orderBy("file_name")
    files = (blocks.select("file_name", F.unix_millis("arrived_at").alias("millis")).distinct()
             .select("file_name", (F.col("millis") * FILES_PER_MILLISECOND + F.row_number().over(same_time) - 1)
                     .alias("batch_id")))
    places = blocks.join(files, "file_name").select("file_name", "block", "batch_id", "first", "before")
    return (rows.join(broadcast_if_small(places), ["file_name", "block"])
            .withColumn("line_no", (F.col("place") - F.col("first") + F.col("before")).cast("int"))
            .select(*[f.name for f in schemas.LANDING_LINE.fields]))
