"""Streaming sources over Parquet datasets (a folder, or one file inside a folder)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import fsutil


def parquet_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream.

    ``path`` may name a single file; the stream then watches its folder for
    that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p = fsutil._fs_and_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    if not fs.exists(p):
        fs.mkdirs(p)
    return reader.parquet(path)
