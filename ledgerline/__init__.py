"""ledgerline: batch and streaming transaction analytics on Apache Spark.

The library ingests CSV transaction batches into a versioned Parquet table,
reads any committed version back (time travel), removes duplicate and invalid
transactions, computes daily spend per customer and keeps those totals in a
keyed serving table that is updated by upsert.

Every step is an ordinary DataFrame transformation or writer, so Catalyst
plans it and the work is spread over the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
