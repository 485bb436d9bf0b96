"""Jobs: each takes ``(spark, folder)`` for a data folder of the stored tables
and returns the job's result as a DataFrame. Reference SQL (DuckDB dialect,
over views named after the tables) sits beside the jobs it describes.
"""
