"""Cleaning steps of the daily totals: dedup, validity filter, UTC date.

Order matters: dedup runs first, over the whole snapshot, and the filter runs
on the survivors. An id whose surviving copy is invalid is gone even when
another copy would pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import is_positive
from ledgerline.functions.timeutil import utc_date

# Tie-break of the survivor of an id: earliest first, NULLs last in each.
SURVIVOR_ORDER = ["timestamp", "load_version", "amount", "customer_id", "merchant"]


def survivor_key(order: list[str]):
    """A struct that sorts rows by ``order`` ascending with NULLs last in each field."""
    fields = []
    for c in order:
        fields += [F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")]
    return fields


def dedup(df: DataFrame, key: str = "transaction_id", order: list[str] | None = None) -> DataFrame:
    """Keep one row per ``key`` (NULL keys form one group).

    The survivor is the least row by ``order`` (default: :data:`SURVIVOR_ORDER`
    restricted to the columns present), ascending with NULLs last in each;
    rows equal in every column are interchangeable. Planned as ``row_number()
    = 1`` over the key, which Spark runs with a partial group limit before the
    shuffle, so a hot key (or the NULL key) is cut to one row per map task.
    """
    cols = df.columns
    order = [c for c in (order or SURVIVOR_ORDER) if c in cols and c != key]
    w = Window.partitionBy(key).orderBy(*[F.asc_nulls_last(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def keep_positive(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows whose amount is above zero; zero, negative, NULL and NaN are dropped."""
    return df.where(is_positive(amount))


def with_transaction_date(df: DataFrame, ts: str = "timestamp",
                          name: str = "transaction_date") -> DataFrame:
    """Add the UTC calendar date of ``ts`` (NULL for a NULL time)."""
    return df.withColumn(name, utc_date(ts))


def kept_rows(snapshot: DataFrame) -> DataFrame:
    """Survivors of the dedup with a valid amount, with their UTC date."""
    return with_transaction_date(keep_positive(dedup(snapshot)))
