"""Money arithmetic.

Amounts are stored as doubles, mostly whole cents. Sums are taken as exact
decimals with ten places, so a total does not depend on row order or on how
the rows are partitioned, and only then returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(28, 10)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c) -> Column:
    """The amount, or NULL when it is NULL or NaN."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_positive(c) -> Column:
    """True for amounts above zero; NULL and NaN are not positive."""
    c = col_of(c)
    return (c > 0) & ~F.isnan(c)


def exact(c) -> Column:
    """The amount as an exact decimal; one of 1e18 or more stops the job with an error that names it."""
    c = usable(c)
    value = c.try_cast(EXACT)
    too_large = F.raise_error(F.concat(F.lit("amount out of range: "), c.cast("string")))
    return F.when(c.isNull() | value.isNotNull(), value).otherwise(too_large.cast(EXACT))


def exact_sum(c) -> Column:
    """Exact decimal sum of the non-NULL, non-NaN amounts, as a double.

    Amounts that the decimal can't hold, below 1e-10 or from 1e18 on, are
    summed as doubles and added, so one odd line neither gets lost nor stops a job.
    """
    c = usable(c)
    size = F.abs(c)
    fits = (size < 1e18) & ((size >= 1e-10) | (size == 0))
    main, rest = F.sum(F.when(fits, c.try_cast(EXACT))).cast("double"), F.sum(F.when(~fits, c))
    return F.coalesce(main + rest, main, rest)


def exact_total(c) -> Column:
    """Exact decimal sum as a decimal (for further exact arithmetic)."""
    return F.sum(exact(c))


def to_float32(c) -> Column:
    """Narrow a double to the nearest 32-bit float, as the serving table stores it."""
    return col_of(c).cast("float")
