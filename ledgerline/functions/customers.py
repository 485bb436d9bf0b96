"""Customer ids that mean the same customer although they are written differently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_id(c) -> Column:
    """The id without surrounding white space, in upper case."""
    return F.upper(F.regexp_replace(c, r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def names_customer(c, customer_id: str) -> Column:
    """True if the id names the customer, whatever its case and surrounding white space; a NULL id names nobody."""
    return F.coalesce(normal_id(c) == normal_id(F.lit(customer_id)), F.lit(False))
