"""Order-independent fingerprints of row multisets (for "same rows" checks).

A load's fingerprint is its row count and two sums of independent 64-bit row
hashes, summed as exact decimals. Equal multisets always have equal
fingerprints; callers confirm a match exactly before reporting it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hash_inputs(cols: list[str]) -> list[Column]:
    # NULL markers keep (NULL, 'a') and ('a', NULL) apart: hashing skips NULLs.
    out = []
    for c in cols:
        out += [F.col(c), F.col(c).isNull()]
    return out


def row_hashes(cols: list[str]) -> tuple[Column, Column]:
    inputs = _hash_inputs(cols)
    return F.xxhash64(*inputs), F.xxhash64(F.lit("second fingerprint hash"), *inputs)


def multiset_fingerprint(cols: list[str]) -> list[Column]:
    """Aggregates (count, hash sum 1, hash sum 2) of a group's rows."""
    h1, h2 = row_hashes(cols)
    return [F.count(F.lit(1)).alias("fp_rows"),
            F.sum(h1.cast("decimal(38,0)")).alias("fp_h1"),
            F.sum(h2.cast("decimal(38,0)")).alias("fp_h2")]


FINGERPRINT = ["fp_rows", "fp_h1", "fp_h2"]
