"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spark_rows(df: DataFrame) -> list[tuple]:
    sel = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            sel.append(F.unix_micros(c).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            sel.append(c.cast("string").alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            sel.append(c.cast("double").alias(f.name))
        else:
            sel.append(c)
    return [tuple(r) for r in df.select(*sel).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        q = f'"{name}"'
        t = str(typ).upper()
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        elif t.startswith("DECIMAL"):
            exprs.append(f"CAST({q} AS DOUBLE) AS {q}")
        else:
            exprs.append(q)
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) AS q").fetchall()
    return list(rel.columns), out


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, v)
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, (int,)):
        return (1, v)
    return (3, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    if not ordered:
        got = sorted(got, key=lambda r: [_key(v) for v in r])
        expected = sorted(expected, key=lambda r: [_key(v) for v in r])
    assert len(got) == len(expected), (len(got), len(expected))
    for i, (g, e) in enumerate(zip(got, expected)):
        assert all(_same(a, b) for a, b in zip(g, e)), (i, g, e)
    return len(got)
