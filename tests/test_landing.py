"""Landing jobs: against reference SQL and against a plain-Python CSV reading."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import landing as J
from tests.compare import assert_same_rows

FIELDS = ["transaction_id", "customer_id", "amount", "timestamp", "merchant"]
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")

CASES = [
    (J.validate_landing_rows, J.VALIDATE_LANDING_ROWS_SQL),
    (J.read_landing_csv, J.READ_LANDING_CSV_SQL),
    (J.quarantine_summary_by_batch, J.QUARANTINE_SUMMARY_BY_BATCH_SQL),
    (J.check_batch_schema, J.CHECK_BATCH_SCHEMA_SQL),
    (J.landing_repeated_lines, J.LANDING_REPEATED_LINES_SQL),
    (J.row_count, J.ROW_COUNT_SQL),
    (J.landing_vs_table_conflicts, J.LANDING_VS_TABLE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landing_job_matches_reference_sql(spark, duck, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _parse_ts(text: str):
    t = text.strip()
    if not ISO.fullmatch(t):
        return None
    try:
        value = datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def python_reading(folder: str):
    """Verdicts and typed values from Python's csv module, line by line."""
    rows = duckdb.sql(f"SELECT batch_id, line_no, line FROM '{folder}/landing_lines.parquet'").fetchall()
    batches = defaultdict(dict)
    for b, n, line in rows:
        batches[b][n] = line
    out = {}
    for b, lines in batches.items():
        head = lines.get(0)
        names = None
        if head is not None:
            head = head.rstrip("\r")
            head = head[1:] if head.startswith("﻿") else head
            names = [n.strip(" ").lower() for n in next(csv.reader([head]))] if head else [""]
        refused = names is None or any(n not in FIELDS for n in names) or len(set(names)) != len(names)
        for n, line in lines.items():
            text = line.rstrip("\r")
            if n < 1 or text == "":
                continue
            fields = [f if f != "" else None for f in next(csv.reader([text]))]
            value = dict.fromkeys(FIELDS)
            if refused:
                out[(b, n)] = ("batch_refused", value)
                continue
            if len(fields) != len(names):
                out[(b, n)] = ("field_count", value)
                continue
            value = {f: (fields[names.index(f)] if f in names else None) for f in FIELDS}
            if value["amount"] is not None and not DECIMAL.fullmatch(value["amount"].strip()):
                out[(b, n)] = ("bad_amount", value)
            elif value["timestamp"] is not None and _parse_ts(value["timestamp"]) is None:
                out[(b, n)] = ("bad_timestamp", value)
            else:
                if value["amount"] is not None:
                    value["amount"] = float(value["amount"].strip())
                if value["timestamp"] is not None:
                    ts = _parse_ts(value["timestamp"])
                    value["timestamp"] = round(ts.timestamp() * 1_000_000)
                out[(b, n)] = ("ok", value)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_verdicts_and_values_match_python_csv(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = python_reading(folder)
    judged = J.judged(spark, folder).select(
        "batch_id", "line_no", "verdict", *FIELDS[:3], F.unix_micros("timestamp").alias("timestamp"),
        "merchant").collect()
    got = {(r.batch_id, r.line_no): r for r in judged}
    assert set(got) == set(expected)
    for key, (verdict, value) in expected.items():
        r = got[key]
        assert r.verdict == verdict, (key, r, verdict, value)
        if verdict == "ok":
            assert {f: r[f] for f in FIELDS} == value, (key, r, value)


def test_inferred_types_agree_with_spark_csv_inference(spark, sf001):
    """For each accepted batch, write its well-formed lines as a CSV file and let
    Spark infer the types; the per-column types must agree."""
    import tempfile

    from pyspark.sql import types as T

    from ledgerline.sources import landing

    names = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
             "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "string": T.StringType()}
    inferred = J.infer_landing_schema(spark, sf001).collect()
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    judged = landing.judged_lines(lines)
    batches = [r.batch_id for r in J.check_batch_schema(spark, sf001).where("status = 'exact'")
               .orderBy("batch_id").limit(3).collect()]
    for b in batches:
        keep = judged.where((F.col("batch_id") == b) & F.col("verdict").isin("ok", "bad_amount",
                                                                              "bad_timestamp"))
        text = (lines.where((F.col("batch_id") == b) & (F.col("line_no") == 0)).select("line")
                .unionByName(lines.join(keep.select("batch_id", "line_no"), ["batch_id", "line_no"])
                             .where(F.col("batch_id") == b).select("line")))
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/batch.csv"
        text.coalesce(1).write.text(path)
        spark_types = {f.name: f.dataType for f in spark.read.option("header", True)
                       .option("inferSchema", True).csv(path).schema.fields}
        mine = {r.column_name: names[r.data_type] for r in inferred if r.batch_id == b}
        assert mine == spark_types, (b, mine, spark_types)
