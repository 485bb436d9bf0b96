"""Jobs over the landing CSV lines: header checks, verdicts, typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.jobs import sql as _sql
from ledgerline.jobs.transactions import latest_snapshot
from ledgerline.operators import cleaning, outcomes
from ledgerline.plans.ingest import write_quarantine
from ledgerline.schemas import TXN_FIELDS
from ledgerline.session import new_run_dir, shared_root
from ledgerline.sources import landing
from ledgerline.sources.tables import open_folder


def judged(spark: SparkSession, folder: str) -> DataFrame:
    t = open_folder(spark, folder)
    return landing.judged_lines(t.landing_lines(spark))


def validate_landing_rows(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """A verdict for every non-blank landing data line; bad lines go to quarantine."""
    shared_root(spark)
    # Parsed once, for the quarantine and for the verdicts.
    j = judged(spark, folder).select("batch_id", "line_no", "verdict", "line").checkpoint(eager=True)
    path = quarantine_path or f"{new_run_dir(spark, 'validate_landing_rows')}/quarantine"
    write_quarantine(landing.quarantine_rows(j), path)
    return landing.verdicts(j)


def read_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every good line of every accepted landing batch."""
    return landing.good_rows(judged(spark, folder))


def check_batch_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: exact, filled or refused header, and its data line count."""
    t = open_folder(spark, folder)
    return landing.batch_schema_check(t.landing_lines(spark))


def quarantine_summary_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines per batch and verdict."""
    return (landing.verdicts(judged(spark, folder)).groupBy("batch_id", "verdict")
            .agg(F.count(F.lit(1)).alias("lines")))


def landing_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that occur more than once within one landing file."""
    t = open_folder(spark, folder)
    return landing.repeated_lines(t.landing_lines(spark))


def landing_vs_table_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows whose id is already stored, and whether they agree with it.

    The landing rows are parsed once (checkpointed); the snapshot is cut down
    to the ids that occur in landing (a semi join) before the dedup, so only
    those ids are shuffled.
    """
    shared_root(spark)
    rows = read_landing_csv(spark, folder).where(F.col("transaction_id").isNotNull()) \
        .checkpoint(eager=True)
    ids = broadcast_if_small(rows.select("transaction_id").distinct())
    stored = cleaning.dedup(latest_snapshot(spark, folder).join(ids, "transaction_id", "left_semi"))
    s = stored.select("transaction_id", *[F.col(c).alias(f"s_{c}") for c in TXN_FIELDS[1:]])
    same = None
    for c in TXN_FIELDS[1:]:
        cond = F.col(c).eqNullSafe(F.col(f"s_{c}"))
        same = cond if same is None else same & cond
    return rows.join(s, "transaction_id").select("batch_id", "line_no", "transaction_id",
                                                  same.alias("same"))


def landing_batch_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, how many lines a full daily run rejects, finds repeated or not positive, and counts."""
    lines = open_folder(spark, folder).landing_lines(spark)
    return outcomes.batch_outcome(lines, landing.judged_lines(lines), latest_snapshot(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read from the landing files and rows in the latest snapshot."""
    landing_n = read_landing_csv(spark, folder).agg(F.count(F.lit(1)).alias("num_rows"))
    table_n = latest_snapshot(spark, folder).agg(F.count(F.lit(1)).alias("num_rows"))
    return (landing_n.select(F.lit("landing").alias("source"), "num_rows")
            .unionByName(table_n.select(F.lit("table").alias("source"), "num_rows")))


# Type lattice of CSV schema inference, narrowest first; a column takes the
# widest type seen among its non-empty values.
INFERRED_TYPES = ["null", "int", "bigint", "double", "boolean", "timestamp", "string"]


def _value_type(v):
    t = F.trim(v)
    is_int = t.rlike(r"^[+-]?[0-9]+$")
    as_long = t.try_cast("long")
    is_double = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    is_bool = F.lower(t).isin("true", "false")
    is_ts = t.rlike(landing.TIMESTAMP_PATTERN) & landing.parse_timestamp(t).isNotNull()
    return (F.when(v.isNull(), F.lit(0))
            .when(is_int & as_long.isNotNull() & as_long.between(-2**31, 2**31 - 1), F.lit(1))
            .when(is_int & as_long.isNotNull(), F.lit(2))
            .when(is_double, F.lit(3))
            .when(is_bool, F.lit(4))
            .when(is_ts, F.lit(5))
            .otherwise(F.lit(6)))


def infer_landing_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types inferred from each landing batch's text, one row per column.

    Values of lines whose field count matches the header are typed as int,
    bigint, double, boolean, timestamp or string; each column takes the widest
    type of its values (a column with no values is string). This reports what
    an inferring CSV read would have made of each file.
    """
    t = open_folder(spark, folder)
    lines = t.landing_lines(spark)
    head = lines.where(F.col("line_no") == 0).select(
        "batch_id", landing.field_values(landing.strip_line(F.col("line"), F.col("line_no"))).alias("names"))
    data = landing.data_lines(lines).select("batch_id", landing.field_values(F.col("text")).alias("values"))
    joined = data.join(broadcast_if_small(head), "batch_id")
    cells = (joined.where(F.size("values") == F.size("names"))
             .select("batch_id", F.posexplode("values").alias("pos", "value"))
             .select("batch_id", "pos", _value_type(F.col("value")).alias("rank")))
    # Ranks 1-3 widen by max; any other mix of non-null ranks is string.
    per_col = cells.groupBy("batch_id", "pos").agg(
        F.max("rank").alias("hi"),
        F.min(F.when(F.col("rank") > 0, F.col("rank"))).alias("lo"))
    rank = (F.when(F.col("hi").isNull() | (F.col("hi") == 0), F.lit(6))
            .when(F.col("hi") <= 3, F.col("hi"))
            .when(F.col("lo") == F.col("hi"), F.col("hi"))
            .otherwise(F.lit(6)))
    names = head.select("batch_id", F.posexplode("names").alias("pos", "column_name"))
    types = F.array(*[F.lit(x) for x in INFERRED_TYPES])
    return (names.join(per_col, ["batch_id", "pos"], "left")
            .select("batch_id", F.col("pos").cast("int").alias("column_index"), "column_name",
                    F.element_at(types, F.coalesce(rank, F.lit(6)).cast("int") + 1).alias("data_type")))


__all__ = ["validate_landing_rows", "read_landing_csv", "check_batch_schema",
           "quarantine_summary_by_batch", "landing_repeated_lines", "landing_vs_table_conflicts",
           "row_count", "landing_batch_outcome", "infer_landing_schema", "judged", "write_quarantine"]


# --- reference SQL (DuckDB) ----------------------------------------------------

# Landing lines judged as the jobs above judge them: header status and positions
# per batch, then one verdict and the typed values per non-blank data line.
JUDGED_LANDING_SQL = r"""
WITH src AS (
  SELECT batch_id, file_name, arrived_at, line_no, line,
         CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r+$', '') END AS text
  FROM landing_lines
), split AS (
  SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM src
), vals AS (
  SELECT *, list_transform(raw, lambda f: nullif(
           CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS v
  FROM split
), heads AS (
  SELECT batch_id, list_transform(v, lambda n: lower(trim(coalesce(n, '')))) AS names
  FROM vals WHERE line_no = 0
), h AS (
  SELECT batch_id, len(names) AS n_fields,
         CASE WHEN len(list_filter(names, lambda n: n NOT IN
                   ('transaction_id', 'customer_id', 'amount', 'timestamp', 'merchant'))) > 0
                OR len(list_distinct(names)) <> len(names) THEN 'refused'
              WHEN len(names) < 5 THEN 'filled' ELSE 'exact' END AS status,
         coalesce(list_position(names, 'transaction_id'), 0) AS p_id,
         coalesce(list_position(names, 'customer_id'), 0) AS p_cust,
         coalesce(list_position(names, 'amount'), 0) AS p_amount,
         coalesce(list_position(names, 'timestamp'), 0) AS p_ts,
         coalesce(list_position(names, 'merchant'), 0) AS p_merchant
  FROM heads
), d AS (
  SELECT s.batch_id, s.file_name, s.arrived_at, s.line_no, s.line, s.raw, h.status, h.n_fields,
         CASE WHEN h.p_id > 0 THEN s.v[h.p_id] END AS transaction_id,
         CASE WHEN h.p_cust > 0 THEN s.v[h.p_cust] END AS customer_id,
         CASE WHEN h.p_amount > 0 THEN s.v[h.p_amount] END AS amount_txt,
         CASE WHEN h.p_ts > 0 THEN trim(s.v[h.p_ts]) END AS ts_txt,
         CASE WHEN h.p_merchant > 0 THEN s.v[h.p_merchant] END AS merchant
  FROM vals s LEFT JOIN h USING (batch_id)
  WHERE s.line_no >= 1 AND s.text <> ''
), judged AS (
  SELECT *,
    CASE WHEN status IS NULL OR status = 'refused' THEN 'batch_refused'
         WHEN len(raw) <> n_fields THEN 'field_count'
         WHEN amount_txt IS NOT NULL
              AND NOT regexp_full_match(trim(amount_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN 'bad_amount'
         WHEN ts_txt IS NOT NULL AND NOT coalesce(
              regexp_full_match(ts_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              AND try_cast(CASE WHEN regexp_matches(ts_txt, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_txt
                                ELSE ts_txt || 'Z' END AS TIMESTAMPTZ) IS NOT NULL, false)
              THEN 'bad_timestamp'
         ELSE 'ok' END AS verdict,
    try_cast(trim(amount_txt) AS DOUBLE) AS amount,
    try_cast(CASE WHEN regexp_matches(ts_txt, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_txt
                  ELSE ts_txt || 'Z' END AS TIMESTAMPTZ) AS "timestamp"
  FROM d
)
"""

VALIDATE_LANDING_ROWS_SQL = JUDGED_LANDING_SQL + "SELECT batch_id, line_no, verdict FROM judged"

READ_LANDING_CSV_SQL = JUDGED_LANDING_SQL + """
SELECT batch_id, line_no, transaction_id, customer_id, amount, "timestamp", merchant
FROM judged WHERE verdict = 'ok'
"""

QUARANTINE_SUMMARY_BY_BATCH_SQL = JUDGED_LANDING_SQL + \
    "SELECT batch_id, verdict, count(*) AS lines FROM judged GROUP BY 1, 2"

CHECK_BATCH_SCHEMA_SQL = r"""
WITH heads AS (
  SELECT batch_id, list_transform(
           regexp_extract_all(',' || regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', ''),
                              ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: lower(trim(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                               THEN replace(f[2:-2], '""', '"') ELSE f END))) AS names
  FROM landing_lines WHERE line_no = 0
), counts AS (
  SELECT batch_id, count(*) AS n FROM landing_lines
  WHERE line_no >= 1 AND regexp_replace(line, '\r+$', '') <> '' GROUP BY 1
)
SELECT h.batch_id,
       CASE WHEN len(list_filter(names, lambda n: n NOT IN
                 ('transaction_id', 'customer_id', 'amount', 'timestamp', 'merchant'))) > 0
              OR len(list_distinct(names)) <> len(names) THEN 'refused'
            WHEN len(names) < 5 THEN 'filled' ELSE 'exact' END AS status,
       coalesce(c.n, 0) AS data_lines
FROM heads h LEFT JOIN counts c USING (batch_id)
"""

LANDING_REPEATED_LINES_SQL = r"""
SELECT batch_id, regexp_replace(line, '\r+$', '') AS line, count(*) AS occurrences,
       min(line_no) AS first_line_no
FROM landing_lines
WHERE line_no >= 1 AND regexp_replace(line, '\r+$', '') <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
"""

_WITH_SNAPSHOT = "," + ",".join([_sql.LATEST_BOUNDS_SQL, _sql.SNAPSHOT_SQL, _sql.DEDUP_SQL]) + "\n"

ROW_COUNT_SQL = JUDGED_LANDING_SQL + _WITH_SNAPSHOT + """
SELECT 'landing' AS source, (SELECT count(*) FROM judged WHERE verdict = 'ok') AS num_rows
UNION ALL
SELECT 'table', (SELECT count(*) FROM snapshot)
"""

LANDING_VS_TABLE_CONFLICTS_SQL = JUDGED_LANDING_SQL + _WITH_SNAPSHOT + """
SELECT j.batch_id, j.line_no, j.transaction_id,
       (j.customer_id IS NOT DISTINCT FROM d.customer_id AND j.amount IS NOT DISTINCT FROM d.amount
        AND j."timestamp" IS NOT DISTINCT FROM d."timestamp"
        AND j.merchant IS NOT DISTINCT FROM d.merchant) AS same
FROM judged j JOIN dedup d ON j.transaction_id = d.transaction_id
WHERE j.verdict = 'ok'
"""

# The rows a daily run would append, each with the line it came from.
LANDING_BATCH_OUTCOME_SQL = JUDGED_LANDING_SQL + "," + ",".join([_sql.bounds_sql(), _sql.snapshot_sql(), """
after_ingest AS (
  SELECT 0 AS newer, load_version AS place, NULL AS batch_id, transaction_id, customer_id, amount, "timestamp", merchant
  FROM snapshot
  UNION ALL
  SELECT 1, batch_id, batch_id, transaction_id, customer_id, amount, "timestamp", merchant FROM judged WHERE verdict = 'ok'
),
survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY transaction_id ORDER BY "timestamp" NULLS LAST, newer, place, amount NULLS LAST,
                                         customer_id NULLS LAST, merchant NULLS LAST) AS rn FROM after_ingest)
  WHERE rn = 1 AND newer = 1
),
survived AS (
  SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE amount > 0) AS counted,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) FILTER (WHERE amount > 0) AS DOUBLE) AS total
  FROM survivors GROUP BY batch_id
),
lines AS (
  SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE verdict = 'ok') AS good FROM judged GROUP BY batch_id
)"""]) + """
SELECT b.batch_id, coalesce(l.n, 0) AS data_lines, coalesce(l.n - l.good, 0) AS rejected,
       coalesce(l.good, 0) - coalesce(s.n, 0) AS repeated, coalesce(s.n - s.counted, 0) AS not_positive,
       coalesce(s.counted, 0) AS counted, coalesce(s.total, 0) AS counted_total
FROM (SELECT DISTINCT batch_id FROM landing_lines) b
LEFT JOIN lines l USING (batch_id) LEFT JOIN survived s USING (batch_id)
"""
