"""Reference SQL fragments shared by the jobs' reference queries (DuckDB dialect).

They state the snapshot rule, the survivor of the dedup and the kept rows in
plain SQL, so each job's reference query reads as a short composition. The
builders take CTE names, so several snapshots can appear in one query.
"""

LATEST_VERSION = "(SELECT max(version) FROM load_log)"
OLDEST_VERSION = "(SELECT min(version) FROM load_log)"
# The second greatest committed version.
PREVIOUS_VERSION = "(SELECT max(version) FROM load_log WHERE version < (SELECT max(version) FROM load_log))"


def bounds_sql(version: str = LATEST_VERSION, name: str = "bounds") -> str:
    """Snapshot bounds at ``version``: the version and its base."""
    return f"""
{name} AS (
  SELECT x.v AS v,
         coalesce((SELECT max(o.version) FROM load_log o
                   WHERE o.mode = 'Overwrite' AND o.version <= x.v),
                  (SELECT min(version) FROM load_log)) AS base
  FROM (SELECT {version} AS v) x
)"""


def snapshot_sql(bounds: str = "bounds", name: str = "snapshot", rows: str = "txn_loads") -> str:
    return f"""
{name} AS (
  SELECT t.load_version, t.transaction_id, t.customer_id, t.amount, t."timestamp", t.merchant
  FROM {rows} t, {bounds} b
  WHERE t.load_version BETWEEN b.base AND b.v
    AND t.load_version IN (SELECT version FROM load_log)
)"""


def dedup_sql(source: str = "snapshot", name: str = "dedup") -> str:
    return f"""
{name} AS (
  SELECT load_version, transaction_id, customer_id, amount, "timestamp", merchant FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY "timestamp" ASC NULLS LAST, load_version ASC NULLS LAST, amount ASC NULLS LAST,
               customer_id ASC NULLS LAST, merchant ASC NULLS LAST) AS rn
    FROM {source})
  WHERE rn = 1
)"""


def kept_sql(source: str = "dedup", name: str = "kept") -> str:
    return f"""
{name} AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS transaction_date
  FROM {source} WHERE amount > 0 AND NOT isnan(amount)
)"""


def totals_sql(source: str = "kept", name: str = "totals") -> str:
    return f"""
{name} AS (
  SELECT customer_id, transaction_date,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS daily_total
  FROM {source} GROUP BY customer_id, transaction_date
)"""


def serving_sql(source: str = "totals", name: str = "fresh") -> str:
    """Serving rows of totals: NULL keys removed, totals as 32-bit floats."""
    return f"""
{name} AS (
  SELECT customer_id, transaction_date, CAST(daily_total AS FLOAT) AS daily_total FROM {source}
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)"""


def totals_at_sql(version: str, tag: str) -> list[str]:
    """CTEs ending in ``totals_<tag>``: the flagship totals at ``version``."""
    return [bounds_sql(version, f"bounds_{tag}"), snapshot_sql(f"bounds_{tag}", f"snapshot_{tag}"),
            dedup_sql(f"snapshot_{tag}", f"dedup_{tag}"), kept_sql(f"dedup_{tag}", f"kept_{tag}"),
            totals_sql(f"kept_{tag}", f"totals_{tag}")]


def upsert_sql(table: str, new_rows: str, name: str) -> str:
    """CTE ``name``: ``table`` after upserting ``new_rows`` by key."""
    return f"""
{name} AS (
  SELECT s.customer_id, s.transaction_date, s.daily_total FROM {table} s
  WHERE NOT EXISTS (SELECT 1 FROM {new_rows} n
                    WHERE n.customer_id = s.customer_id AND n.transaction_date = s.transaction_date)
  UNION ALL
  SELECT customer_id, transaction_date, daily_total FROM {new_rows}
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


LATEST_BOUNDS_SQL = bounds_sql()
OLDEST_BOUNDS_SQL = bounds_sql(OLDEST_VERSION)
SNAPSHOT_SQL = snapshot_sql()
DEDUP_SQL = dedup_sql()
KEPT_SQL = kept_sql()
DAILY_TOTALS_SQL = totals_sql()

LATEST_KEPT = with_ctes(LATEST_BOUNDS_SQL, SNAPSHOT_SQL, DEDUP_SQL, KEPT_SQL)
LATEST_TOTALS = with_ctes(LATEST_BOUNDS_SQL, SNAPSHOT_SQL, DEDUP_SQL, KEPT_SQL, DAILY_TOTALS_SQL)
