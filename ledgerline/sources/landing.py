"""Landing CSV files, stored one row per text line, parsed with Spark expressions.

A file is a batch's lines in ``line_no`` order. Line 0 is the header; one
leading byte-order mark and trailing carriage returns are dropped; blank lines
are skipped; fields use CSV double-quote quoting, and an empty field is NULL.

Header check: names are trimmed and compared without case. A batch is
refused if a name is not a transaction column or occurs twice; it is
``filled`` if some columns are missing (they read as NULL), else ``exact``.

Line verdicts, first that applies: ``batch_refused``, ``field_count`` (field
count differs from the header's), ``bad_amount`` (a present amount, trimmed,
is not an optionally signed decimal), ``bad_timestamp`` (a present timestamp,
trimmed, is not a real ISO date-time with optional fraction and offset), else
``ok``. Timestamps without an offset are UTC.

Everything is a column expression (regular expressions, higher-order array
functions, casts), so parsing runs in the JVM inside generated code. Each
line meets its batch's header (one row per file) in a join that broadcasts
the headers when their number is under a checked bound, so the lines
themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.customers import names_customer
from ledgerline.functions.sizing import broadcast_if_small
from ledgerline.schemas import TXN_FIELDS

BOM = "\ufeff"  # byte-order mark at the start of a file
# One CSV field, each preceded by a comma (the line is given a leading comma):
# a quoted field with "" escapes, or an unquoted run without commas. The
# quantifiers are possessive, so long or unterminated quoted text cannot make
# the matcher backtrack.
FIELD_PATTERN = ',("(?:[^"]++|"")*+"|[^,]*+)'
# Optionally signed decimal: 12, 12.3, -47.65, +0.5, .5
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# ISO date-time: date, 'T' or space, time, optional fraction, optional Z or +-HH:MM
TIMESTAMP_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
                     r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

OK = "ok"
BATCH_REFUSED = "batch_refused"
FIELD_COUNT = "field_count"
BAD_AMOUNT = "bad_amount"
BAD_TIMESTAMP = "bad_timestamp"
VERDICTS = [OK, BATCH_REFUSED, FIELD_COUNT, BAD_AMOUNT, BAD_TIMESTAMP]

EXACT, FILLED, REFUSED = "exact", "filled", "refused"


def strip_line(line: Column, line_no: Column) -> Column:
    """Drop trailing carriage returns, and a leading byte-order mark on line 0."""
    no_cr = F.regexp_replace(line, "\r+$", "")
    return F.when(line_no == 0, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def raw_fields(text: Column) -> Column:
    """The line's fields as written (quotes kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner quotes; empty becomes NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    value = F.when(quoted, F.regexp_replace(F.regexp_replace(field, '^"|"$', ""), '""', '"')
                   ).otherwise(field)
    return F.nullif(value, F.lit(""))


def field_values(text: Column) -> Column:
    return F.transform(raw_fields(text), unquote)


def headers(lines: DataFrame, text_columns: Sequence[str] = ()) -> DataFrame:
    """One row per batch with a header line: names, status and column positions.

    ``text_columns`` may occur besides the transaction columns. ``pos_<col>``
    is the 1-based position of each allowed column (0 if missing).
    """
    columns = [*TXN_FIELDS, *text_columns]
    head = lines.where(F.col("line_no") == 0).select(
        "batch_id", strip_line(F.col("line"), F.col("line_no")).alias("text"))
    names = F.transform(field_values(F.col("text")), lambda n: F.lower(F.trim(F.coalesce(n, F.lit("")))))
    head = head.select("batch_id", names.alias("names"))
    allowed = F.array(*[F.lit(c) for c in columns])
    unknown = F.exists("names", lambda n: ~F.array_contains(allowed, n))
    repeated = F.size(F.array_distinct("names")) != F.size("names")
    status = (F.when(unknown | repeated, F.lit(REFUSED))
              .when(F.size("names") < len(columns), F.lit(FILLED))
              .otherwise(F.lit(EXACT)))
    return head.select("batch_id", "names", status.alias("status"),
                       F.size("names").alias("n_fields"),
                       *[F.array_position("names", c).cast("int").alias(f"pos_{c}") for c in columns])


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their cleaned text."""
    text = strip_line(F.col("line"), F.col("line_no"))
    return (lines.where(F.col("line_no") >= 1).withColumn("text", text)
            .where(F.col("text") != ""))


def _field(values: Column, pos: Column) -> Column:
    """Value at 1-based ``pos`` (NULL when the column is missing or the line is short)."""
    return F.when(pos > 0, F.get(values, pos - 1))


def parse_timestamp(text: Column) -> Column:
    """Instant of a validated ISO date-time; no offset means UTC."""
    t = F.trim(text)
    with_zone = F.when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def judged_lines(lines: DataFrame, text_columns: Sequence[str] = ()) -> DataFrame:
    """Every non-blank data line with its verdict and parsed values.

    Columns: batch_id, file_name, arrived_at, line_no, line (as stored),
    verdict, the five typed transaction columns and ``text_columns`` (NULL unless ``ok``).
    The line is split once into a column and every later step reads that
    column, so the splitting expression runs once per line.
    """
    head = broadcast_if_small(headers(lines, text_columns))
    split = (data_lines(lines)
             .select("batch_id", "file_name", "arrived_at", "line_no", "line",
                     raw_fields(F.col("text")).alias("_raw"))
             .select("*", F.transform("_raw", unquote).alias("_vals"), F.size("_raw").alias("_n")))
    joined = split.join(head, "batch_id", "left")
    vals = F.col("_vals")
    picked = joined.select(
        "batch_id", "file_name", "arrived_at", "line_no", "line", "_n", "status", "n_fields",
        *[_field(vals, F.col(f"pos_{c}")).alias(f"_{c}") for c in TXN_FIELDS],
        *[_field(vals, F.col(f"pos_{c}")).alias(f"_text_{c}") for c in text_columns])
    parsed = picked.select("*", parse_timestamp(F.col("_timestamp")).alias("_ts"),
                           F.trim(F.col("_amount")).alias("_amount_trim"))
    amount_ok = F.col("_amount").isNull() | F.col("_amount_trim").rlike(DECIMAL_PATTERN)
    ts_ok = F.col("_timestamp").isNull() | (F.trim("_timestamp").rlike(TIMESTAMP_PATTERN)
                                            & F.col("_ts").isNotNull())
    verdict = (F.when(F.col("status").isNull() | (F.col("status") == REFUSED), F.lit(BATCH_REFUSED))
               .when(F.col("_n") != F.col("n_fields"), F.lit(FIELD_COUNT))
               .when(~amount_ok, F.lit(BAD_AMOUNT))
               .when(~ts_ok, F.lit(BAD_TIMESTAMP))
               .otherwise(F.lit(OK)))
    judged = parsed.select("*", verdict.alias("verdict"))
    is_ok = F.col("verdict") == OK
    typed = {
        "transaction_id": F.col("_transaction_id"),
        "customer_id": F.col("_customer_id"),
        "amount": F.col("_amount_trim").try_cast("double"),
        "timestamp": F.col("_ts"),
        "merchant": F.col("_merchant"),
    } | {c: F.col(f"_text_{c}") for c in text_columns}
    return judged.select("batch_id", "file_name", "arrived_at", "line_no", "line", "verdict",
                         *[F.when(is_ok, e).alias(c) for c, e in typed.items()])


def verdicts(judged: DataFrame) -> DataFrame:
    return judged.select("batch_id", "line_no", "verdict")


def good_rows(judged: DataFrame, text_columns: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the ``ok`` lines, with their batch and line number."""
    return judged.where(F.col("verdict") == OK).select("batch_id", "line_no", *TXN_FIELDS, *text_columns)


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Lines that are not ``ok``, with their verdict and their text as stored."""
    return judged.where(F.col("verdict") != OK).select("batch_id", "line_no", "verdict", "line")


def batch_schema_check(lines: DataFrame) -> DataFrame:
    """Per batch: header status and the number of non-blank data lines; without a header it is refused."""
    is_data = (F.col("line_no") >= 1) & (strip_line(F.col("line"), F.col("line_no")) != "")
    counts = lines.groupBy("batch_id").agg(F.count(F.when(is_data, 1)).alias("data_lines"))
    return (counts.join(headers(lines), "batch_id", "left")
            .select("batch_id", F.coalesce("status", F.lit(REFUSED)).alias("status"), "data_lines"))


def without_customer(lines: DataFrame, customer_id: str) -> DataFrame:
    """The lines without the data lines whose customer field names the customer, in refused files too."""
    names = headers(lines).select("batch_id", "names")
    values = field_values(strip_line(F.col("line"), F.col("line_no")))
    hit = F.exists(F.zip_with("names", values, lambda n, v: (n == "customer_id") & names_customer(v, customer_id)),
                   lambda x: F.coalesce(x, F.lit(False)))
    named = (F.col("line_no") >= 1) & F.coalesce(hit, F.lit(False))
    return lines.join(broadcast_if_small(names), "batch_id", "left").where(~named).select(*lines.columns)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Data lines occurring at least twice within one file (CRs removed)."""
    text = F.regexp_replace(F.col("line"), "\r+$", "")
    return (lines.where(F.col("line_no") >= 1).withColumn("text", text).where(F.col("text") != "")
            .groupBy("batch_id", "text")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no"))
            .where(F.col("occurrences") >= 2)
            .select("batch_id", F.col("text").alias("line"), "occurrences", "first_line_no"))
