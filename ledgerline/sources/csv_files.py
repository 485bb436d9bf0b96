"""CSV files of transactions: write with a header, read back with the table schema.

Written text: a header line ``transaction_id,customer_id,amount,timestamp,merchant``
in every file, timestamps as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, amounts as the
shortest plain decimal text that reads back as the same double, NULL as an
empty field. Text that is empty, has white space around it or holds commas,
quotes or line ends is quoted, with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def _amount_text(amount: Column) -> Column:
    """Plain digits; exponents stay only where plain digits would change the value."""
    text = amount.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E") & (plain.try_cast("double") == amount), plain).otherwise(text)


def _quoted(text: Column) -> Column:
    needed = (text == "") | text.rlike(r'[",\r\n]|^\s|\s$')
    return F.when(needed, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write the transaction columns of ``df`` as header CSV, replacing ``path``.

    Each row becomes one finished text, since Spark's CSV writer changes carriage
    returns, surrounding spaces and large amounts. The text writer adds nothing of
    its own, so the header goes before the first row of each file.
    """
    fields = {**{c: _quoted(F.col(c)) for c in ("transaction_id", "customer_id", "merchant")},
              "amount": _amount_text(F.col("amount")),
              "timestamp": F.date_format("timestamp", TIMESTAMP_FORMAT)}
    line = F.concat_ws(",", *[F.coalesce(fields[c], F.lit("")) for c in schemas.TXN_FIELDS])
    header = ",".join(schemas.TXN_FIELDS)
    # The lower 33 bits number the rows of one task, which writes one file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("line"))
    if lines.isEmpty():  # an empty table has a header too
        lines = df.sparkSession.range(1, numPartitions=1).select(F.lit(header).alias("line"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_csv(spark: SparkSession, path: str, schema=schemas.TRANSACTION,
             infer: bool = False) -> DataFrame:
    """Read header CSV files; with ``infer`` the column types come from the text
    (an extra pass over the files), otherwise from ``schema``."""
    # An unquoted empty field reads as the parser's null text, a quoted one
    # ("") as the empty string; a null text that never occurs (NUL) keeps
    # NULL and "" apart.
    reader = spark.read.options(**_COMMON).options(multiLine="true", lineSep="\n", nullValue="\u0000")
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    return reader.option("mode", "FAILFAST").schema(schema).csv(path)
