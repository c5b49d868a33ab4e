"""Writers and readers of crawl record folders (CSV and JSON Lines).

Both writers only add files (append mode); earlier files are never
rewritten, unlike a whole-file rewrite that grows with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_FIELDS = ["date", "type", "buy", "sell", "payload"]
RECORD_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_FIELDS])

# CSV options shared by writer and reader: RFC 4180 quoting (a double quote
# inside a field is doubled), white space kept as is, records may span lines.
_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def append_csv(records: DataFrame, path: str, fields: list[str] = RECORD_FIELDS) -> None:
    """Append records as CSV files with the names of ``fields`` as header.

    NULL is written as empty text.  Fields holding a comma, quote or line
    break are quoted with inner quotes doubled.
    """
    out = records.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in fields])
    out.write.mode("append").options(**_CSV).option("emptyValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = RECORD_TEXT) -> DataFrame:
    """Read a CSV record folder; empty text fields read as empty text."""
    df = spark.read.schema(schema).options(**_CSV).csv(path)
    texts = {f.name: F.coalesce(F.col(f.name), F.lit("")) for f in schema if f.dataType == T.StringType()}
    return df.withColumns(texts)


def append_json(records: DataFrame, path: str, fields: list[str] = RECORD_FIELDS) -> None:
    """Append records as JSON Lines files; text fields are written as JSON strings."""
    records.select(*fields).write.mode("append").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType = RECORD_TEXT) -> DataFrame:
    return spark.read.schema(schema).json(path)
