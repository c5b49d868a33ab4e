"""Flat quote rows: clean, validate, accept or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum import schemas as S
from aurum.functions import parse


def scan_clean(raw: DataFrame) -> DataFrame:
    """The six working columns with comma-stripped numeric prices (unscaled)."""
    return raw.select(
        F.col("date").alias("date_raw"),
        F.col("type").alias("type_code"),
        F.col("payload.TypeName").alias("type_name"),
        F.col("payload.BranchName").alias("branch_name"),
        parse.flat_price(F.col("buy")).alias("buy_value"),
        parse.flat_price(F.col("sell")).alias("sell_value"),
    )


def records_as_quotes(records: DataFrame, *keep: str) -> DataFrame:
    """Crawl records as flat quote rows, with the columns named in ``keep``: the payload is parsed into the service's record."""
    return records.select("date", "type", "buy", "sell", F.from_json("payload", S.PAYLOAD).alias("payload"), *keep)


def validate(raw: DataFrame, *keep: str) -> DataFrame:
    """Every input row with its parsed values, first failing reason and the columns named in ``keep``.

    reason is NULL for accepted rows, else 'missing_value' (buy or sell
    NULL), 'bad_price' (not a number) or 'bad_date' (day invalid).
    """
    buy = parse.flat_price(F.col("buy"))
    sell = parse.flat_price(F.col("sell"))
    day = parse.flat_date(F.col("date"))
    v = raw.select(
        "date",
        "type",
        "buy",
        "sell",
        F.col("payload.BranchName").alias("branch_name"),
        F.col("payload.TypeName").alias("type_name"),
        F.col("payload.Id").alias("record_id"),
        buy.alias("buy_value"),
        sell.alias("sell_value"),
        day.alias("date_time"),
        *keep,
    )
    reason = (
        F.when(F.col("buy").isNull() | F.col("sell").isNull(), F.lit("missing_value"))
        .when(F.col("buy_value").isNull() | F.col("sell_value").isNull(), F.lit("bad_price"))
        .when(F.col("date_time").isNull(), F.lit("bad_date"))
    )
    return v.withColumn("reason", reason)


def accepted(validated: DataFrame) -> DataFrame:
    """Accepted rows with VND prices (x 1000), quote day and the fixed hour."""
    return validated.filter(F.col("reason").isNull()).select(
        "date_time",
        F.lit(S.FLAT_HOUR).cast("int").alias("hour"),
        "type_name",
        "branch_name",
        (F.col("buy_value") * 1000.0).alias("buy_price"),
        (F.col("sell_value") * 1000.0).alias("sell_price"),
        "record_id",
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Quarantine rows: the input texts and the first failing reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "date", "type", "buy", "sell", "branch_name", "type_name", "reason"
    )


# Reference SQL (DuckDB dialect) over the input tables, for tests: the same
# rules stated a second way.
_TRIMMED = r"regexp_replace(regexp_replace(replace({c}, ',', ''), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_PRICE = (
    "CASE WHEN regexp_full_match(" + _TRIMMED + ", " + _NUMBER + ") THEN TRY_CAST(" + _TRIMMED + " AS DOUBLE) END"
)
_DAY = """CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      AND TRY_CAST(substr({c}, 1, 2) AS INT) BETWEEN 1 AND 31
      AND TRY_CAST(substr({c}, 4, 2) AS INT) BETWEEN 1 AND 12
      AND TRY_CAST(substr({c}, 7, 4) AS INT) >= 1
    THEN make_date(TRY_CAST(substr({c}, 7, 4) AS INT), TRY_CAST(substr({c}, 4, 2) AS INT), 1)
      + CAST(least(TRY_CAST(substr({c}, 1, 2) AS INT),
               day(last_day(make_date(TRY_CAST(substr({c}, 7, 4) AS INT), TRY_CAST(substr({c}, 4, 2) AS INT), 1)))) - 1 AS INTEGER)
    END"""

FLAT_PRICE_PARSE_SQL = f"""
SELECT raw, {_PRICE.format(c="raw")} AS value
FROM (SELECT buy AS raw FROM price_records UNION SELECT sell FROM price_records) t
WHERE raw IS NOT NULL
"""

FLAT_DATE_PARSE_SQL = f"""
SELECT raw, {_DAY.format(c="raw")} AS value
FROM (SELECT DISTINCT date AS raw FROM price_records WHERE date IS NOT NULL) t
"""

FLAT_ACCEPT_SQL = f"""
SELECT date_time, 12 AS hour, type_name, branch_name, buy_value * 1000 AS buy_price, sell_value * 1000 AS sell_price
FROM (
  SELECT {_DAY.format(c="date")} AS date_time, payload.TypeName AS type_name, payload.BranchName AS branch_name,
         {_PRICE.format(c="buy")} AS buy_value, {_PRICE.format(c="sell")} AS sell_value
  FROM price_records
) t
WHERE date_time IS NOT NULL AND buy_value IS NOT NULL AND sell_value IS NOT NULL
"""
