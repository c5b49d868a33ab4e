"""Nested quote documents: flatten three levels, validate, accept or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions import parse

POINT_COLUMNS = ["date_raw", "branch_name", "type_name", "buy_raw", "sell_raw", "updated_at"]


def flatten(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per price point: locations -> products -> points, with the documents' columns named in ``keep``.

    A NULL or empty list at any level yields no row (explode drops it); a
    NULL point element yields a row with NULL prices and time.
    """
    loc = docs.select(F.col("date").alias("date_raw"), F.explode("data.locations").alias("loc"), *keep)
    prod = loc.select(
        "date_raw",
        F.col("loc.name").alias("branch_name"),
        F.explode("loc.gold_type").alias("g"),
        *keep,
    )
    pts = prod.select(
        "date_raw", "branch_name", F.col("g.name").alias("type_name"), F.explode("g.data").alias("p"), *keep
    )
    return pts.select(
        "date_raw",
        "branch_name",
        "type_name",
        F.col("p.gia_mua").alias("buy_raw"),
        F.col("p.gia_ban").alias("sell_raw"),
        F.col("p.updated_at").alias("updated_at"),
        *keep,
    )


def dated_points(docs: DataFrame) -> DataFrame:
    """Flattened points with ``date_time``, which is parsed once per document and not for each of its points."""
    return flatten(docs.withColumn("date_time", parse.nested_date(F.col("date"))), "date_time")


def validate(points: DataFrame) -> DataFrame:
    """Every point with parsed day, hour, VND prices and first failing reason.

    reason: 'missing_value' (day, buy or sell text NULL), 'bad_date' (day
    invalid), 'overflow' (a price does not fit a long); NULL when accepted.
    Non-numeric price text is kept as 0.  Points that have ``date_time`` keep it.
    """
    day = F.col("date_time") if "date_time" in points.columns else parse.nested_date(F.col("date_raw"))
    v = points.select(
        *POINT_COLUMNS,
        day.alias("date_time"),
        parse.nested_hour(F.col("updated_at")).alias("hour"),
        parse.update_hour(F.col("updated_at")).isNull().alias("hour_defaulted"),
        parse.nested_vnd(F.col("buy_raw")).alias("buy_price"),
        parse.nested_vnd(F.col("sell_raw")).alias("sell_price"),
    )
    missing = F.col("date_raw").isNull() | F.col("buy_raw").isNull() | F.col("sell_raw").isNull()
    reason = (
        F.when(missing, F.lit("missing_value"))
        .when(F.col("date_time").isNull(), F.lit("bad_date"))
        .when(F.col("buy_price").isNull() | F.col("sell_price").isNull(), F.lit("overflow"))
    )
    return v.withColumn("reason", reason)


def accepted(validated: DataFrame) -> DataFrame:
    """Accepted points; a NULL product name becomes the empty name."""
    return validated.filter(F.col("reason").isNull()).select(
        "date_time",
        "hour",
        F.coalesce(F.col("type_name"), F.lit("")).alias("type_name"),
        "branch_name",
        "buy_price",
        "sell_price",
        "hour_defaulted",
    )


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).select(*POINT_COLUMNS, "reason")


# Reference SQL (DuckDB dialect) over the input tables, for tests.
NESTED_FLATTEN_SQL = """
SELECT d.date AS date_raw, l.loc.name AS branch_name, g.gt.name AS type_name,
       p.pt.gia_mua AS buy_raw, p.pt.gia_ban AS sell_raw, p.pt.updated_at AS updated_at
FROM price_docs d, unnest(d.data.locations) AS l(loc), unnest(l.loc.gold_type) AS g(gt), unnest(g.gt.data) AS p(pt)
"""

NESTED_DATE_PARSE_SQL = """
SELECT raw,
  CASE WHEN regexp_full_match(raw, '[0-9]{8}')
        AND TRY_CAST(substr(raw, 5, 2) AS INT) BETWEEN 1 AND 12
        AND TRY_CAST(substr(raw, 7, 2) AS INT) BETWEEN 1 AND 31
        AND TRY_CAST(substr(raw, 1, 4) AS INT) >= 1
    THEN make_date(TRY_CAST(substr(raw, 1, 4) AS INT), TRY_CAST(substr(raw, 5, 2) AS INT), 1)
      + CAST(least(TRY_CAST(substr(raw, 7, 2) AS INT),
               day(last_day(make_date(TRY_CAST(substr(raw, 1, 4) AS INT), TRY_CAST(substr(raw, 5, 2) AS INT), 1)))) - 1 AS INTEGER)
  END AS value
FROM (SELECT DISTINCT date AS raw FROM price_docs WHERE date IS NOT NULL) t
"""
