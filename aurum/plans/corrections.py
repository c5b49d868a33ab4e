"""Flat quotes with their history: a corrected quote replaces the earlier one.

Quotes of one day, branch and product are versions of each other.  All of them
stay in the table, and all but the last are marked as deleted, whatever the
order in which they arrive.

The table is kept by month.  A load rewrites the months that its quotes touch,
with the marks brought up to date, and makes all of them current at once.
Readers see either none or all of a load's quotes and marks, and a load that
stopped halfway leaves only files that nothing reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum import schemas as S
from aurum.plans import loads
from aurum.plans.warehouse import Warehouse, star_rows

QUOTES = "quotes"
#: What a quote keeps besides the columns of a fact.
HISTORY = ["record_id", "branch_name"]
QUOTE = T.StructType([*S.FACT.fields, T.StructField("record_id", T.LongType()), T.StructField("branch_name", T.StringType())])


def mark_versions(quotes: DataFrame) -> DataFrame:
    """``quotes`` with is_deleted 0 for the last version of each quote and 1 for the others.

    The last version has the greatest record_id (null lowest), then the
    greatest buy and sell price.  Of equal ones, one is taken.  ``row`` tells
    rows apart.  The last versions are found by a plain aggregate and joined
    back, so a quote with very many versions never has to fit into one task.
    """
    keys = ["time_id", "type_id", "branch_name"]
    last = quotes.groupBy(*[F.col(k).alias(f"last_{k}") for k in keys]).agg(F.max(F.struct("record_id", "buy_price", "sell_price", "row")).alias("last"))
    same = [F.col(k).eqNullSafe(F.col(f"last_{k}")) for k in keys]
    return quotes.join(last, same).withColumn("is_deleted", (F.col("row") != F.col("last.row")).cast("int")).select(*QUOTE.fieldNames())


def load_quotes(wh: Warehouse, raw: DataFrame, opts: loads.LoadOptions | None = None) -> loads.LoadResult:
    """Load flat quotes and mark the versions that they replace, or by which they are replaced.

    A load repeated under its id takes the place of the earlier attempt.
    """
    p = loads.prepare_flat(wh, raw, opts, keep=HISTORY)
    new = wh.stage("new_quotes", p.facts.select(*QUOTE.fieldNames()))
    months = [tuple(r) for r in new.select("year", "month").distinct().collect()]
    if months:
        earlier = wh.months(QUOTES, QUOTE, months).filter(F.col("load_id") != p.opts.load_id)
        rows = wh.stage("versions", new.unionByName(earlier).withColumn("row", F.monotonically_increasing_id()))
        wh.replace_months(QUOTES, mark_versions(rows), months)
    return loads.store_report(wh, p)


def quotes(wh: Warehouse) -> DataFrame:
    """All versions of all quotes with their dimension attributes; current ones have is_deleted 0."""
    columns = S.STAR_COLUMNS
    return star_rows(wh.months(QUOTES, QUOTE), wh.dims(), [*HISTORY, *columns])
