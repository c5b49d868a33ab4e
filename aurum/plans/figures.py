"""Monthly price and branch figures that grow with each load.

A load stores its own share of the figures: counts, extremes and two sketches
per source and month.  Shares of all loads are merged when the figures are
read, so no quote of an earlier load is read again.  A load that is repeated
under its id replaces its share, and the order of loads doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions import parse
from aurum.plans.warehouse import Warehouse

#: Size of the price sketches; ranks are off by 0.2 % at most, with 99 % confidence.
PRICE_SKETCH = 2048
#: Size of the branch sketches, as a power of two; they err by about 0.4 %, and not below some thousand branches.
BRANCH_SKETCH = 16
MONTHS = ["source_name", "year", "month"]


def add_quotes(wh: Warehouse, accepted: DataFrame, source_name: str, load_id: str) -> None:
    """Store the share of the accepted quotes of one load."""
    price = F.when(F.col("sell_price") > 0, F.col("sell_price"))
    branch = F.lower(F.regexp_replace(parse.java_trim(F.col("branch_name")), r"\s+", " "))
    share = accepted.groupBy(F.lit(source_name).alias("source_name"), F.year("date_time").alias("year"), F.month("date_time").alias("month")).agg(
        F.count("*").alias("n"), F.min(price).alias("min_sell"), F.max(price).alias("max_sell"),
        F.kll_sketch_agg_double(price, PRICE_SKETCH).alias("prices"), F.hll_sketch_agg(F.when(branch != "", branch), BRANCH_SKETCH).alias("branches"),
    )
    wh.write_load("figures", "monthly", load_id, share)


def monthly_figures(wh: Warehouse) -> DataFrame:
    """Quotes, extreme and median sell prices above zero, and distinct branches, per source and month."""
    merged = wh.read_table("figures", "monthly").groupBy(*MONTHS).agg(
        F.sum("n").alias("n"), F.min("min_sell").alias("min_sell"), F.max("max_sell").alias("max_sell"),
        F.kll_merge_agg_double("prices", PRICE_SKETCH).alias("prices"), F.hll_union_agg("branches").alias("branches"),
    )
    median = F.when(F.col("min_sell").isNotNull(), F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
    return merged.select(*MONTHS, "n", "min_sell", "max_sell", median.alias("median_sell"), F.hll_sketch_estimate("branches").alias("branches"))
