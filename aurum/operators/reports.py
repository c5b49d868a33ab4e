"""Reports over loaded facts and over the load inputs.

Every report is an aggregation that combines map-side first (partial
aggregation), so what crosses the network is one row per group and task,
not one row per fact.  Windows run only over already aggregated rows, whose
count is bounded by days x products x places, never by the fact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum import schemas as S
from aurum.functions import parse

PLACE_KEY = ["source_name", "type_name", "city", "region"]


def daily_price_summary(star: DataFrame) -> DataFrame:
    """Price statistics per day, source, product and place."""
    return star.groupBy("date_time", *PLACE_KEY).agg(
        F.count("*").alias("n"),
        F.min("buy_price").alias("min_buy"),
        F.max("buy_price").alias("max_buy"),
        F.avg("buy_price").alias("avg_buy"),
        F.min("sell_price").alias("min_sell"),
        F.max("sell_price").alias("max_sell"),
        F.avg("sell_price").alias("avg_sell"),
        F.avg(F.col("sell_price") - F.col("buy_price")).alias("avg_spread"),
    ).select("date_time", "source_name", "type_name", "city", "region", "n", "min_buy", "max_buy",
             "avg_buy", "min_sell", "max_sell", "avg_sell", "avg_spread")


def price_change_daily(summary: DataFrame) -> DataFrame:
    """Day-over-day change of the mean sell price per source, product and place.

    The window partitions the daily summary (one row per group and day),
    so a partition holds at most one row per quoted day.
    """
    s = summary.filter(F.col("avg_sell") > 0)
    w = Window.partitionBy(*PLACE_KEY).orderBy("date_time")
    prev_date = F.lag("date_time").over(w)
    prev = F.lag("avg_sell").over(w)
    return s.select(
        *PLACE_KEY,
        "date_time",
        "avg_sell",
        prev_date.alias("prev_date"),
        prev.alias("prev_avg_sell"),
    ).select(
        "*",
        (F.col("avg_sell") - F.col("prev_avg_sell")).alias("change"),
        ((F.col("avg_sell") - F.col("prev_avg_sell")) / F.col("prev_avg_sell")).alias("pct"),
    )


def latest_quote(star: DataFrame) -> DataFrame:
    """Latest (day, hour) per source, product and place with its price range.

    First fold facts per moment (partial aggregation), then keep each
    group's latest moment with max_by: two combinable aggregations, no
    window over raw facts.
    """
    moments = star.groupBy(*PLACE_KEY, "date_time", "hour").agg(
        F.count("*").alias("n"),
        F.min("buy_price").alias("buy_low"),
        F.max("buy_price").alias("buy_high"),
        F.min("sell_price").alias("sell_low"),
        F.max("sell_price").alias("sell_high"),
    )
    at = F.struct("date_time", "hour")
    val = F.struct("date_time", "hour", "n", "buy_low", "buy_high", "sell_low", "sell_high")
    return moments.groupBy(*PLACE_KEY).agg(F.max_by(val, at).alias("m")).select(
        *PLACE_KEY,
        F.col("m.date_time").alias("latest_date"),
        F.col("m.hour").alias("latest_hour"),
        F.col("m.n").alias("n"),
        "m.buy_low",
        "m.buy_high",
        "m.sell_low",
        "m.sell_high",
    )


def location_share(star: DataFrame) -> DataFrame:
    """Facts per source and place, their share of the source, and a rank."""
    n = star.groupBy("source_name", "city", "region").agg(F.count("*").alias("n"))
    w = Window.partitionBy("source_name")
    return n.select(
        "source_name",
        "city",
        "region",
        "n",
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        F.dense_rank().over(w.orderBy(F.desc("n"))).cast("int").alias("rank"),
    )


def source_price_gap(star: DataFrame, flat_source: str = S.FLAT_SOURCE[0], nested_source: str = S.NESTED_SOURCE[0]) -> DataFrame:
    """Mean sell price of both sources where both quote a product, place and day.

    One aggregation computes both sources' figures side by side, so no
    self-join of facts is needed.
    """
    f = star.filter((F.col("sell_price") > 0) & F.col("type_name").isNotNull())
    is_flat = F.col("source_name") == flat_source
    is_nested = F.col("source_name") == nested_source
    g = f.groupBy("date_time", "type_name", "city", "region").agg(
        F.avg(F.when(is_flat, F.col("sell_price"))).alias("flat_sell"),
        F.avg(F.when(is_nested, F.col("sell_price"))).alias("nested_sell"),
        F.count_if(is_flat).alias("flat_n"),
        F.count_if(is_nested).alias("nested_n"),
    )
    return g.filter((F.col("flat_n") > 0) & (F.col("nested_n") > 0)).select(
        "date_time",
        "type_name",
        "city",
        "region",
        "flat_sell",
        "nested_sell",
        (F.col("nested_sell") - F.col("flat_sell")).alias("gap"),
        "flat_n",
        "nested_n",
    )


# Rank accuracy of percentile_approx: relative rank error at most 1/ACCURACY.
QUANTILE_ACCURACY = 10_000


def monthly_price_quantiles(star: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of sell price per product and month.

    percentile_approx keeps a bounded sketch per group and task, so a
    product holding a large share of all facts costs no more memory.
    """
    f = star.filter(F.col("sell_price") > 0)
    q = F.percentile_approx("sell_price", [0.5, 0.9], accuracy)
    return (
        f.groupBy("type_name", F.year("date_time").alias("year"), F.month("date_time").alias("month"))
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("type_name", "year", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def product_day_gaps(star: DataFrame) -> DataFrame:
    """First and last quoted day, quoted and missing days and the longest gap
    per source and product.

    Facts are first reduced to distinct (source, product, day); the window
    then walks at most one row per quoted day of a product.
    """
    days = star.select("source_name", "type_name", "date_time").distinct()
    w = Window.partitionBy("source_name", "type_name").orderBy("date_time")
    gap = F.datediff("date_time", F.lag("date_time").over(w)) - 1
    g = days.withColumn("gap", gap)
    return g.groupBy("source_name", "type_name").agg(
        F.min("date_time").alias("first_day"),
        F.max("date_time").alias("last_day"),
        F.count("*").alias("quoted_days"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("missing_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )


def product_spread_ranking(star: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by mean sell-buy spread in each month."""
    f = star.filter((F.col("buy_price") > 0) & (F.col("sell_price") > 0) & F.col("type_name").isNotNull())
    g = f.groupBy(F.year("date_time").alias("year"), F.month("date_time").alias("month"), "type_name").agg(
        F.avg(F.col("sell_price") - F.col("buy_price")).alias("avg_spread"),
        F.count("*").alias("n"),
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("avg_spread"), F.asc("type_name"))
    return (
        g.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("year", "month", "rank", "type_name", "avg_spread", "n")
    )


def monthly_region_category_prices(star: DataFrame) -> DataFrame:
    """Mean buy and sell price per month, region and product category."""
    f = star.filter((F.col("buy_price") > 0) & (F.col("sell_price") > 0))
    # A NULL product name counts as one value: count distinct over a struct.
    return f.groupBy(
        F.year("date_time").alias("year"), F.month("date_time").alias("month"), "region", "category"
    ).agg(
        F.count("*").alias("n"),
        F.avg("buy_price").alias("avg_buy"),
        F.avg("sell_price").alias("avg_sell"),
        F.count_distinct(F.struct("type_name")).alias("products"),
    )


def implausible_prices(star: DataFrame, factor: float = 10) -> DataFrame:
    """Facts whose buy or sell price is more than ``factor`` times off the day's median.

    The median is that of the positive sell prices of all facts of the day.
    A day without one has no level, so all its facts are listed.
    """
    positive = F.when(F.col("sell_price") > 0, F.col("sell_price"))
    # The aggregate holds each distinct price of a day once, with its count.
    medians = star.withColumn("_price", positive).groupBy("date_time").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _price)").alias("day_median")
    )
    low, high = F.col("day_median") / factor, F.col("day_median") * factor
    plausible = F.col("buy_price").between(low, high) & F.col("sell_price").between(low, high)
    return star.join(medians, "date_time").filter(~F.coalesce(plausible, F.lit(False))).select(
        *PLACE_KEY, "date_time", "hour", "buy_price", "sell_price", "day_median"
    )


def plausible_prices(star: DataFrame, implausible: DataFrame) -> DataFrame:
    """``star`` without the facts that ``implausible`` lists.

    Facts equal in all listed columns are either all implausible or none.
    """
    same = None
    odd = implausible.drop("day_median").distinct()
    for c in odd.columns:
        e = star[c].eqNullSafe(odd[c])
        same = e if same is None else same & e
    return star.join(odd, same, "left_anti")


def daily_price_series(star: DataFrame, days: int = 30) -> DataFrame:
    """Mean prices per source, product and calendar day, without gaps.

    A day without facts has n = 0 and the prices of the latest day before it.
    ``avg_sell_30`` is the mean over the last ``days`` calendar days.  The
    windows run over one row per series and day.
    """
    series = Window.partitionBy("source_name", "type_name").orderBy("date_time")
    quoted = star.groupBy("source_name", "type_name", "date_time").agg(
        F.count("*").alias("n"), F.avg("buy_price").alias("avg_buy"), F.avg("sell_price").alias("avg_sell")
    )
    until = F.coalesce(F.date_sub(F.lead("date_time").over(series), 1), F.col("date_time"))
    filled = quoted.withColumn("_until", until).select(
        "source_name", "type_name", F.col("date_time").alias("_quoted"), "n", "avg_buy", "avg_sell",
        F.explode(F.sequence("date_time", "_until")).alias("date_time"),
    )
    return filled.select(
        "source_name", "type_name", "date_time",
        F.when(F.col("date_time") == F.col("_quoted"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("n"),
        "avg_buy", "avg_sell",
        F.avg("avg_sell").over(series.rowsBetween(1 - days, 0)).alias("avg_sell_30"),
    )


def daily_branch_count(flat_accepted: DataFrame) -> DataFrame:
    """Accepted flat rows and distinct quoting branches per day.

    Branch names are trimmed, white space runs collapsed and lower-cased.
    The distinct count is exact: distinct (day, branch) pairs are few (days
    x branches) and combine map-side, so the exact answer costs less than
    shipping a cardinality sketch per day and task.
    """
    b = F.lower(F.regexp_replace(parse.java_trim(F.col("branch_name")), r"\s+", " "))
    rows = flat_accepted.select("date_time", b.alias("b"))
    per_day = rows.groupBy("date_time").agg(F.count("*").alias("rows"))
    pairs = rows.filter(F.col("b").isNotNull() & (F.col("b") != "")).select("date_time", "b").distinct()
    branches = pairs.groupBy("date_time").agg(F.count("*").alias("branches"))
    return per_day.join(branches, "date_time", "left").select(
        "date_time", "rows", F.coalesce(F.col("branches"), F.lit(0)).cast("long").alias("branches")
    )


def flat_quote_dedupe(flat_accepted: DataFrame) -> DataFrame:
    """One quote per day, branch and product: the one with the highest record id.

    Among equal highest ids the greatest (buy, sell) wins.  copies counts
    the group's rows; corrected tells whether it held different prices.
    """
    best = F.max(F.struct("record_id", "buy_price", "sell_price"))
    g = flat_accepted.groupBy("date_time", "branch_name", "type_name").agg(
        best.alias("b"),
        F.count("*").alias("copies"),
        (
            (F.min("buy_price") != F.max("buy_price")) | (F.min("sell_price") != F.max("sell_price"))
        ).alias("corrected"),
    )
    return g.select(
        "date_time", "branch_name", "type_name", "b.record_id", "b.buy_price", "b.sell_price", "copies", "corrected"
    )


def zero_price_points(nested_accepted: DataFrame) -> DataFrame:
    """Accepted nested points priced 0 per branch and product."""
    z = nested_accepted.filter((F.col("buy_price") == 0) | (F.col("sell_price") == 0))
    return z.groupBy("branch_name", "type_name").agg(
        F.count("*").alias("points"),
        F.count_if(F.col("buy_price") == 0).alias("zero_buy"),
        F.count_if(F.col("sell_price") == 0).alias("zero_sell"),
        F.min("date_time").alias("first_day"),
        F.max("date_time").alias("last_day"),
    )


def hour_profile(nested_accepted: DataFrame) -> DataFrame:
    """Accepted nested points per hour, and how many carry the noon default."""
    return nested_accepted.groupBy("hour").agg(
        F.count("*").alias("points"), F.count_if("hour_defaulted").alias("defaulted")
    )


def location_dim_anomalies(dim: DataFrame) -> DataFrame:
    """Members sharing a (city, region) pair, and members of a city found in
    several regions."""
    pairs = dim.groupBy("city", "region").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    rep = dim.join(pairs, ["city", "region"]).select("id", "city", "region", F.lit("repeated_pair").alias("kind"), "n")
    cities = (
        dim.filter(F.col("city") != S.UNKNOWN)
        .groupBy("city")
        .agg(F.count_distinct("region").alias("n"))
        .filter(F.col("n") > 1)
    )
    multi = dim.join(cities, "city").select("id", "city", "region", F.lit("city_in_regions").alias("kind"), "n")
    return rep.unionByName(multi).select("id", "city", "region", "kind", F.col("n").cast("long"))


# Reference SQL (DuckDB dialect) for tests.
LOCATION_DIM_ANOMALIES_SQL = """
SELECT id, city, region, 'repeated_pair' AS kind, n
FROM (SELECT *, count(*) OVER (PARTITION BY city, region) AS n FROM location_dim) t WHERE n > 1
UNION ALL
SELECT l.id, l.city, l.region, 'city_in_regions', c.n
FROM location_dim l JOIN (
  SELECT city, count(DISTINCT region) AS n FROM location_dim WHERE city <> 'Unknown' GROUP BY city HAVING count(DISTINCT region) > 1
) c USING (city)
"""
