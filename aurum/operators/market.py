"""Forecasts, returns and comparisons over loaded prices.

The windows here run over one row per series and day (or hour), never over
facts, so their partitions are bounded by the calendar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum import schemas as S

SERIES = ["source_name", "type_name"]
#: Numbers of past quotes over which a series' level may be averaged.
SMOOTHING = (1, 3, 7, 15, 30)
#: Quotes further apart than this many days say little about single days.
MAX_GAP = 3


def market_index(quoted: DataFrame) -> DataFrame:
    """Level of the whole market per quoted day, as a logarithm, and that of the quoted day before.

    The daily change is the median over all series of their change since their
    last quote, per day.  ``quoted`` has one row per series and day with
    ``level``, the logarithm of its price.
    """
    earlier = Window.partitionBy(*SERIES).orderBy("date_time")
    known = quoted.filter("level is not null").withColumns({"last_day": F.lag("date_time").over(earlier), "last_level": F.lag("level").over(earlier)})
    gap = F.datediff("date_time", "last_day")
    change = F.when(gap <= MAX_GAP, (F.col("level") - F.col("last_level")) / gap)
    days = quoted.select("date_time").distinct().join(known.groupBy("date_time").agg(F.median(change).alias("change")), "date_time", "left")
    by_day = Window.orderBy("date_time")  # one row per calendar day
    index = days.select("date_time", F.sum(F.coalesce("change", F.lit(0.0))).over(by_day).alias("market"))
    return index.withColumn("market_before", F.coalesce(F.lag("market").over(by_day), F.lit(0.0)))


def price_forecast(series: DataFrame, test_days: int = 30, least_quotes: int = 30) -> DataFrame:
    """Sell price of each series one day ahead, for the last ``test_days`` days and the day after the data.

    A series' price is taken as the level of the market times a ratio of its
    own.  The ratio is averaged over the latest quotes, each set against the
    market of its day, and applied to the market of the day before the
    forecast.  How many quotes to average is learned from the days before the
    tested ones.  So a forecast rests on earlier days only.

    ``series`` is the result of ``daily_price_series``; filled days don't count.
    Forecasts start after ``least_quotes`` quoted days.  Prices that are zero or
    infinite are left out of the averages.
    """
    price = F.col("avg_sell")
    quoted = series.filter("n > 0").select(*SERIES, "date_time", price, F.when((price > 0) & (price < float("inf")), F.ln(price)).alias("level"))
    last = quoted.agg(F.max("date_time").alias("last"))
    ahead = quoted.select(*SERIES).distinct().crossJoin(F.broadcast(last)).select(*SERIES, F.date_add("last", 1).alias("date_time"))  # ``last`` is one row
    rows = quoted.unionByName(ahead, allowMissingColumns=True).join(market_index(quoted.unionByName(ahead, allowMissingColumns=True)), "date_time")
    by_day = Window.partitionBy(*SERIES).orderBy("date_time")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.col("level") - F.col("market")
    guesses = {f"guess_{n}": F.exp(F.avg(ratio).over(by_day.rowsBetween(-n, -1)) + F.col("market_before")) for n in SMOOTHING}
    rows = rows.withColumns({"naive": F.lag("avg_sell").over(by_day), "quotes": F.count("avg_sell").over(before), **guesses}).filter(F.col("quotes") >= least_quotes)
    rows = rows.crossJoin(F.broadcast(last)).withColumn("first_tested", F.date_sub("last", test_days - 1))

    learned = rows.filter("date_time < first_tested and level is not null")
    errors = F.array(*[F.struct(F.avg(F.abs(F.col(g) - price) / price).alias("error"), F.lit(n).alias("n")) for g, n in zip(guesses, SMOOTHING)])
    best = learned.agg(F.array_min(F.filter(errors, lambda e: e["error"].isNotNull()))["n"].alias("best"))
    rows = rows.filter("date_time >= first_tested").crossJoin(F.broadcast(best))
    chosen = reduce(lambda c, n: c.when(F.col("best") == n, F.col(f"guess_{n}")), SMOOTHING, F)
    usable = lambda c: F.when((c > 0) & (c < float("inf")), c)
    return rows.select(
        *SERIES, "date_time", price.alias("actual"), "naive",
        F.coalesce(usable(chosen), *[usable(F.col(g)) for g in guesses], usable(F.col("naive")), F.exp("market_before")).alias("forecast"),
    )


def holding_returns(series: DataFrame, horizons: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """What buying a product and selling it back after some days would have returned, spread included.

    Bought at the avg_sell of each quoted day, sold at the avg_buy of the day
    ``holding_days`` later.  ``series`` has no gaps, so that day is as many rows on.
    """
    by_day = Window.partitionBy(*SERIES).orderBy("date_time")
    ratios = F.array(*[F.struct(F.lit(h).alias("holding_days"), F.try_divide(F.lead("avg_buy", h).over(by_day), F.col("avg_sell")).alias("ratio")) for h in horizons])
    bought = series.select(*SERIES, "n", ratios.alias("r")).filter("n > 0").select(*SERIES, F.inline("r")).filter("ratio is not null")
    ratio = F.col("ratio")
    return bought.groupBy(*SERIES, "holding_days").agg(
        F.count("*").alias("purchases"), F.count_if(ratio > 1 + 1e-9).alias("gained"),
        F.avg(ratio).alias("mean_ratio"), F.min(ratio).alias("worst_ratio"), F.max(ratio).alias("best_ratio"),
    )


def nested_vs_last_flat(star: DataFrame, flat_source: str = S.FLAT_SOURCE[0], nested_source: str = S.NESTED_SOURCE[0]) -> DataFrame:
    """Mean nested price per product, place and hour beside the latest flat price known at that time.

    Both sources are first summed up per hour, so the latest flat price is the
    last one of a window, and no join over ranges of time is needed.
    """
    def of(source: str, value: Column) -> Column:
        return F.when(F.col("source_name") == source, value)

    place, moment = ["type_name", "city", "region"], ["date_time", "hour"]
    sell = F.col("sell_price")
    hours = star.groupBy(*place, *moment).agg(
        F.count(of(nested_source, F.lit(1))).alias("nested_n"), F.avg(of(nested_source, sell)).alias("nested_sell"), F.avg(of(flat_source, sell)).alias("flat_sell")
    )
    flat = F.when(F.col("flat_sell").isNotNull(), F.struct(F.col("date_time").alias("flat_date"), "flat_sell"))
    so_far = Window.partitionBy(*place).orderBy(*moment).rowsBetween(Window.unboundedPreceding, 0)
    known = hours.withColumn("known", F.last(flat, ignorenulls=True).over(so_far)).filter("nested_n > 0")
    return known.select(
        *moment, *place, "nested_n", "nested_sell", "known.flat_date", "known.flat_sell", F.try_divide("nested_sell", "known.flat_sell").alias("ratio")
    )
