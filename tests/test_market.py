"""Forecasts, returns, as-of comparison, stored figures and refetch plan on made-up rows."""

import datetime as dt
import math
import random
import statistics
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aurum import schemas as S
from aurum.operators import market
from aurum.plans import figures
from aurum.plans.warehouse import Warehouse

START = dt.date(2024, 1, 1)
SERIES = "source_name string, type_name string, date_time date, n long, avg_buy double, avg_sell double"


def made_up_series(days=150, products=60):
    """A wandering market; each product follows it with noise, and some are quoted only now and then."""
    rng, level, rows = random.Random(6), 80e6, []
    last = {}
    for d in range(days):
        level *= math.exp(rng.gauss(0.003, 0.004))
        for p in range(products):
            if p % 3 and d and rng.random() < 0.5:
                rows.append(("s", f"p{p}" if p else None, START + dt.timedelta(d), 0, last[p] * 0.98, last[p]))
            else:
                last[p] = level * (1 + p / 10) * math.exp(rng.gauss(0, 0.01))
                rows.append(("s", f"p{p}" if p else None, START + dt.timedelta(d), 1 + p, last[p] * 0.98, last[p]))
    return rows


def test_forecast_beats_the_last_price_and_never_looks_ahead(spark):
    rows = made_up_series()
    end = START + dt.timedelta(149)
    got = {(r["type_name"], r["date_time"]): r for r in market.price_forecast(spark.createDataFrame(rows, SERIES)).collect()}
    quoted = defaultdict(dict)
    for _, p, d, n, _, sell in rows:
        if n:
            quoted[p][d] = sell
    want = {(p, d) for p, q in quoted.items() for d in [*q, end + dt.timedelta(1)] if d > end - dt.timedelta(30) and sum(x < d for x in q) >= 30}
    assert set(got) == want
    for (p, d), r in got.items():
        assert r["actual"] == quoted[p].get(d) and r["forecast"] > 0
        assert r["naive"] == quoted[p][max(x for x in quoted[p] if x < d)]
    tested = [r for r in got.values() if r["actual"]]
    error = lambda c: statistics.mean(abs(r[c] - r["actual"]) / r["actual"] for r in tested)
    assert len(tested) >= 100 and error("forecast") <= 0.9 * error("naive")
    # Other prices from some day on leave that day's forecasts unchanged.
    cut = end - dt.timedelta(10)
    changed = [(*r[:5], r[5] * random.uniform(0.5, 2)) if r[2] >= cut else r for r in rows]
    for r in market.price_forecast(spark.createDataFrame(changed, SERIES)).filter(F.col("date_time") <= cut).collect():
        assert r["forecast"] == pytest.approx(got[r["type_name"], r["date_time"]]["forecast"], rel=1e-12)


def test_forecast_of_odd_and_missing_prices(spark):
    day = lambda d: START + dt.timedelta(d)
    rows = [("s", "zero", day(d), 1, 0.0, 0.0) for d in range(40)] + [("s", "odd", day(d), 1, 1.0, float("inf") if d % 2 else 5.0) for d in range(40)]
    got = market.price_forecast(spark.createDataFrame(rows, SERIES))
    assert got.count() == 2 * 11 and got.filter("forecast is null or forecast <= 0").isEmpty()
    assert market.price_forecast(spark.createDataFrame([], SERIES)).isEmpty()


def test_holding_returns(spark):
    rows = made_up_series(100, 4)
    want = {}
    by_day = {(p, d): (n, buy, sell) for _, p, d, n, buy, sell in rows}
    for h in (30, 90, 365):
        for p in {r[1] for r in rows}:
            ratios = [by_day[p, d + dt.timedelta(h)][1] / sell for (q, d), (n, _, sell) in by_day.items() if q == p and n and (p, d + dt.timedelta(h)) in by_day]
            if ratios:
                want[p, h] = (len(ratios), sum(r > 1 + 1e-9 for r in ratios), statistics.mean(ratios), min(ratios), max(ratios))
    got = {(r["type_name"], r["holding_days"]): tuple(r)[3:] for r in market.holding_returns(spark.createDataFrame(rows, SERIES)).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_nested_quotes_beside_the_latest_flat_price(spark):
    rng = random.Random(7)
    flat, nested = S.FLAT_SOURCE[0], S.NESTED_SOURCE[0]
    rows = []
    for _ in range(400):
        source = rng.choice([flat, nested])
        rows.append((source, rng.choice(["a", "A", None]), rng.choice(["x", "y"]), "r", START + dt.timedelta(rng.randint(0, 30)), 12 if source == flat else rng.randint(9, 15), float(rng.randint(1, 9))))
    df = spark.createDataFrame(rows, "source_name string, type_name string, city string, region string, date_time date, hour int, sell_price double")
    groups = defaultdict(list)
    for s, *place, d, h, price in rows:
        groups[s, *place, d, h].append(price)
    want = {}
    for (s, *place, d, h), prices in groups.items():
        if s == nested:
            before = [(k[4], k[5]) for k in groups if k[0] == flat and list(k[1:4]) == place and (k[4], k[5]) <= (d, h)]
            last = statistics.mean(groups[flat, *place, *max(before)]) if before else None
            mean = statistics.mean(prices)
            want[d, h, *place] = (len(prices), mean, max(before)[0] if before else None, last, mean / last if before else None)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in market.nested_vs_last_flat(df).collect()}
    assert got.keys() == want.keys()
    for k, (n, mean, day, last, ratio) in want.items():
        assert got[k][0] == n and got[k][2] == day and (got[k][1], got[k][3], got[k][4]) == (pytest.approx(mean), last and pytest.approx(last), ratio and pytest.approx(ratio))


def test_monthly_figures_of_any_split(spark):
    rng = random.Random(8)
    rows = [(START + dt.timedelta(rng.randint(0, 90)), rng.choice([None, "", " Huế ", "HUẾ", *(f"b {i}" for i in range(150))]), rng.choice([0.0, -1.0, *map(float, range(1, 4000))])) for _ in range(6000)]
    rows += [(dt.date(2023, 5, 1), None, 0.0)]
    df = spark.createDataFrame(rows, "date_time date, branch_name string, sell_price double")
    months = defaultdict(list)
    for d, b, p in rows:
        months[d.year, d.month].append((b, p))
    for parts in (1, 4):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
        for k in [*range(parts), 0]:  # the first load is repeated
            figures.add_quotes(wh, df.filter(F.pmod(F.xxhash64("sell_price", "branch_name"), F.lit(parts)) == k), "s", f"load{k}")
        got = {(r["year"], r["month"]): r for r in figures.monthly_figures(wh).collect()}
        assert got.keys() == months.keys()
        for k, quotes in months.items():
            prices = sorted(p for _, p in quotes if p > 0)
            names = {" ".join(b.lower().split()) for b, _ in quotes if b and b.strip()}
            r = got[k]
            assert (r["n"], r["min_sell"], r["max_sell"]) == (len(quotes), min(prices, default=None), max(prices, default=None))
            assert abs(r["branches"] - len(names)) <= (0.05 * len(names) if len(names) >= 100 else 0)
            if prices:
                rank, slack = math.ceil(len(prices) / 2), max(1, 0.01 * len(prices))
                assert r["median_sell"] in prices and any(prices[i] == r["median_sell"] for i in range(max(0, math.floor(rank - 1 - slack)), min(len(prices), math.ceil(rank + slack))))
            else:
                assert r["median_sell"] is None
