"""Price reports over a few made-up facts, with results worked out by hand."""

from datetime import date

import pytest

from aurum.operators import reports

STAR = (
    "date_time date, hour int, source_name string, type_name string, category string, "
    "city string, region string, buy_price double, sell_price double"
)
FLAT, NESTED = "flat", "nested"


def day(d, month=1):
    return date(2024, month, d)


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        (day(1), 12, FLAT, "bar", "A", "Hue", "Mid", 10.0, 12.0),
        (day(1), 12, FLAT, "bar", "A", "Hue", "Mid", 10.0, 12.0),  # the same quote again
        (day(1), 12, FLAT, "bar", "A", "Hue", "Mid", 0.0, 18.0),
        (day(5), 9, FLAT, "bar", "A", "Hue", "Mid", 20.0, 21.0),
        (day(5), 12, FLAT, "bar", "A", "Hue", "Mid", 20.0, 28.0),
        (day(7), 12, FLAT, "bar", "A", "Hue", "Mid", 5.0, 0.0),
        (day(1), 12, FLAT, None, "A", "Hue", "Mid", 1.0, 3.0),
        (day(1), 8, NESTED, "bar", "A", "Hue", "Mid", 10.0, 15.0),
        (day(1), 8, NESTED, None, "A", "Hue", "Mid", 10.0, 15.0),
        (day(1), 8, NESTED, "Bar", "A", "Vinh", "North", 10.0, 15.0),
    ]
    return spark.createDataFrame(rows, STAR)


def rows(df, *keys):
    """Rows by their key columns; every key stands once."""
    found = df.collect()
    out = {tuple(r[k] for k in keys): tuple(v for k, v in r.asDict().items() if k not in keys) for r in found}
    assert len(out) == len(found)
    return out


def test_daily_summary_counts_repeats_and_zero_prices(star):
    got = rows(reports.daily_price_summary(star), "date_time", "source_name", "type_name", "city", "region")
    assert len(got) == 7
    assert got[day(1), FLAT, "bar", "Hue", "Mid"] == (3, 0.0, 10.0, pytest.approx(20 / 3), 12.0, 18.0, 14.0, pytest.approx(22 / 3))
    assert got[day(1), FLAT, None, "Hue", "Mid"] == (1, 1.0, 1.0, 1.0, 3.0, 3.0, 3.0, 2.0)


def test_daily_change_skips_days_without_price(star):
    got = rows(reports.price_change_daily(reports.daily_price_summary(star)), "source_name", "type_name", "city", "region", "date_time")
    assert len(got) == 6
    assert got[FLAT, "bar", "Hue", "Mid", day(1)] == (14.0, None, None, None, None)
    assert got[FLAT, "bar", "Hue", "Mid", day(5)] == (24.5, day(1), 14.0, 10.5, 0.75)


def test_latest_quote_folds_ties_into_a_range(star):
    got = rows(reports.latest_quote(star.filter("date_time < '2024-01-07'")), "source_name", "type_name", "city", "region")
    assert got[FLAT, "bar", "Hue", "Mid"] == (day(5), 12, 1, 20.0, 20.0, 28.0, 28.0)
    got = rows(reports.latest_quote(star.filter("date_time = '2024-01-01'")), "source_name", "type_name", "city", "region")
    assert got[FLAT, "bar", "Hue", "Mid"] == (day(1), 12, 3, 0.0, 10.0, 12.0, 18.0)
    assert got[FLAT, None, "Hue", "Mid"] == (day(1), 12, 1, 1.0, 1.0, 3.0, 3.0)


def test_location_share_ranks_densely_within_a_source(spark):
    places = [("s", "a")] * 2 + [("s", "b")] * 2 + [("s", "c")] + [("t", "a")]
    df = spark.createDataFrame([(s, c, "r") for s, c in places], "source_name string, city string, region string")
    got = rows(reports.location_share(df), "source_name", "city", "region")
    assert got == {("s", "a", "r"): (2, 0.4, 1), ("s", "b", "r"): (2, 0.4, 1), ("s", "c", "r"): (1, 0.2, 2), ("t", "a", "r"): (1, 1.0, 1)}


def test_source_gap_needs_both_sources_and_a_name(star):
    got = reports.source_price_gap(star, FLAT, NESTED).collect()
    assert [tuple(r) for r in got] == [(day(1), "bar", "Hue", "Mid", 14.0, 15.0, 1.0, 3, 1)]


def test_monthly_quantiles_are_prices_of_the_group(spark):
    prices = [(day(1 + i % 28), "bar", float(i)) for i in range(101)] + [(day(1, 2), None, 7.0)]
    df = spark.createDataFrame(prices, "date_time date, type_name string, sell_price double")
    got = rows(reports.monthly_price_quantiles(df), "type_name", "year", "month")
    assert got[None, 2024, 2] == (1, 7.0, 7.0)
    n, p50, p90 = got["bar", 2024, 1]  # the price of 0 is left out
    assert n == 100 and abs(p50 - 50) <= 1 and abs(p90 - 90) <= 1


def test_day_gaps(star):
    got = rows(reports.product_day_gaps(star), "source_name", "type_name")
    assert got[FLAT, "bar"] == (day(1), day(7), 3, 4, 3)
    assert got[FLAT, None] == (day(1), day(1), 1, 0, 0)


def test_spread_ranking_breaks_ties_by_name(spark):
    names = [("b", 3.0), ("a", 3.0), ("B", 3.0), ("c", 9.0), ("d", 1.0), ("e", 2.0), (None, 99.0)]
    facts = [(day(1), n, 1.0, 1.0 + s) for n, s in names] + [(day(1), "d", 0.0, 500.0)]
    df = spark.createDataFrame(facts, "date_time date, type_name string, buy_price double, sell_price double")
    got = rows(reports.product_spread_ranking(df), "year", "month", "rank")
    assert [got[2024, 1, r] for r in range(1, 6)] == [("c", 9.0, 1), ("B", 3.0, 1), ("a", 3.0, 1), ("b", 3.0, 1), ("e", 2.0, 1)]
    assert len(got) == 5


def test_monthly_region_prices_count_a_missing_name_as_a_product(star):
    got = rows(reports.monthly_region_category_prices(star), "year", "month", "region", "category")
    assert got[2024, 1, "Mid", "A"] == (7, pytest.approx(81 / 7), pytest.approx(106 / 7), 2)
    assert got[2024, 1, "North", "A"] == (1, 10.0, 15.0, 1)


def test_daily_branches_ignore_case_space_and_blanks(spark):
    names = ["Hue  One", " hue one ", "HUE\tONE", "Two", "", None]
    df = spark.createDataFrame([(day(1), n) for n in names] + [(day(2), None)], "date_time date, branch_name string")
    assert rows(reports.daily_branch_count(df), "date_time") == {(day(1),): (6, 2), (day(2),): (1, 0)}


def test_quote_of_the_highest_id_stays(spark):
    quotes = [
        (day(1), "x", "bar", 1, 9.0, 9.0), (day(1), "x", "bar", 2, 5.0, 6.0), (day(1), "x", "bar", 2, 5.0, 7.0),
        (day(1), None, None, None, 1.0, 2.0), (day(1), None, None, None, 1.0, 2.0),
    ]
    df = spark.createDataFrame(quotes, "date_time date, branch_name string, type_name string, record_id long, buy_price double, sell_price double")
    got = rows(reports.flat_quote_dedupe(df), "date_time", "branch_name", "type_name")
    assert got == {(day(1), "x", "bar"): (2, 5.0, 7.0, 3, True), (day(1), None, None): (None, 1.0, 2.0, 2, False)}


def test_zero_prices_and_hours_of_nested_points(spark):
    points = [
        (day(1), 12, True, "x", None, 0.0, 0.0), (day(3), 12, False, "x", None, 0.0, 4.0),
        (day(2), 9, False, "x", None, 3.0, 4.0), (day(2), 9, False, "x", "bar", 3.0, 0.0),
    ]
    df = spark.createDataFrame(points, "date_time date, hour int, hour_defaulted boolean, branch_name string, type_name string, buy_price double, sell_price double")
    got = rows(reports.zero_price_points(df), "branch_name", "type_name")
    assert got == {("x", None): (2, 2, 1, day(1), day(3)), ("x", "bar"): (1, 0, 1, day(2), day(2))}
    assert rows(reports.hour_profile(df), "hour") == {(12,): (2, 1), (9,): (2, 0)}


def test_implausible_prices_and_series_without_them(spark):
    facts = [
        (day(1), FLAT, "bar", 100.0, 110.0), (day(1), FLAT, "bar", 100.0, 110.0),
        (day(1), NESTED, "bar", 10.0, 1000.0),  # both bounds of a median of 100
        (day(1), NESTED, None, 90.0, 100.0), (day(1), NESTED, None, 90.0, 90.0), (day(1), NESTED, None, 90.0, 95.0),
        (day(1), FLAT, "bar", 9.9, 100.0), (day(1), FLAT, "bar", 0.0, 100.0), (day(1), FLAT, "bar", 0.0, 100.0),
        (day(2), FLAT, "bar", 5.0, 0.0),  # a day without a sell price has no level
        (day(4), FLAT, "bar", 7.0, 8.0), (day(5), FLAT, "bar", 7.0, 11.0),
    ]
    df = spark.createDataFrame(facts, "date_time date, source_name string, type_name string, buy_price double, sell_price double")
    df = df.selectExpr("*", "'Hue' AS city", "'Mid' AS region", "12 AS hour")
    odd = reports.implausible_prices(df)
    got = sorted(((r.date_time, r.buy_price, r.day_median) for r in odd.collect()), key=str)
    assert got == [(day(1), 0.0, 100.0), (day(1), 0.0, 100.0), (day(1), 9.9, 100.0), (day(2), 5.0, None)]
    series = rows(reports.daily_price_series(reports.plausible_prices(df, odd), days=2), "source_name", "type_name", "date_time")
    assert series == {
        (FLAT, "bar", day(1)): (2, 100.0, 110.0, 110.0), (FLAT, "bar", day(2)): (0, 100.0, 110.0, 110.0),
        (FLAT, "bar", day(3)): (0, 100.0, 110.0, 110.0), (FLAT, "bar", day(4)): (1, 7.0, 8.0, 59.0),
        (FLAT, "bar", day(5)): (1, 7.0, 11.0, 9.5), (NESTED, "bar", day(1)): (1, 10.0, 1000.0, 1000.0),
        (NESTED, None, day(1)): (3, 90.0, 95.0, 95.0),
    }
