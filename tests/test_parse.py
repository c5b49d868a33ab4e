"""Price, day and hour parsing against plain-Python versions of the rules."""

import calendar
import datetime as dt
import re

from pyspark.sql import functions as F

from aurum.functions import parse


def _trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def flat_price_ref(s):
    if s is None:
        return None
    t = _trim(s.replace(",", ""))
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def _clamp(y, m, d):
    if not (1 <= y <= 9999 and 1 <= m <= 12 and 1 <= d <= 31):
        return None
    return dt.date(y, m, min(d, calendar.monthrange(y, m)[1]))


def flat_date_ref(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", s)
    return _clamp(int(m[3]), int(m[2]), int(m[1])) if m else None


def nested_date_ref(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})([0-9]{2})([0-9]{2})", s)
    return _clamp(int(m[1]), int(m[2]), int(m[3])) if m else None


def hour_ref(s):
    if s is None:
        return 12
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", s)
    if not m:
        return 12
    d, mo, hh, mi, ss = int(m[1]), int(m[2]), int(m[4]), int(m[5]), int(m[6])
    if not (1 <= d <= 31 and 1 <= mo <= 12):
        return 12
    if hh <= 23 and mi <= 59 and ss <= 59:
        return hh
    if (hh, mi, ss) == (24, 0, 0):
        return 0
    return 12


def nested_vnd_ref(s):
    if s is None:
        return None, None
    d = s.replace(".", "").replace(",", "").replace(" ", "")
    if re.fullmatch(r"[0-9]+", d):
        v = int(d)
        if v * 1000 > 2**63 - 1:
            return None, True
        return float(v * 1000), False
    return 0.0, False


# Odd texts made up for the tests: dirty prices, impossible days and times.
PRICES = ["82,500", " 82,500 ", "82.500", "", "n/a", "Liên hệ", "-5", "1e3", "\t7\n", "1.2.3", ".5", "5.", None,
          "+3", "0", "٣", "\x00 1,5 \x1f", "1 2", "\u00a07", "1d", "NaN", "0x1p3", "7\n\n"]
FLAT_DAYS = ["31/04/2024", "29/02/2023", "31/02/2024", "32/01/2025", "15/13/2023", "1/2/2025", "2024-01-05",
             "05/01/2024 ", "00/01/2024", "", "  ", "01/01/0000", None, "29/02/2024", "31/12/9999", "01/01/0001", "01/01/2024\n"]
NESTED_DAYS = ["20220231", "20221301", "2022013", " 20220101", "2022-01-01", "20220100", "20220132", "",
               "00010101", None, "20240229"]
HOURS = ["01/02/2024 24:00:00", "01/02/2024 24:30:00", "31/02/2024 10:11:12", "01/02/2024 9:00:00",
         "01/02/2024 25:00:00", "01/02/2024 99:00:00", "01/02/2024 10:61:00", "01/02/2024 10:00:00x", "",
         None, "not a time", "00/02/2024 10:00:00", "01/13/2024 10:00:00", "01/02/2024 23:59:59"]
NESTED_PRICES = ["82.500", "82,500", "66.1", "", "-5", "abc", "\t1", "0", "12345678901234567890",
                 "9223372036854775", "9223372036854776", "1 234", None, ". ,", " 7.", "7\n", "+7",
                 "007", "-0", "7\x7f", "\uff17"]


# Whole numbers in odd forms, and texts that only look like them.
WHOLE_PRICES = ["0", "-0", "007", "+5", "-12,500", "9,007,199,254,740,993", "9223372036854775808", "12\x7f", "\u200312", "\uff17"]


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_flat_price(spark):
    assert _one(spark, PRICES, parse.flat_price) == [flat_price_ref(v) for v in PRICES]
    assert _one(spark, WHOLE_PRICES, parse.flat_price) == [flat_price_ref(v) for v in WHOLE_PRICES]


def test_flat_date(spark):
    assert _one(spark, FLAT_DAYS, parse.flat_date) == [flat_date_ref(v) for v in FLAT_DAYS]


def test_nested_date(spark):
    assert _one(spark, NESTED_DAYS, parse.nested_date) == [nested_date_ref(v) for v in NESTED_DAYS]


def test_nested_hour(spark):
    assert _one(spark, HOURS, parse.nested_hour) == [hour_ref(v) for v in HOURS]


def test_nested_vnd_and_overflow(spark):
    got_v = _one(spark, NESTED_PRICES, parse.nested_vnd)
    got_o = _one(spark, NESTED_PRICES, parse.nested_overflow)
    want = [nested_vnd_ref(v) for v in NESTED_PRICES]
    assert got_v == [w[0] for w in want]
    assert got_o == [w[1] for w in want]


def test_parsers_over_whole_tables(spark, small):
    from aurum.sources.tables import Tables

    t = Tables(spark, small)
    dates = [r[0] for r in t.flat().select("date").distinct().collect()]
    assert _one(spark, dates, parse.flat_date) == [flat_date_ref(v) for v in dates]
    prices = [r[0] for r in t.flat().select("buy").union(t.flat().select("sell")).distinct().collect()]
    assert _one(spark, prices, parse.flat_price) == [flat_price_ref(v) for v in prices]
