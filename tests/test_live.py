"""The daily run over made-up answers, its restarts, and the HTTP transport without a network."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aurum import jobs
from aurum import schemas as S
from aurum.operators import replies as R
from aurum.plans import loads
from aurum.sources import service
from aurum.sources.tables import Tables

END = dt.date(2024, 3, 5)
GOOD = '[{"date":"x","type":"SJC","buy":"80,000","sell":"81,000"},{"type":"SJC","buy":"none","sell":"1"}]'
#: Made-up answers: e1 fails on its second day, e2 has no checkpoint and lacks a day, e3 is up to date, e4 never answers.
ANSWERS = [
    (1, "e1", 1, 200, GOOD), (2, "e1", 2, 500, "busy"), (3, "e1", 3, 200, "[]"), (4, "e1", 4, 200, GOOD), (5, "e1", 5, 200, "<html>"),
    (6, "e2", 3, 404, None), (7, "e2", 3, 200, GOOD), (8, "e2", 3, 500, None), (9, "e2", 5, 200, GOOD), (10, "e9", 5, 200, GOOD),
]
TARGETS = [("e1", '{"lastSuccessDate" : "29/02/2024"}'), ("e2", None), ("e3", '{"lastSuccessDate" : "05/03/2024"}'), ("e4", "")]


def day(d):
    return dt.date(2024, 3, d)


REPORT = {
    ("e1", 5, 3, 2, 0, 4, 2, dt.date(2024, 2, 29), day(1)), ("e2", 3, 2, 0, 1, 4, 2, None, day(3)),
    ("e3", 0, 0, 0, 0, 0, 0, day(5), day(5)), ("e4", 3, 0, 0, 3, 0, 0, None, None),
}


def test_http_transport_asks_each_day_once(spark):
    def ask(endpoint, day):
        if endpoint == "down":
            raise TimeoutError
        return (503 if day.day == 2 else 200), f"{endpoint} {day:%d/%m/%Y}"

    days = [(e, day(d)) for e in ("a", "b", "down") for d in (1, 2, 3)]
    got = service.http_transport(ask, delay=0)(spark.createDataFrame(days, "endpoint string, day date"))
    assert Counter(tuple(r) for r in got.collect()) == Counter((e, d, 503 if d.day == 2 else 200, f"{e} {d:%d/%m/%Y}") for e, d in days if e != "down")


def test_http_client_posts_the_day(monkeypatch):
    class Reply:
        status, headers = 200, __import__("email.message").message.Message()
        read = lambda self: "giá".encode()
        __enter__ = lambda self: self
        __exit__ = lambda self, *args: None

    asked = []
    monkeypatch.setattr("urllib.request.urlopen", lambda request, timeout: asked.append(request) or Reply())
    assert service.HttpClient(user_agent="test")("https://quotes.invalid/x", day(2)) == (200, "giá")
    assert asked[0].data == b"method=GetSJCGoldPriceByDate&toDate=02%2F03%2F2024" and asked[0].headers["User-agent"] == "test"


def test_live_queries_agree_with_the_answers(spark, small):
    got = jobs.crawl_http_fetch(spark, small)
    answers = R.with_checks(Tables(spark, small).answers()).groupBy("endpoint", "day").agg(F.max("good").alias("good"))
    days = got.join(answers, ["endpoint", "day"], "left")
    want = days.groupBy("endpoint").agg(F.count("*"), F.count_if("good"), F.count_if(~F.col("good")), F.count_if(F.col("good").isNull()))
    report = jobs.live_crawl_run(spark, small)
    assert {tuple(r) for r in report.filter("planned > 0").select("endpoint", "planned", "done", "failed", "unanswered").collect()} == {tuple(r) for r in want.collect()}
    assert report.count() == Tables(spark, small).targets().count()
