"""Fetching from the quote service.

A transport turns requests (endpoint, day) into answers (endpoint, day,
status, body).  A request that gets no answer gives no row.  The crawl takes
any transport, so it runs over the live service and over recorded answers
alike.
"""

from __future__ import annotations

import datetime as dt
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.operators import replies as R

Transport = Callable[[DataFrame], DataFrame]
ANSWER = "endpoint string, day date, status int, body string"


@dataclass(frozen=True)
class HttpClient:
    """Asks an endpoint for the quotes of a day, by a posted form.

    Returns status and body.  Raises OSError if there is no answer.
    """

    user_agent: str = "Mozilla/5.0"
    referer: str = ""
    method: str = "GetSJCGoldPriceByDate"
    timeout: float = 30

    def __call__(self, endpoint: str, day: dt.date) -> tuple[int, str]:
        form = urllib.parse.urlencode({"method": self.method, "toDate": f"{day:%d/%m/%Y}"}).encode()
        headers = {"User-Agent": self.user_agent, "Referer": self.referer}
        try:
            with urllib.request.urlopen(urllib.request.Request(endpoint, form, headers), timeout=self.timeout) as r:
                return r.status, r.read().decode(r.headers.get_content_charset() or "utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")


def http_transport(ask: Callable[[str, dt.date], tuple[int, str]] = HttpClient(), delay: float = 0.5) -> Transport:
    """Fetch over HTTP: endpoints in parallel, the days of each one after the other.

    Between two requests to an endpoint lie ``delay`` seconds, a third more or
    less.  Each answer goes on at once, so a task holds one batch of them.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            for endpoint, day in zip(batch["endpoint"], batch["day"]):
                if endpoint == before:
                    time.sleep(delay * random.uniform(2 / 3, 4 / 3))
                before = endpoint
                try:
                    yield pd.DataFrame([(endpoint, day, *ask(endpoint, day))], columns=["endpoint", "day", "status", "body"])
                except OSError:
                    pass  # the day stays open, and the next run asks again

    return lambda requests: requests.repartition("endpoint").sortWithinPartitions("endpoint", "day").mapInPandas(fetch, ANSWER)


def recorded_transport(answers: DataFrame) -> Transport:
    """Answers from a table with answer_id, endpoint, day, status and body.

    Of several answers for a day, a good one counts before a failed one, then
    the one with the larger id.
    """
    checked = R.with_checks(answers)
    best = checked.groupBy("endpoint", "day").agg(F.max(F.struct("good", "answer_id")).alias("best"))
    one = answers.join(best.select("best.answer_id"), "answer_id", "left_semi")
    return lambda requests: one.join(requests, ["endpoint", "day"], "left_semi").select("endpoint", "day", "status", "body")
